"""A Parquet table kept as numbered, immutable versions under one folder.

Parquet files cannot be merged into in place, so each update writes the whole next
state to ``<root>/v=<n>`` and then drops a commit marker; readers take the highest
committed version. A writer never overwrites the version it reads, a failed write
leaves no marker and is simply redone, and replaying version ``n`` after it was
committed is skipped, which makes stream batches idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, n: int) -> str:
        return f"{self.root}/v={n:012d}"

    def committed_versions(self) -> list[int]:
        fs, jvm = _fs(self.spark, self.root)
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _MARKER)):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.committed_versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        return None if v is None else self.spark.read.parquet(self._version_path(v))

    def read_between(self, first: int, before: int) -> DataFrame | None:
        """The rows of all committed versions from ``first`` up to, not including, ``before``."""
        paths = [self._version_path(v) for v in self.committed_versions() if first <= v < before]
        return self.spark.read.parquet(*paths) if paths else None

    def is_committed(self, n: int) -> bool:
        return n in self.committed_versions()

    def commit(self, df: DataFrame, n: int) -> None:
        path = self._version_path(n)
        df.write.mode("overwrite").parquet(path)
        fs, jvm = _fs(self.spark, path)
        fs.create(jvm.org.apache.hadoop.fs.Path(path, _MARKER), True).close()
