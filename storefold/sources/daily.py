"""A stored table by day, of which each run rebuilds only the days whose rows changed.

Every run writes a folder of its own: the rows it saw, the rebuilt days and their part of the table. The days are
written last and make the run count, so a run that failed half-way is as if it had never begun. Reading takes each
day from the latest run that rebuilt it; the files of other days are never touched again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DailyTable:
    """The result of ``build`` by ``day``, stored under ``root``.

    ``build`` turns rows with a unique ``key`` and a day in ``row_day`` into the table, each day from its own rows only.
    """

    def __init__(self, spark: SparkSession, root: str, build: Callable[[DataFrame], DataFrame], day: str, key: list[str], row_day: str):
        self.spark, self.root, self.build = spark, root.rstrip("/"), build
        self.day, self.key, self.row_day = day, key, row_day

    def runs(self) -> list[str]:
        """Folders of the finished runs, in order."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [f"{self.root}/{n}" for n in sorted(names) if fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{n}/days/_SUCCESS"))]

    def update(self, rows: DataFrame) -> tuple[int, int]:
        """Bring the table up to date with ``rows``; the numbers of changed rows and of rebuilt days.

        A row has changed if it is new, gone or differs in any column from the run before. Its day is rebuilt, and
        so is the day on which it lay before. NULL is a day too.
        """
        runs = self.runs()
        number = len(runs) + 1
        folder = f"{self.root}/{number:06d}-{uuid.uuid4().hex}"

        def write(part: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{part}")
            return self.spark.read.parquet(f"{folder}/{part}")

        new = write("rows", rows)
        old = self.spark.read.parquet(f"{runs[-1]}/rows") if runs else new.where("false")
        whole = lambda df, name: df.select(*self.key, F.struct(*rows.columns).alias(name))
        both = whole(old, "old").join(whole(new, "new"), self.key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        sides = F.filter(F.array("old", "new"), lambda r: r.isNotNull())
        changes = write("changes", both.select(F.transform(sides, lambda r: r[self.row_day]).alias("days")))
        days = changes.select(F.explode("days").alias(self.day), F.lit(number).alias("run")).distinct()
        touched = new.join(days, F.col(self.row_day).eqNullSafe(F.col(self.day)), "left_semi")
        write("table", self.build(touched).withColumn("run", F.lit(number)))
        return changes.count(), write("days", days).count()

    def read(self) -> DataFrame:
        """The whole table; there must have been a run."""
        runs = self.runs()
        latest = self.spark.read.parquet(*[f"{r}/days" for r in runs]).groupBy(F.col(self.day).alias("_day")).agg(F.max("run").alias("_run"))
        table = self.spark.read.parquet(*[f"{r}/table" for r in runs])
        return table.join(latest, F.col(self.day).eqNullSafe(F.col("_day")) & (F.col("run") == F.col("_run")), "left_semi").drop("run")
