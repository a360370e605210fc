"""A type-2 history that grows by one stored snapshot at a time.

Every run writes one folder, ``run=<date>``, with two parts: the versions that are open
after the run, and those that it closed. Closed versions are never written again, and a
run reads only the open part of the run before it. Repeating the latest run therefore
reads the same state and writes the same folder, also after a failure half-way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit


class SnapshotHistory:
    """The history of ``tracked`` columns by ``key``, stored under ``root``.

    ``columns`` gives the key's and the tracked columns' types as DDL.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, tracked: list[str], columns: str):
        self.spark, self.root, self.key, self.tracked = spark, root.rstrip("/"), key, tracked
        self.schema = f"{columns}, valid_from date, valid_to date"

    def runs(self) -> list[dt.date]:
        """Dates of the finished runs."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        done = [n for n in names if n.startswith("run=") and fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{n}/_SUCCESS"))]
        return sorted(dt.date.fromisoformat(n[4:]) for n in done)

    def _part(self, run: dt.date, part: str) -> DataFrame:
        rows = self.spark.read.schema(f"{self.schema}, part string").parquet(f"{self.root}/run={run}")
        return rows.where(F.col("part") == part).drop("part")

    def update(self, current: DataFrame, run: dt.date) -> None:
        """Take the snapshot ``current`` (one row for each key) on the day ``run``.

        A key that is new opens a version. If a tracked column differs from the open version
        (NULL equals NULL), that version closes on this day and a new one opens. Keys missing from
        ``current`` keep their open version. Earlier days than the latest run are refused.
        """
        runs = self.runs()
        if runs and run < runs[-1]:
            raise ValueError(f"a run on {run} cannot follow the one on {runs[-1]}")
        earlier = [r for r in runs if r < run]
        fresh = current.select(
            self.key, *self.tracked, date_lit(run).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
        )
        if earlier:
            open_ = self._part(earlier[-1], "open").alias("o")
            both = open_.join(fresh.alias("f"), self.key, "full")
            known, seen = F.col("o.valid_from").isNotNull(), F.col("f.valid_from").isNotNull()
            same = F.struct(*[f"o.{c}" for c in self.tracked]).eqNullSafe(F.struct(*[f"f.{c}" for c in self.tracked]))
            version = lambda side, valid_to, part: F.struct(
                self.key, *[F.col(f"{side}.{c}").alias(c) for c in [*self.tracked, "valid_from"]],
                valid_to.cast("date").alias("valid_to"), F.lit(part).alias("part"),
            )
            never = F.lit(None)
            versions = (
                F.when(known & (~seen | same), F.array(version("o", never, "open")))
                .when(known, F.array(version("o", date_lit(run), "closed"), version("f", never, "open")))
                .otherwise(F.array(version("f", never, "open")))
            )
            rows = both.select(F.inline(versions))
        else:
            rows = fresh.withColumn("part", F.lit("open"))
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/run={run}")

    def read(self) -> DataFrame:
        """All versions, with ``is_current``; empty before the first run."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], self.schema).withColumn("is_current", F.lit(True))
        rows = self.spark.read.schema(f"{self.schema}, run date, part string").parquet(self.root)
        kept = (F.col("run") <= date_lit(runs[-1])) & ((F.col("part") == "closed") | (F.col("run") == date_lit(runs[-1])))
        return rows.where(kept).drop("run", "part").withColumn("is_current", F.col("valid_to").isNull())
