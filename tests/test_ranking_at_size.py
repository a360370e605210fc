"""Global ranks over many ranges, cut by Spark itself, equal a plain window's."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storefold.operators import ranking


@pytest.mark.parametrize("target", ["64m", "64k"])
def test_ranks_and_lags_equal_a_plain_window(spark, target):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, partitions = spark.conf.get(name), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(name, target)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(300_000).select(
            "id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra")
        )
        order = [F.col("value").desc(), F.col("id").asc()]
        ranked = ranking.equal_count_groups(ranking.global_row_number(rows, order), order, 10, "decile")
        ranked = ranking.global_lag(ranked, order, "id", "previous")
        plain = Window.orderBy(*order)
        expected = rows.select(
            "id",
            F.row_number().over(plain).alias("n"),
            F.ntile(10).over(plain).alias("d"),
            F.lag("id").over(plain).alias("p"),
        )
        same = F.col("n").eqNullSafe(F.col("row_number")) & (F.col("d") == F.col("decile")) & F.col("p").eqNullSafe(F.col("previous"))
        joined = ranked.join(expected, "id")
        assert joined.agg(F.count("*"), F.count_if(same)).first()[:] == (300_000, 300_000)
    finally:
        spark.conf.set(name, before)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
