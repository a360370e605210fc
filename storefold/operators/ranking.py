"""Order-dependent operators over a whole table without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task. These
helpers instead range-partition on the (unique) sort key, so partitions are balanced
even when many rows share a leading sort value, compute the window inside each range,
and stitch the ranges together with a table of one row per range. That table's size
is bounded by the partition count, not by the data, so broadcasting it is safe. The
ranged rows are stored before they are used: were they computed once for the rows and once
for the stitching, the two could be cut into different ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.session import stored

PID = "_range_id"


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_range_id(df: DataFrame, order_by: list[str | Column], num_ranges: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` and tag each row with its range number.

    Range numbers increase with the sort key: every row of range i sorts before every
    row of range i + 1.
    """
    cols = _order_cols(order_by)
    ranged = df.repartitionByRange(num_ranges, *cols) if num_ranges else df.repartitionByRange(*cols)
    return stored(ranged.withColumn(PID, F.spark_partition_id()), "ranges")


def global_row_number(df: DataFrame, order_by: list[str | Column], alias: str = "row_number",
                      num_ranges: int | None = None) -> DataFrame:
    """1-based position of each row in the total order ``order_by`` (make it unique)."""
    cols = _order_cols(order_by)
    tagged = with_range_id(df, cols, num_ranges)
    local = tagged.withColumn(
        "_local_rn", F.row_number().over(Window.partitionBy(PID).orderBy(*cols))
    )
    counts = tagged.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        PID,
        (F.sum("_n").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        local.join(F.broadcast(offsets), PID)
        .withColumn(alias, (F.col("_offset") + F.col("_local_rn")).cast("bigint"))
        .drop(PID, "_local_rn", "_offset")
    )


def global_lag(df: DataFrame, order_by: list[str | Column], value: str, alias: str,
               num_ranges: int | None = None) -> DataFrame:
    """``lag(value)`` over the whole table in ``order_by`` order (make it unique)."""
    cols = _order_cols(order_by)
    tagged = with_range_id(df, cols, num_ranges)
    w = Window.partitionBy(PID).orderBy(*cols)
    local = (
        tagged.withColumn(alias, F.lag(value).over(w))
        .withColumn("_is_first", F.row_number().over(w) == 1)
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    )
    # The last value of every range, carried to the next non-empty range: one row
    # per range, so the window over it and the broadcast are bounded.
    last = local.where("_is_last").select(PID, F.col(value).alias("_v"))
    carry = last.select(PID, F.lag("_v").over(Window.orderBy(PID)).alias("_prev_range_last"))
    return (
        local.join(F.broadcast(carry), PID, "left")
        .withColumn(alias, F.when(F.col("_is_first"), F.col("_prev_range_last")).otherwise(F.col(alias)))
        .drop(PID, "_is_first", "_is_last", "_prev_range_last")
    )


def equal_count_groups(df: DataFrame, order_by: list[str | Column], n: int, alias: str,
                       num_ranges: int | None = None) -> DataFrame:
    """``ntile(n)`` over the whole table: sizes differ by at most 1, larger groups first."""
    ranked = global_row_number(df, order_by, "_pos", num_ranges)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    j = ranked.crossJoin(F.broadcast(total))  # one-row side
    q = F.floor(F.col("_total") / n)
    r = F.col("_total") - q * n
    big = r * (q + 1)
    pos = F.col("_pos")
    group = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big - 1) / q) + 1
    )
    return j.withColumn(alias, group.cast("int")).drop("_pos", "_total")
