"""History-keeping loads: cursor-based incremental upsert and type-2 snapshots.

Parquet has no MERGE, so each operator returns the *next* state of the target as a
DataFrame; the caller writes it to a new location and never overwrites a path it is
still reading. Scalars such as the target's maximum cursor are joined in as one-row
DataFrames, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order_desc: list[str]) -> DataFrame:
    """First row per key by ``order_desc`` descending (a partial group limit applies)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def incremental_merge(
    target: DataFrame | None,
    source: DataFrame,
    key: list[str],
    cursor: str,
    lookback: str | None = "3 days",
) -> DataFrame:
    """Upsert source rows newer than the target's cursor (minus a look-back) on ``key``.

    Rows with ``cursor`` strictly greater than ``max(target.cursor) - lookback`` are
    taken (everything when the target is empty or absent), reduced to the newest row
    per key, and replace the target's rows with the same key. Re-running with no new
    source rows returns the same table.
    """
    cols = source.columns
    if target is None:
        return latest_per_key(source, key, [cursor]).select(*cols)
    bound = target.agg(F.max(cursor).alias("_max_cursor"))
    if lookback:
        bound = bound.select((F.col("_max_cursor") - F.expr(f"INTERVAL {lookback}")).alias("_max_cursor"))
    # An empty target has a NULL bound and takes every source row.
    fresh = source.crossJoin(F.broadcast(bound)).where(
        F.col("_max_cursor").isNull() | (F.col(cursor) > F.col("_max_cursor"))
    ).select(*cols)
    fresh = latest_per_key(fresh, key, [cursor])
    kept = target.select(*cols).join(fresh.select(*key), key, "left_anti")
    return kept.unionByName(fresh)


def _changed(cols: list[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def snapshot_scd2(
    history: DataFrame | None,
    current: DataFrame,
    key: list[str],
    check_cols: list[str],
    as_of: Column,
) -> DataFrame:
    """Type-2 snapshot: close the open version of changed keys and append a new one.

    ``history`` has the snapshot columns plus ``valid_from``, ``valid_to`` (NULL while
    open) and ``is_current``; ``current`` is the latest state of every key. A key whose
    checked columns differ (NULL-safely) from its open version gets the open version
    closed at ``as_of`` and a new open version. Keys absent from ``current`` stay
    open. Taking the same snapshot twice changes nothing.
    """
    snap_cols = current.columns
    new_rows = current.select(
        *snap_cols, as_of.alias("valid_from"), F.lit(None).cast(as_of_type(current, as_of)).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    if history is None:
        return new_rows
    open_ = history.where(F.col("valid_to").isNull()).alias("h")
    closed = history.where(F.col("valid_to").isNotNull())
    cur = current.alias("c")
    cond = None
    for k in key:
        e = F.col(f"h.{k}") == F.col(f"c.{k}")
        cond = e if cond is None else cond & e
    j = open_.join(cur, cond, "full")
    h_present = F.col(f"h.{key[0]}").isNotNull()
    c_present = F.col(f"c.{key[0]}").isNotNull()
    changed = h_present & c_present & _changed(check_cols, "h", "c")
    keep_open = j.where(h_present & ~changed).select("h.*")
    closing = j.where(changed).select("h.*").withColumn("valid_to", as_of).withColumn(
        "is_current", F.lit(False)
    )
    opening = j.where(changed | (c_present & ~h_present)).select(
        *[F.col(f"c.{c}").alias(c) for c in snap_cols],
        as_of.alias("valid_from"),
        F.lit(None).cast(as_of_type(current, as_of)).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed.unionByName(keep_open).unionByName(closing).unionByName(opening)


def as_of_type(df: DataFrame, as_of: Column) -> str:
    return df.select(as_of.alias("_t")).schema["_t"].dataType.simpleString()


def change_log_history(
    versions: DataFrame,
    key: list[str],
    version_ts: str,
    tracked: list[str],
) -> DataFrame:
    """Type-2 history rebuilt from a full change log.

    Equivalent to replaying ``snapshot_scd2`` once per version in ``version_ts`` order:
    a row opens at the first version of each key and at every version whose tracked
    columns differ NULL-safely from the previous version; it closes when the next row
    opens. Late versions fall into place by their timestamp, not their arrival.
    """
    w = Window.partitionBy(*key).orderBy(version_ts)
    prev = F.lag(F.struct(*tracked)).over(w)
    opened = versions.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*tracked))
    )
    w2 = Window.partitionBy(*key).orderBy(version_ts)
    return opened.select(
        *key,
        *tracked,
        F.col(version_ts).alias("valid_from"),
        F.lead(version_ts).over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
