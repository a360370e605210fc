"""Generic data tests: each returns the violating rows or groups as a DataFrame.

An empty result means the test passes; ``failures`` turns a result into the count a
test runner compares with its warn and error limits. Row-level tests are filters and
stay map-only; grouped tests aggregate with map-side partial aggregation, so a value
or group holding a large share of the rows costs one partial aggregate per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.operators import ranking


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose value is outside the list; NULL passes."""
    return df.where(~F.col(column).isin(*values))


def check_not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct values that are in the forbidden list."""
    return df.where(F.col(column).isin(*values)).select(column).distinct()


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL key has no parent row."""
    parents = to.select(F.col(field).alias("_parent_key")).distinct()
    return df.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def count_orphans(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """One row, ``failures``: rows whose non-NULL key has no parent.

    Child rows are first counted per key, so the anti-join meets one row per key on
    each side however the child rows are spread over keys.
    """
    per_key = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = to.select(F.col(field).alias("_parent_key")).distinct()
    orphans = per_key.join(parents, F.col("_k") == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures"))


def check_relationships_where(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: str | Column | None = None,
    to_condition: str | Column | None = None,
) -> DataFrame:
    """``check_relationships`` with a filter on each side; repeated child rows kept."""
    child = df if from_condition is None else df.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    return check_relationships(child, column, parent, field)


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows outside either optional bound; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(F.coalesce(bad, F.lit(False)))


def check_expression(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(F.coalesce(~e, F.lit(False)))


def check_at_least_one(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups with no non-NULL value, as (by..., n_rows).

    An empty table fails with one row of NULL groups and ``n_rows`` 0. Counting per
    group (not after dropping NULLs) lets a grouped test actually fail.
    """
    by = by or []
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(column).alias("_non_null")
    )
    failing = counts.where(F.col("_non_null") == 0).drop("_non_null")
    empty = df.agg(F.count(F.lit(1)).alias("_total")).where(F.col("_total") == 0).select(
        *[F.lit(None).cast(df.schema[b].dataType).alias(b) for b in by],
        F.lit(0).cast("bigint").alias("n_rows"),
    )
    return failing.unionByName(empty)


def check_not_constant(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups with exactly one distinct non-NULL value, as (by..., column)."""
    by = by or []
    return (
        df.groupBy(*by)
        .agg(F.count_distinct(column).alias("_n"), F.max(column).alias(column))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def check_not_empty_string(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    c = F.trim(F.col(column)) if trim else F.col(column)
    return df.where(c == "")


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by: list[str] | None = None
) -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most], as (by..., share)."""
    by = by or []
    shares = df.groupBy(*by).agg(
        # NULL share on an empty group, which then passes
        F.try_divide(F.count(column), F.count(F.lit(1))).cast("double").alias("share")
    )
    return shares.where((F.col("share") < at_least) | (F.col("share") > at_most))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeated tuples of ``columns`` (NULLs group together), with their row counts."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_cardinality_equality(
    df: DataFrame, column: str, to: DataFrame, field: str
) -> DataFrame:
    """(value, count) pairs present on one side only, tagged left_only or right_only."""
    left = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    right = to.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return left.subtract(right).select(F.lit("left_only").alias("side"), "value", "n").unionByName(
        right.subtract(left).select(F.lit("right_only").alias("side"), "value", "n")
    )


def _counts(df: DataFrame, by: list[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def _joined_counts(a: DataFrame, b: DataFrame, by: list[str] | None) -> DataFrame:
    """Row counts of a and b per group, a missing count as 0, groups joined null-safely."""
    by = by or []
    if not by:
        return a.agg(F.count(F.lit(1)).alias("a")).crossJoin(b.agg(F.count(F.lit(1)).alias("b")))
    ca, cb = _counts(a, by, "a").alias("l"), _counts(b, by, "b").alias("r")
    cond = None
    for k in by:
        e = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = e if cond is None else cond & e
    j = ca.join(cb, cond, "full")
    return j.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in by],
        F.coalesce("a", F.lit(0)).cast("bigint").alias("a"),
        F.coalesce("b", F.lit(0)).cast("bigint").alias("b"),
    )


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Groups whose row counts differ, as (by..., a, b, diff = |a - b|)."""
    j = _joined_counts(a, b, by)
    return j.withColumn("diff", F.abs(F.col("a") - F.col("b"))).where(F.col("diff") != 0)


def check_fewer_rows_than(a: DataFrame, b: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., a, b, failures): a - b when a > b, 1 when equal, 0 when a < b.

    Without ``by`` the result always has one row; the test passes when failures = 0.
    """
    j = _joined_counts(a, b, by)
    fails = F.when(F.col("a") > F.col("b"), F.col("a") - F.col("b")).when(
        F.col("a") == F.col("b"), F.lit(1)
    ).otherwise(F.lit(0))
    return j.withColumn("failures", fails.cast("bigint"))


def check_equality(a: DataFrame, b: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows in the set difference either way, tagged a_minus_b or b_minus_a.

    ``subtract`` is a set difference (EXCEPT DISTINCT) that compares NULLs as equal.
    """
    cols = columns or a.columns
    a2, b2 = a.select(*cols), b.select(*cols)
    return a2.subtract(b2).select(F.lit("a_minus_b").alias("tag"), *cols).unionByName(
        b2.subtract(a2).select(F.lit("b_minus_a").alias("tag"), *cols)
    )


def check_recency(
    df: DataFrame,
    field: str,
    as_of: dt.datetime,
    interval: str = "1 day",
    by: list[str] | None = None,
    ignore_time: bool = False,
) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of - interval``; empty passes.

    With ``ignore_time`` both the field and the limit are compared as dates.
    """
    by = by or []
    value = F.col(field).cast("timestamp_ntz")
    limit = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {interval}")
    if ignore_time:
        value = F.to_date(value).cast("timestamp_ntz")
        limit = F.to_date(limit).cast("timestamp_ntz")
    newest = df.groupBy(*by).agg(F.max(value).alias("newest"))
    return newest.where(F.col("newest") < limit)


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    order_by: list[str] | None = None,
    by: list[str] | None = None,
    datepart: str | None = None,
) -> DataFrame:
    """Rows whose value differs from the previous row's plus ``interval``.

    Rows are ordered by ``order_by`` (default the value itself); the first row of each
    group passes. With ``datepart`` the step is a time interval. An ungrouped test uses
    a range-partitioned lag instead of a single-partition window.
    """
    order_by = order_by or [column]
    prev = f"previous_{column}"
    if by:
        w = Window.partitionBy(*by).orderBy(*order_by)
        lagged = df.withColumn(prev, F.lag(column).over(w))
    else:
        lagged = ranking.global_lag(df, order_by, column, prev)
    if datepart:
        expected = F.col(prev) + F.expr(f"INTERVAL {interval} {datepart}")
    else:
        expected = F.col(prev) + F.lit(interval)
    return lagged.where(F.col(prev).isNotNull() & (F.col(column) != expected))


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: list[str],
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Rows whose range is invalid or overlaps or (dis)connects wrongly with the next.

    ``gaps``: ``allowed`` (upper <= next lower), ``not_allowed`` (upper = next lower)
    or ``required`` (upper < next lower). A NULL upper bound means open and is only
    valid on the last row of a partition. Adds a ``reason`` column.
    """
    w = Window.partitionBy(*partition_by).orderBy(lower, upper)
    lo, hi = F.col(lower), F.col(upper)
    nxt = F.lead(lower).over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    with_next = df.withColumn("_next_lower", nxt).withColumn("_is_last", is_last)
    nl = F.col("_next_lower")
    bounds_ok = (lo <= hi) if zero_length_allowed else (lo < hi)
    bad_bounds = lo.isNull() | (hi.isNull() & ~F.col("_is_last")) | (hi.isNotNull() & ~bounds_ok)
    if gaps == "allowed":
        link_ok = hi <= nl
    elif gaps == "not_allowed":
        link_ok = hi == nl
    else:
        link_ok = hi < nl
    link_bad = ~F.col("_is_last") & ~F.coalesce(link_ok, F.lit(False))
    overlap = F.coalesce(hi > nl, F.lit(False))
    reason = (
        F.when(bad_bounds, "bounds")
        .when(link_bad & overlap, "overlap")
        .when(link_bad, "gap")
    )
    return (
        with_next.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("_next_lower", "_is_last")
    )


def source_freshness(
    tables: dict[str, DataFrame],
    as_of: dt.datetime,
    loaded_at: str = "_fivetran_synced",
    warn_hours: int = 24,
    error_hours: int = 48,
) -> DataFrame:
    """Per table: latest load time, whole hours of age and pass / warn / error."""
    parts = [
        df.agg(F.max(loaded_at).cast("timestamp_ntz").alias("max_loaded_at")).select(
            F.lit(name).alias("table_name"), "max_loaded_at"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age_micros = F.timestamp_diff(
        "MICROSECOND", F.col("max_loaded_at"), F.lit(as_of).cast("timestamp_ntz")
    )
    hour = 3_600_000_000
    age = F.floor(age_micros / F.lit(hour)).cast("bigint")
    return out.select(
        "table_name",
        "max_loaded_at",
        age.alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age_micros > error_hours * hour, "error")
        .when(age_micros > warn_hours * hour, "warn")
        .otherwise("pass")
        .alias("status"),
    )
