"""Generic, schema-driven table transforms.

Each takes and returns DataFrames and is built from native column expressions, so
the work runs in whole-stage codegen on the executors; only schemas (metadata) are
inspected on the driver.
"""

from __future__ import annotations

import datetime as dt
import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from storefold.functions.columns import slugify, surrogate_key
from storefold.operators import ranking


def union_relations(
    relations: dict[str, DataFrame],
    column_override: dict[str, str] | None = None,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    source_column_name: str | None = "_source_relation",
    where: str | None = None,
) -> DataFrame:
    """UNION ALL over the column superset, in first-seen column order.

    Names match case-insensitively; a shared column takes the first relation's type
    (or the override) and other relations are cast to it; missing columns are NULL.
    ``include`` and ``exclude`` are mutually exclusive, case-insensitive lists.
    """
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include} if include else None
    exc = {c.lower() for c in exclude or []}
    order: list[str] = []
    types: dict[str, DataType | str] = {}
    names: dict[str, str] = {}
    for df in relations.values():
        for f in df.schema.fields:
            k = f.name.lower()
            if (inc is not None and k not in inc) or k in exc:
                continue
            if k not in types:
                order.append(k)
                names[k] = f.name
                types[k] = override.get(k, f.dataType)
    parts = []
    for rel_name, df in relations.items():
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        if source_column_name:
            cols.append(F.lit(rel_name).alias(source_column_name))
        for k in order:
            t = types[k]
            c = F.col(present[k]) if k in present else F.lit(None)
            cols.append(c.cast(t).alias(names[k]))
        part = df.where(where) if where else df
        parts.append(part.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relations_by_pattern(
    spark: SparkSession,
    available: dict[str, str],
    table_pattern: str,
    exclude: str | None = None,
) -> dict[str, DataFrame]:
    """Every available table whose name matches a SQL LIKE pattern, case-insensitively.

    ``available`` maps table names to their storage paths; matches come back in name
    order as DataFrames ready for ``union_relations``.
    """
    def like(name: str, pattern: str) -> bool:
        glob = pattern.lower().replace("%", "*").replace("_", "?")
        return fnmatch.fnmatchcase(name.lower(), glob)

    names = sorted(n for n in available if like(n, table_pattern) and not (exclude and like(n, exclude)))
    return {n: spark.read.parquet(available[n]) for n in names}


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column | str]) -> DataFrame:
    """First row per ``partition_by`` in ``order_by`` order; a winner holding NULLs is kept."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def pivot(
    df: DataFrame,
    keys: list[str],
    column: str,
    values: list,
    value_column: str,
    agg: str = "sum",
    cmp: str = "=",
    then_value=None,
    else_value=0,
    prefix: str = "",
    suffix: str = "",
    quote_identifiers: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate column per listed value; empty cells get ``else_value``.

    A row contributes to the cell of value v when ``column <cmp> v`` holds (``cmp`` one
    of =, !=, <, <=, >, >=); ``distinct`` aggregates distinct contributions only.
    Output names are the values slugified unless ``quote_identifiers`` is set.
    """
    ops = {
        "=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    }
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp}")
    fn = getattr(F, f"{agg}_distinct", None) if distinct else getattr(F, agg)
    if fn is None:
        raise ValueError(f"no distinct form of {agg}")
    cols = []
    for v in values:
        then = F.col(value_column) if then_value is None else F.lit(then_value)
        cell = F.when(ops[cmp](F.col(column), F.lit(v)), then).otherwise(F.lit(else_value))
        name = f"{prefix}{v if quote_identifiers else slugify(str(v))}{suffix}"
        cols.append(fn(cell).alias(name))
    return df.groupBy(*keys).agg(*cols)


def surrogate_keys(df: DataFrame, fields: list[str], name: str = "surrogate_key") -> DataFrame:
    """Add an MD5 surrogate key over ``fields`` (NULLs replaced by a marker text)."""
    return df.withColumn(name, surrogate_key(*fields))


def unpivot(
    df: DataFrame,
    exclude: list[str],
    columns: list[str] | None = None,
    remove: list[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Columns to (id..., field, value) rows; NULL values are kept, booleans become text."""
    remove = set(remove or [])
    cols = columns or [c for c in df.columns if c not in exclude and c not in remove]
    casted = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return casted.unpivot(exclude, cols, field_name, value_name)


def date_spine(spark: SparkSession, datepart: str, start: dt.date, end: dt.date) -> DataFrame:
    """One row per period from ``start`` up to but excluding ``end``: ``date_<part>``."""
    start_lit = F.lit(start).cast("date")
    if datepart == "day":
        n = (end - start).days
        expr = F.date_add(start_lit, F.col("id").cast("int"))
    elif datepart == "week":
        n = -(-(end - start).days // 7)
        expr = F.date_add(start_lit, (F.col("id") * 7).cast("int"))
    elif datepart == "month":
        n = (end.year - start.year) * 12 + end.month - start.month
        expr = F.add_months(start_lit, F.col("id").cast("int"))
    elif datepart == "year":
        n = end.year - start.year
        expr = F.add_months(start_lit, (F.col("id") * 12).cast("int"))
    else:
        raise ValueError(f"unsupported datepart {datepart}")
    out = spark.range(max(n, 0)).select(expr.alias(f"date_{datepart}"))
    return out.where(F.col(f"date_{datepart}") < F.lit(end).cast("date"))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` 1..upper_bound."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def column_values(
    df: DataFrame,
    column: str,
    max_records: int | None = None,
    where: str | None = None,
) -> DataFrame:
    """Distinct values with their counts, most frequent first; ties by value, NULL last.

    ``rank`` is the 1-based position; ``max_records`` keeps ranks up to it. The
    ranking runs over one row per distinct value, after a partial aggregation.
    """
    src = df.where(where) if where else df
    counts = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("value").asc_nulls_last()]
    if max_records is not None:
        # top-k: a partial group limit keeps at most k rows per task before the sort
        w = Window.orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_records)
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    return ranking.global_row_number(counts, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def star(
    df: DataFrame, exclude: list[str] | None = None, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """All columns except ``exclude`` (case-insensitive), optionally renamed."""
    exc = {c.lower() for c in exclude or []}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in exc])


def safe_add(*cols: str | Column) -> Column:
    """Sum treating NULL as 0."""
    out = None
    for c in cols:
        v = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
        out = v if out is None else out + v
    return out


def safe_subtract(*cols: str | Column) -> Column:
    """First minus the rest, NULL as 0."""
    vals = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)) for c in cols]
    out = vals[0]
    for v in vals[1:]:
        out = out - v
    return out


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """NULL on a zero or NULL divisor (or a NULL dividend)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n / d)


def null_safe_measures(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """Add derived measure columns built with ``safe_add`` / ``safe_subtract`` / ``safe_divide``."""
    return df.withColumns(specs)


def bucket_histogram(df: DataFrame, column: str, lo: float, hi: float, n: int) -> DataFrame:
    """Rows per equal-width bucket of ``column`` over [lo, hi) in ``n`` buckets.

    Values below ``lo`` fall in bucket 0, values at or above ``hi`` in ``n + 1``; an
    edge value belongs to the upper bucket; NULL values get bucket NULL.
    """
    b = F.expr(f"width_bucket({column}, {lo}, {hi}, {n})").cast("bigint")
    return df.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles; ``unit`` mi or km."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    a = (
        F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    )
    a = F.when(a > 1, 1.0).otherwise(a)  # rounding, for opposite points
    miles = 2 * 3961 * F.asin(F.sqrt(a))
    return miles * 1.60934 if unit == "km" else miles


def distance_rollup(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, keys: list[str], unit: str = "mi"
) -> DataFrame:
    """Per key: trips, total and mean great-circle distance."""
    d = haversine_km(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2), unit)
    return df.withColumn("_d", d).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_d").alias(f"total_distance_{unit}"),
        F.avg("_d").alias(f"avg_distance_{unit}"),
    )


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; other columns unchanged."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def align_schema(df: DataFrame, columns: list[tuple[str, str, object]], rename: dict[str, str] | None = None) -> DataFrame:
    """Project ``df`` onto a tenant column list ``[(name, type, default)]``.

    A present column (or its source named in ``rename``) is copied and cast; an
    absent one takes its typed default on every row. Output follows the list order.
    """
    rename = rename or {}
    present = {c.lower(): c for c in df.columns}
    out = []
    for name, dtype, default in columns:
        src = rename.get(name, name)
        if src.lower() in present:
            out.append(F.col(present[src.lower()]).cast(dtype).alias(name))
        else:
            out.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*out)
