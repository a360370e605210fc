"""Find which columns of a set of tables refer to which others, from their values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.session import stored

# Column types that are compared, each only with itself.
KINDS = ("string", "bigint")
# Longer texts are compared by their digest, which keeps the shuffle small.
DIGEST_ABOVE = 64


def _row_digest(rows: DataFrame) -> Column:
    """Equal for identical rows; which fields are NULL counts too, as the hash itself passes over them."""
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in rows.columns])
    return F.xxhash64(nulls, *[F.col(f"`{c}`") for c in rows.columns])


def _column_values(name: str, rows: DataFrame) -> DataFrame | None:
    """Each value of each compared column once, with ``repeated``: do two different rows hold it?"""
    entries = []
    for column, kind in rows.dtypes:
        if kind in KINDS:
            text = F.col(f"`{column}`").cast("string")
            short = F.when(F.length(text) > DIGEST_ABOVE, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)
            entries.append(F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("table"), F.lit(column).alias("column"), short.alias("value")))
    if not entries:
        return None
    cells = rows.select(_row_digest(rows).alias("row"), F.inline(F.array(*entries))).where("value is not null")
    return cells.groupBy("kind", "table", "column", "value").agg((F.min("row") != F.max("row")).alias("repeated"))


def discover_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns that share a value, with how many of the values of one the other has.

    For each value the columns that hold it are gathered, and equal sets of columns are counted. Pairs are made from
    those few sets, not from the values, so a value in many columns or a very frequent one costs no more than others.
    Repeated identical rows change nothing. Empty texts are no values, but two rows with one make a column not unique.
    """
    parts = [p for p in (_column_values(name, rows) for name, rows in tables.items()) if p is not None]
    holders = reduce(DataFrame.unionByName, parts).groupBy("kind", "value").agg(
        F.sort_array(F.collect_list(F.struct("table", "column", "repeated"))).alias("holders")
    )
    empty = (F.col("kind") == "string") & (F.col("value") == "")
    sets = stored(holders.groupBy("holders", empty.alias("empty")).agg(F.count(F.lit(1)).alias("n")), "column_sets")
    columns = sets.select("empty", "n", F.inline("holders")).groupBy("table", "column").agg(
        F.coalesce(F.sum(F.when(~F.col("empty"), F.col("n"))), F.lit(0)).alias("from_values"), (~F.max("repeated")).alias("is_unique")
    )
    ends = sets.where("not empty and size(holders) > 1").select("n", "holders", F.explode("holders").alias("a"))
    pairs = ends.select("n", "a", F.explode("holders").alias("b")).where("a <> b").groupBy(
        F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"),
        F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column"),
    ).agg(F.sum("n").alias("matched_values"))
    source = columns.select(F.col("table").alias("from_table"), F.col("column").alias("from_column"), "from_values")
    target = columns.select(F.col("table").alias("to_table"), F.col("column").alias("to_column"), F.col("is_unique").alias("to_is_unique"))
    return pairs.join(source, ["from_table", "from_column"]).join(target, ["to_table", "to_column"]).select(
        "from_table", "from_column", "to_table", "to_column", "from_values", "matched_values",
        (F.col("matched_values") / F.col("from_values")).alias("coverage"), "to_is_unique",
    )
