"""Sinks: materialise a model as files, publish reporting tables, export for BI.

All writes go to a folder the caller names. Tables are written in full and replaced
as a whole (``mode("overwrite")``); every writer returns the table read back from
storage, so row counts and later reads reflect what was actually written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(
    df: DataFrame,
    path: str,
    cluster_by: list[str] | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table.

    ``cluster_by`` range-partitions on the columns and sorts within each file, so
    readers filtering on them skip whole files and row groups by min/max stats.
    ``partition_by`` adds directory partitions for coarse pruning (e.g. by month).
    """
    out = df
    if cluster_by:
        # Range partitioning samples the keys first, so file count follows AQE's
        # choice of partition count and each file covers one key range.
        out = out.repartitionByRange(*[F.col(c) for c in cluster_by]).sortWithinPartitions(
            *cluster_by
        )
    w = out.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return df.sparkSession.read.format(fmt).load(path)


#: Files, and so tasks, for each folder of a partitioned table.
FILES_PER_FOLDER = 8


def _write_all(
    tables: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None
) -> dict[str, str]:
    """Overwrite ``<root>/<name>`` for every table, submitting the writes together."""
    paths = {n: f"{root.rstrip('/')}/{n}" for n in tables}
    partition_by = partition_by or {}

    def write(name: str) -> None:
        table = tables[name]
        if name not in partition_by:
            table.write.mode("overwrite").parquet(paths[name])
            return
        # each folder gets a few files, however many tasks held its rows before
        columns = partition_by[name]
        spread = F.pmod(F.xxhash64(*table.columns), F.lit(FILES_PER_FOLDER))
        table = table.repartition(*columns, spread)
        table.write.mode("overwrite").partitionBy(*columns).parquet(paths[name])

    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        list(pool.map(write, tables))
    return paths


def publish_tables(
    tables: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None
) -> DataFrame:
    """Replace each named table under ``root``; return (table_name, row_count).

    ``partition_by`` names directory partition columns per table (e.g. a fact by year
    and month, so report queries on a period read only its files). Counts are read
    back from the written files, not from the inputs.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = _write_all(dict(tables), root, partition_by)
    out = None
    for name, path in paths.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


#: Decimal columns that are percentages or measures, not money.
NUMBER_COLUMNS = {"discount", "weight"}


def to_bi_types(df: DataFrame) -> DataFrame:
    """Coerce columns to BI types: money decimal(19,4), ratios and measures double, flags boolean."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f.name)
        if t.startswith("decimal") and f.name not in NUMBER_COLUMNS:
            c = c.cast("decimal(19,4)")
        elif t in ("float", "double") or t.startswith("decimal"):
            c = c.cast("double")
        elif t == "boolean" or f.name.startswith(("is_", "has_")):
            c = c.cast("boolean")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def bi_export(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table with BI types under ``root``; manifest (TableName, RowCount, Status)."""
    spark = next(iter(tables.values())).sparkSession
    paths = _write_all({n: to_bi_types(df) for n, df in tables.items()}, root)
    out = None
    for name, path in paths.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("TableName"),
            "RowCount",
            F.when(F.col("RowCount") > 0, "Success").otherwise("Empty").alias("Status"),
        )
        out = part if out is None else out.unionByName(part)
    return out
