"""Reference data kept as CSV files (tax rates, territory maps and the like)."""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def seed_load(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headed CSV seed with an explicit schema (no type inference pass)."""
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST")


def shipped_seed(spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
    """A seed that comes with the library (``storefold/seeds``): a few rows, read where the job starts."""
    types = spark.createDataFrame([], schema).schema
    lines = resources.files("storefold").joinpath("seeds", f"{name}.csv").read_text("utf-8").splitlines()
    rows = [tuple(r[c] or None for c in types.names) for r in csv.DictReader(lines)]
    text = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in types.names))
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types.fields])
