"""Join helpers that keep hot keys under control."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_null_key(key: Column, row_id: Column) -> Column:
    """A join key whose NULLs become distinct values that match nothing.

    Rows with a NULL key never match in an equi-join, but they still hash to one
    shuffle partition; giving each its own impossible key spreads them evenly.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000null:"), row_id.cast("string")))
