"""Reading the corpus tables, keeping intermediate results, and bounding a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from storefold.session import stored as written
from storefold.sources.raw import read_table

__all__ = ["in_chunks", "read_table", "with_fields", "written"]


def with_fields(docs: DataFrame, found: Column) -> DataFrame:
    """``docs`` with the fields of the struct ``found`` as further columns."""
    name = "_found"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, found).select(*docs.columns, f"{name}.*")


def in_chunks(batches: Iterator[pd.Series], characters: int = 2_000_000) -> Iterator[pd.Series]:
    """The same texts in pieces of about so many characters at most; a longer text comes alone."""
    for texts in batches:
        size = np.cumsum([len(x) if x is not None else 0 for x in texts])
        start = 0
        while start < len(texts):
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + characters, "right")))
            yield texts.iloc[start:stop]
            start = stop
