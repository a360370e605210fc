"""Text helpers that Spark lacks as built-ins, as Arrow-batched pandas UDFs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F


@F.pandas_udf("string")
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form, so composed and decomposed accents compare equal."""
    return s.str.normalize("NFC")
