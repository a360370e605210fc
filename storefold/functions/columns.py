"""Column expressions shared by the models.

All of these are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the surrogate-key hash uses in place of a NULL field, so that keys stay
# compatible with keys generated by the warehouse models.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column = "_fivetran_deleted") -> Column:
    """A replicated row is live when its soft-delete flag is NULL or false."""
    return ~F.coalesce(col(flag), F.lit(False))


def is_kept_by_audit(flag: str | Column = "_fivetran_deleted") -> Column:
    """Audits keep rows whose flag is exactly false; NULL flags are dropped too."""
    return F.coalesce(col(flag) == F.lit(False), F.lit(False))


def ts_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, so the session time zone cannot shift it."""
    return F.lit(value).cast("timestamp_ntz") if not isinstance(value, Column) else value


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def sunday_week(d: str | Column) -> Column:
    """Week of year where weeks start on Sunday and 1 January is always week 1."""
    d = col(d)
    return (
        F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1
    ).cast("int")


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of month boundaries crossed from start to end (12 x years + months)."""
    start, end = col(start), col(end)
    return (
        (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    ).cast("int")


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col(d), "EEEE")


def month_name(d: str | Column) -> Column:
    return F.date_format(col(d), "MMMM")


def year_month(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def money(c: str | Column) -> Column:
    return col(c).cast("decimal(18,2)")


def zero_if_null(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    return F.coalesce(col(c).cast(dtype), F.lit(0).cast(dtype))


def pct_or_zero(num: Column, den: Column) -> Column:
    """num / den x 100 as double, 0 unless den > 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double") * 100.0).otherwise(
        F.lit(0.0)
    )


def surrogate_key(*fields: str | Column) -> Column:
    """MD5 over the fields cast to text and joined by '-', NULL fields replaced."""
    parts = [F.coalesce(col(f).cast("string"), F.lit(SURROGATE_KEY_NULL)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def email_key(c: str | Column) -> Column:
    """Matching key for an email: lower-cased and trimmed; empty becomes NULL."""
    k = F.lower(F.trim(col(c)))
    return F.when(k != "", k)


def phone_key(c: str | Column) -> Column:
    """Digits only, a leading country code 27 replaced by 0; empty becomes NULL."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    k = F.when(digits.startswith("27"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(k != "", k)


def name_key(c: str | Column) -> Column:
    """Name key: Unicode NFC, lower-cased, trimmed, inner blanks collapsed; empty is NULL.

    Spark has no Unicode normaliser, so NFC runs in a vectorised pandas UDF; the rest
    of the key stays a native expression.
    """
    from storefold.functions.text import nfc

    k = F.trim(F.regexp_replace(F.lower(nfc(col(c))), r"\s+", " "))
    return F.when(k != "", k)


def status_equals(c: str | Column, value: str) -> Column:
    """Case- and surrounding-blank-insensitive comparison with a status word."""
    return F.coalesce(F.lower(F.trim(col(c))) == F.lit(value.lower()), F.lit(False))


def slugify(name: str) -> str:
    """Column-name slug: lower case, blanks to underscores, other symbols removed."""
    s = re.sub(r"\s+", "_", name.strip().lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return "_" + s if s[:1].isdigit() else s
