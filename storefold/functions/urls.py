"""URL parts as native string expressions (no Python per row)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes stripped before the host.
_SCHEME = r"^(https?://|android-app://)"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: str | Column) -> Column:
    """Host: the URL without a leading scheme, cut at the first '/' or '?'."""
    return F.regexp_extract(F.regexp_replace(_c(url), _SCHEME, ""), r"^([^/?]*)", 1)


def url_path(url: str | Column) -> Column:
    """Path after the first '/' that follows the host, before '?' or '#'; '' when none."""
    return F.regexp_extract(F.regexp_replace(_c(url), _SCHEME, ""), r"^[^/?]*/([^?#]*)", 1)


def url_parameter(url: str | Column, name: str) -> Column:
    """Value of query parameter ``name`` (after '?' or '&', up to '&' or '#'); '' is NULL."""
    v = F.regexp_extract(_c(url), r"[?&]" + re.escape(name) + r"=([^&#]*)", 1)
    return F.when(v != "", v)
