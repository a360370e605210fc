"""Tenant settings: every clock read, threshold and business constant in one place.

Jobs never read the wall clock. The reporting day is ``as_of``; thresholds default
to the values the business rules were written with and can be overridden per tenant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default reporting instant: midnight after the last day of the loaded history.
DEFAULT_AS_OF = dt.datetime(2025, 9, 1, 0, 0, 0)


@dataclass(frozen=True)
class Settings:
    as_of: dt.datetime = DEFAULT_AS_OF
    # Source freshness limits in hours (raw replicas).
    freshness_warn_hours: int = 24
    freshness_error_hours: int = 48
    # Inventory report stock bands.
    low_stock: int = 10
    normal_stock: int = 50
    # Sales-performance report start date.
    since: dt.date = dt.date(2020, 1, 1)
    # Business summary look-back in days.
    summary_days: int = 365
    # Sales tax default rate and start date.
    tax_rate: str = "0.0725"
    tax_since: dt.date = dt.date(2024, 1, 1)
    # Incremental merge look-back.
    merge_lookback_days: int = 3
    # Systems feeding the cross-system unions; a tenant without one leaves it out.
    systems: tuple[str, ...] = field(default=("shop", "erp", "ledger"))

    # Catalog schema of the raw tables, and the tenant's own names for some of them.
    schema: str = "default"
    table_names: dict[str, str] = field(default_factory=dict)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULTS = Settings()
