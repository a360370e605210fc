"""Landing load: truncate-and-reload typed copies of the raw replicas.

Each landing table keeps every raw row that has its key (and, for named entities, its
name), soft-deleted and repeated rows included, stamped with ``extracted_at``. Row
counts are gathered with ``Observation`` during the write itself, so loading a table
reads it once.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storefold.functions.columns import ts_lit

# Landing contract per source table: (key column, name column or None).
LANDING_TABLES = {
    "erp_customer": ("id", "name"),
    "erp_product": ("id", "name"),
    "erp_sale": ("id", None),
    "ledger_contacts": ("contact_id", "name"),
    "ledger_invoices": ("invoice_id", None),
    "shop_customers": ("id", None),
    "shop_orders": ("id", None),
}


def _keep(key: str, name: str | None):
    keep = F.col(key).isNotNull()
    return keep & F.col(name).isNotNull() if name else keep


def landing_rows(raw: DataFrame, key: str, name: str | None, as_of: dt.datetime) -> DataFrame:
    """Raw rows that have a key (and name), all columns kept, plus ``extracted_at``."""
    return raw.where(_keep(key, name)).withColumn("extracted_at", ts_lit(as_of))


def extract_load(
    tables: dict[str, DataFrame], landing_root: str, as_of: dt.datetime
) -> DataFrame:
    """Reload every landing table under ``landing_root``; one count row per table.

    A rerun overwrites each table in full, so running twice leaves the same tables.
    """
    spark = next(iter(tables.values())).sparkSession

    def load(table: str) -> tuple[str, int, int]:
        key, name = LANDING_TABLES[table]
        counts = Observation(f"{table}_counts")
        keep = _keep(key, name)
        observed = tables[table].observe(
            counts, F.count(F.lit(1)).alias("seen"), F.count_if(keep).alias("kept")
        )
        landing_rows(observed, key, name, as_of).write.mode("overwrite").parquet(
            f"{landing_root.rstrip('/')}/{table}"
        )
        n = counts.get
        return table, n["kept"], n["seen"] - n["kept"]

    # The tables are independent, so their write jobs are submitted together and
    # share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        counts = list(pool.map(load, tables))
    return spark.createDataFrame(
        counts, "table_name string, rows_loaded bigint, rows_rejected bigint"
    )
