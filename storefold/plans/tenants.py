"""One job for several tenants, each with its own catalog schema, table names and systems."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.plans.unify import sales_transactions
from storefold.settings import Settings
from storefold.sources.catalog import CatalogTables

#: The table that each system's sales come from.
SALES_TABLES = {"ledger": "ledger_invoices", "erp": "erp_sale", "shop": "shop_orders"}


def tenant_transactions(spark: SparkSession, settings: Settings) -> DataFrame:
    """Sales transactions of the tenant's enabled systems; tables of other systems may be absent."""
    tables = CatalogTables(spark, settings.schema, settings.table_names)
    sources = [tables.table(name) if system in settings.systems else None for system, name in SALES_TABLES.items()]
    return sales_transactions(*sources, settings.systems)


def tenant_sales(spark: SparkSession, tenants: Mapping[str, Settings]) -> DataFrame:
    """Number and sum of transactions per tenant and enabled system, 0 for a system without any.

    Raises ``LookupError`` before anything runs if the table of an enabled system is absent.
    """
    totals = [
        tenant_transactions(spark, settings)
        .groupBy("source_system")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("total_amount"))
        .withColumn("tenant", F.lit(tenant))
        for tenant, settings in tenants.items()
    ]
    enabled = spark.createDataFrame(
        [(tenant, system) for tenant, settings in tenants.items() for system in settings.systems], "tenant string, source_system string"
    )
    return enabled.join(reduce(DataFrame.unionByName, totals), ["tenant", "source_system"], "left").select(
        "tenant",
        "source_system",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
    )
