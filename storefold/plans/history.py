"""Type-2 histories: shop order status from the change log, customer tiers from snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit, is_live
from storefold.operators.history import change_log_history, latest_per_key
from storefold.plans import marts

# Columns whose change opens a new history row.
TRACKED = ["financial_status", "fulfillment_status", "cancelled_at"]


def order_status_history(shop_orders: DataFrame) -> DataFrame:
    """One row per status period of every order, with valid_from, valid_to, is_current.

    Versions are first made distinct per (id, updated_at), keeping the latest
    delivery; the per-order windows then see at most a handful of rows each.
    """
    versions = latest_per_key(
        shop_orders.select("id", "updated_at", "_fivetran_synced", *TRACKED),
        ["id", "updated_at"],
        ["_fivetran_synced"],
    )
    return change_log_history(versions, ["id"], "updated_at", TRACKED)


#: Columns of the customer tier history.
TIERS = ["value_segment", "customer_status"]


def customer_periods(erp_sale: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Live sales summed per customer and the first run that sees them, so that each run reads a few rows."""
    runs = F.array(*[date_lit(d) for d in sorted(run_dates)])
    first_run = F.array_min(F.filter(runs, lambda d: F.to_date("order_date") < d))
    return (
        erp_sale.where(is_live())
        .groupBy("customer_id", first_run.alias("first_run"))
        .agg(
            F.count("id").alias("total_orders"),
            F.sum("order_total").alias("total_value"),
            F.max(F.to_date("order_date")).alias("last_order_date"),
        )
        .where("first_run is not null and customer_id is not null")
    )


def customer_tiers(erp_customer: DataFrame, periods: DataFrame, day: dt.date) -> DataFrame:
    """Value segment and activity status of every customer created before ``day``, by the sales before it."""
    sales = periods.where(F.col("first_run") <= date_lit(day)).groupBy("customer_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_value").alias("total_value"),
        F.max("last_order_date").alias("last_order_date"),
    )
    created = F.to_date("created_date") < date_lit(day)
    customers = erp_customer.where(is_live() & created).select(F.col("id").alias("customer_id")).distinct()
    midnight = dt.datetime.combine(day, dt.time())
    return marts.customer_analytics(customers.join(sales, "customer_id", "left"), midnight).select("customer_id", *TIERS)
