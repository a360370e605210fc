"""Approximate and sampled views for large-volume monitoring and manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import is_live, year_month


def approx_daily_distinct_customers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per (date, system)."""
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", "source_system")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def approx_order_value_quantiles(erp_sale: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of live sale totals per month.

    ``percentile_approx`` keeps a mergeable sketch per month with rank error about
    1 / accuracy and returns values that occur in the input.
    """
    sales = erp_sale.where(is_live() & F.col("order_total").isNotNull() & F.col("order_date").isNotNull())
    q = sales.groupBy(year_month("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "year_month", "n_sales",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(erp_sale_line: DataFrame, k: int = 20) -> DataFrame:
    """Top k products by units sold, all lines as delivered.

    The per-product sum is partially aggregated on every task, which is as cheap as
    a heavy-hitter sketch in Spark and exact; the top-k is a bounded sort.
    """
    per = (
        erp_sale_line.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("decimal(28,4)").alias("approx_units"))
    )
    return per.orderBy(F.col("approx_units").desc(), F.col("product_id")).limit(k)


def sample_sales_for_audit(erp_sale: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of live sales.

    Inclusion is decided by a seeded hash of the sale id, so the same seed and input
    give the same sample whatever the file layout or partitioning.
    """
    h = F.xxhash64(F.col("id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return erp_sale.where(is_live() & (u < fraction)).select("id", "order_number", "order_total")
