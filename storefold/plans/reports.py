"""Reporting views over the unified model: banded customer, sales and product lists
and a one-row business summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit
from storefold.plans.unify import SALES_TRANSACTIONS_SQL, UNIFIED_CUSTOMERS_SQL, UNIFIED_PRODUCTS_SQL
from storefold.settings import DEFAULTS, Settings

DEC28 = "decimal(28,2)"
DEC38_6 = "decimal(38,6)"


def customer_overview(unified_customers: DataFrame) -> DataFrame:
    """Unified customers with email and name, banded by order count and value.

    Sorted by lifetime value, then order count, both descending.
    """
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("int")
    value = F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(18,2)"))
    base = unified_customers.where(
        F.col("email").isNotNull() & F.col("customer_name").isNotNull()
    ).select("customer_key", "customer_name", "email", orders.alias("total_orders"),
             value.alias("lifetime_value"))
    n, v = F.col("total_orders"), F.col("lifetime_value")
    order_band = (
        F.when(n == 0, "New Customer")
        .when(n <= 5, "Regular Customer")
        .when(n <= 20, "Valued Customer")
        .otherwise("VIP Customer")
    )
    value_band = (
        F.when(v < 100, "Low Value")
        .when(v <= 500, "Medium Value")
        .when(v <= 2000, "High Value")
        .otherwise("Premium Value")
    )
    return base.select(
        "*", order_band.alias("order_band"), value_band.alias("value_band")
    ).orderBy(F.col("lifetime_value").desc(), F.col("total_orders").desc())


def sales_performance(transactions: DataFrame, since: dt.date = DEFAULTS.since) -> DataFrame:
    """Positive sales since a start date, banded by size, with a data-quality flag."""
    t = F.col("total_amount")
    size = (
        F.when(t < 50, "Small Order")
        .when(t <= 200, "Medium Order")
        .when(t <= 1000, "Large Order")
        .otherwise("Premium Order")
    )
    return transactions.where((F.col("transaction_date") >= date_lit(since)) & (t > 0)).select(
        "source_system",
        "transaction_id",
        "customer_id",
        "transaction_date",
        "status",
        "total_amount",
        size.alias("order_size"),
        F.when(F.col("customer_id").isNull(), "Missing Customer")
        .otherwise("Valid")
        .alias("data_quality_flag"),
    )


def inventory_status(unified_products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Products with name and SKU: markup over cost, stock and price bands, stock value."""
    stock = F.coalesce(F.col("stock_quantity"), F.lit(0).cast("decimal(28,4)"))
    base = unified_products.where(
        F.col("product_name").isNotNull() & F.col("sku").isNotNull()
    ).withColumn("stock", stock)
    price, cost, s = F.col("selling_price"), F.col("cost_price"), F.col("stock")
    markup = F.when(cost > 0, F.round((price - cost) / cost * 100, 2).cast("decimal(18,2)")).otherwise(
        F.lit(0).cast("decimal(18,2)")
    )
    stock_band = (
        F.when(s == 0, "Out of Stock")
        .when(s <= settings.low_stock, "Low Stock")
        .when(s <= settings.normal_stock, "Normal Stock")
        .otherwise("High Stock")
    )
    price_band = (
        F.when(price < 20, "Low Value Item")
        .when(price <= 100, "Medium Value Item")
        .when(price <= 500, "High Value Item")
        .otherwise("Premium Item")
    )
    return base.select(
        "product_key",
        "product_name",
        "sku",
        "stock",
        markup.alias("markup_percent"),
        stock_band.alias("stock_band"),
        price_band.alias("price_band"),
        (s * cost).cast(DEC38_6).alias("stock_value_cost"),
        (s * price).cast(DEC38_6).alias("stock_value_retail"),
    ).orderBy(F.col("stock_value_retail").desc(), F.col("stock").desc())


def _rounded_ratio(num, den, scale: float = 1.0):
    return F.when(den > 0, F.round(num.cast("double") / den.cast("double") * scale, 2)).otherwise(0.0)


def business_summary(
    transactions: DataFrame,
    unified_customers: DataFrame,
    unified_products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """One row: last year's sales, customer activation and product stock figures.

    Three global aggregates, each one row, joined by cross joins of one-row inputs.
    """
    since = F.date_sub(date_lit(settings.as_of_date), settings.summary_days)
    sales = transactions.where(F.col("transaction_date") >= since).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").cast(DEC28).alias("total_revenue"),
        F.avg("total_amount").cast("double").alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min("transaction_date").alias("first_sale_date"),
        F.max("transaction_date").alias("last_sale_date"),
    )
    customers = unified_customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("total_orders") > 0).alias("customers_with_orders"),
        F.sum("lifetime_value").cast(DEC28).alias("total_customer_value"),
    )
    stock = F.col("stock_quantity")
    products = unified_products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(stock > 0).alias("products_in_stock"),
        F.count_if(stock.isNull() | (stock == 0)).alias("products_out_of_stock"),
        F.sum(stock * F.col("cost_price")).cast(DEC38_6).alias("inventory_value_cost"),
    )
    row = sales.crossJoin(customers).crossJoin(products)
    return row.select(
        "total_transactions",
        "total_revenue",
        "avg_transaction_value",
        "unique_customers",
        "first_sale_date",
        "last_sale_date",
        "total_customers",
        "customers_with_orders",
        "total_customer_value",
        "total_products",
        "products_in_stock",
        "products_out_of_stock",
        "inventory_value_cost",
        _rounded_ratio(F.col("customers_with_orders"), F.col("total_customers"), 100.0).alias(
            "activation_rate"
        ),
        _rounded_ratio(F.col("products_out_of_stock"), F.col("total_products"), 100.0).alias(
            "out_of_stock_rate"
        ),
        F.when(
            F.col("unique_customers") > 0,
            F.round(F.col("total_revenue") / F.col("unique_customers"), 2).cast("double"),
        )
        .otherwise(0.0)
        .alias("revenue_per_customer"),
    )


# Reference SQL (DuckDB dialect) for the reporting views.


CUSTOMER_OVERVIEW_SQL = f"""
WITH u AS (SELECT customer_key, customer_name, email, coalesce(total_orders, 0) AS n,
                  coalesce(lifetime_value, 0) AS v FROM ({UNIFIED_CUSTOMERS_SQL})
           WHERE email IS NOT NULL AND customer_name IS NOT NULL)
SELECT customer_key, customer_name, email, n AS total_orders, v AS lifetime_value,
       CASE WHEN n = 0 THEN 'New Customer' WHEN n <= 5 THEN 'Regular Customer'
            WHEN n <= 20 THEN 'Valued Customer' ELSE 'VIP Customer' END AS order_band,
       CASE WHEN v < 100 THEN 'Low Value' WHEN v <= 500 THEN 'Medium Value'
            WHEN v <= 2000 THEN 'High Value' ELSE 'Premium Value' END AS value_band
FROM u
"""

SALES_PERFORMANCE_SQL = f"""
SELECT source_system, transaction_id, customer_id, transaction_date, status, total_amount,
       CASE WHEN total_amount < 50 THEN 'Small Order' WHEN total_amount <= 200 THEN 'Medium Order'
            WHEN total_amount <= 1000 THEN 'Large Order' ELSE 'Premium Order' END AS order_size,
       CASE WHEN customer_id IS NULL THEN 'Missing Customer' ELSE 'Valid' END AS data_quality_flag
FROM ({SALES_TRANSACTIONS_SQL}) WHERE transaction_date >= DATE '2020-01-01' AND total_amount > 0
"""

INVENTORY_STATUS_SQL = f"""
WITH p AS (SELECT *, coalesce(stock_quantity, 0) AS stock FROM ({UNIFIED_PRODUCTS_SQL})
           WHERE product_name IS NOT NULL AND sku IS NOT NULL)
SELECT product_key, product_name, sku, stock,
       CASE WHEN cost_price > 0 THEN round(CAST((selling_price - cost_price) * 100.0 / cost_price AS DECIMAL(38,6)), 2)
            ELSE 0 END AS markup_percent,
       CASE WHEN stock = 0 THEN 'Out of Stock' WHEN stock <= 10 THEN 'Low Stock'
            WHEN stock <= 50 THEN 'Normal Stock' ELSE 'High Stock' END AS stock_band,
       CASE WHEN selling_price < 20 THEN 'Low Value Item' WHEN selling_price <= 100 THEN 'Medium Value Item'
            WHEN selling_price <= 500 THEN 'High Value Item' ELSE 'Premium Item' END AS price_band,
       stock * cost_price AS stock_value_cost, stock * selling_price AS stock_value_retail
FROM p
"""

BUSINESS_SUMMARY_SQL = f"""
WITH s AS (SELECT count(*) AS total_transactions, sum(total_amount) AS total_revenue,
                  avg(total_amount) AS avg_transaction_value, count(DISTINCT customer_id) AS unique_customers,
                  min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
           FROM ({SALES_TRANSACTIONS_SQL}) WHERE transaction_date >= DATE '2025-09-01' - INTERVAL 365 DAY),
c AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE total_orders > 0) AS customers_with_orders,
             sum(lifetime_value) AS total_customer_value FROM ({UNIFIED_CUSTOMERS_SQL})),
p AS (SELECT count(*) AS total_products, count(*) FILTER (WHERE stock_quantity > 0) AS products_in_stock,
             count(*) FILTER (WHERE stock_quantity IS NULL OR stock_quantity = 0) AS products_out_of_stock,
             sum(stock_quantity * cost_price) AS inventory_value_cost FROM ({UNIFIED_PRODUCTS_SQL}))
SELECT s.*, c.*, p.*,
       CASE WHEN total_customers > 0 THEN round(customers_with_orders * 100.0 / total_customers, 2) ELSE 0 END AS activation_rate,
       CASE WHEN total_products > 0 THEN round(products_out_of_stock * 100.0 / total_products, 2) ELSE 0 END AS out_of_stock_rate,
       CASE WHEN unique_customers > 0 THEN round(CAST(total_revenue / unique_customers AS DECIMAL(38,6)), 2) ELSE 0 END AS revenue_per_customer
FROM s, c, p
"""
