"""Replenishment, and the executive sales page under its filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit, is_live, ts_lit, year_month
from storefold.plans.marts import clean_customer_dim, rep_name_key
from storefold.plans.measures import dated_sales
from storefold.plans.unify import distinct_movements
from storefold.settings import DEFAULT_AS_OF

DEC28 = "decimal(28,2)"
QTY28 = "decimal(28,4)"


def reorder_plan(erp_product: DataFrame, erp_stock_movement: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 window_days: int = 84, cover_days: int = 14, safety_factor: str = "1.5") -> DataFrame:
    """Reorder point and quantity to order of each live product at each location that sold it lately.

    The reorder point covers ``cover_days`` of the mean daily sales of the last ``window_days``, times the safety
    factor. Stock at one location never covers another.
    """
    moves = distinct_movements(erp_stock_movement, "product_id", "location", "movement_date", "movement_type", "quantity")
    sold = (F.col("movement_type") == "Sale") & (F.col("movement_date") >= ts_lit(as_of - dt.timedelta(days=window_days)))
    stock = moves.where(F.col("movement_date") < ts_lit(as_of)).groupBy("product_id", "location").agg(
        (-F.sum(F.when(sold, F.col("quantity")))).cast(QTY28).alias("units_sold"),
        F.sum("quantity").cast(QTY28).alias("current_stock"),
    ).where("units_sold > 0")
    live = erp_product.where(is_live()).select(F.col("id").alias("product_id"))
    cover = F.lit(Decimal(cover_days) * Decimal(safety_factor))
    short = F.col("reorder_point") - F.col("current_stock")
    return stock.join(live, "product_id", "left_semi").select(
        "product_id", "location", "units_sold", "current_stock",
        (F.col("units_sold") * cover / F.lit(window_days)).cast("decimal(28,6)").alias("reorder_point"),
    ).withColumn("order_quantity", F.when(short > 0, F.ceil(short)).otherwise(0).cast("bigint"))


def sales_dashboard(erp_sale: DataFrame, erp_customer: DataFrame, since: dt.date | None = dt.date(2025, 1, 1),
                    until: dt.date | None = dt.date(2025, 6, 30),
                    locations: tuple[str, ...] = ("Cape Town Warehouse", "Durban Store"), reps: tuple[str, ...] = ()) -> DataFrame:
    """Every visual of the sales page, as rows of (visual, label), over the sales that pass the filters.

    An empty filter keeps everything. Customers who tie at the end of the top ten all stay.
    """
    sales = dated_sales(erp_sale)
    if since:
        sales = sales.where(F.to_date("order_date") >= date_lit(since))
    if until:
        sales = sales.where(F.to_date("order_date") <= date_lit(until))
    if locations:
        sales = sales.where(F.col("location").isin(*locations))
    if reps:
        sales = sales.where(rep_name_key("sales_representative").isin(*[r.rstrip(" ").lower() for r in reps]))
    figures = [
        F.coalesce(F.sum("order_total"), F.lit(0)).cast(DEC28).alias("total_sales"),
        F.count_distinct("order_number").alias("orders"), F.count_distinct("customer_id").alias("customers"),
    ]
    visual = lambda name, label: F.struct(F.lit(name).alias("visual"), label.cast("string").alias("label"))
    labels = F.array(visual("month", year_month("order_date")), visual("location", F.col("location")), visual("rep", F.col("sales_representative")))
    groups = sales.select("*", F.inline(labels)).groupBy("visual", "label").agg(*figures)
    total = sales.agg(*figures).select(F.lit("total").alias("visual"), F.lit("All").alias("label"), "*")

    names = clean_customer_dim(erp_customer).select("customer_id", "customer_name")
    # one row per customer and order first, so that a customer with very many sales is spread before the join
    per_order = sales.groupBy("customer_id", "order_number").agg(F.sum("order_total").alias("order_total"))
    per_name = per_order.join(names, "customer_id").groupBy(F.col("customer_name").alias("label")).agg(*figures)
    rank = F.rank().over(Window.orderBy(F.desc("total_sales")))
    top = per_name.withColumn("rank", rank).where("rank <= 10").select(F.lit("top_customer").alias("visual"), *per_name.columns)
    average = F.when(F.col("orders") > 0, F.col("total_sales").cast("double") / F.col("orders")).otherwise(0.0)
    return total.unionByName(groups).unionByName(top).withColumn("avg_order", average)


# Reference SQL (DuckDB dialect).
_LIVE = "coalesce(_fivetran_deleted, false) = false"

REORDER_PLAN_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM erp_stock_movement WHERE movement_date < TIMESTAMP '2025-09-01'),
s AS (SELECT product_id, location, sum(quantity) AS current_stock,
             -sum(quantity) FILTER (WHERE movement_type = 'Sale' AND movement_date >= TIMESTAMP '2025-06-09') AS units_sold
      FROM m GROUP BY 1, 2),
p AS (SELECT *, CAST(units_sold AS DECIMAL(28,4)) * 0.25 AS reorder_point FROM s
      WHERE units_sold > 0 AND product_id IN (SELECT id FROM erp_product WHERE {_LIVE}))
SELECT product_id, location, units_sold, current_stock, reorder_point,
       CASE WHEN current_stock < reorder_point THEN ceil(reorder_point - current_stock) ELSE 0 END AS order_quantity
FROM p
"""

SALES_DASHBOARD_SQL = f"""
WITH s AS (SELECT *, coalesce(order_total, 0) AS amount FROM erp_sale
           WHERE {_LIVE} AND CAST(order_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
             AND location IN ('Cape Town Warehouse', 'Durban Store')),
u AS (SELECT 'month' AS visual, strftime(order_date, '%Y-%m') AS label, * FROM s
      UNION ALL SELECT 'location', location, * FROM s UNION ALL SELECT 'rep', sales_representative, * FROM s
      UNION ALL SELECT 'top_customer', c.name, s.* FROM s JOIN erp_customer c ON c.id = s.customer_id
      WHERE coalesce(c._fivetran_deleted, false) = false),
g AS (SELECT visual, label, sum(amount) AS total_sales, count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
      FROM u GROUP BY 1, 2
      QUALIFY visual <> 'top_customer' OR rank() OVER (PARTITION BY visual ORDER BY sum(amount) DESC) <= 10
      UNION ALL SELECT 'total', 'All', coalesce(sum(amount), 0), count(DISTINCT order_number), count(DISTINCT customer_id) FROM s)
SELECT *, CASE WHEN orders > 0 THEN CAST(total_sales AS DOUBLE) / orders ELSE 0 END AS avg_order FROM g
"""
