"""Report measures over the reporting sales fact: KPIs, to-date totals, month over
month, top customers, drill-down, product performance and a weekday-hour heat map.

All of them aggregate first; windows run only over per-day or per-month series or
with a top-k limit that Spark applies per task before the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import is_live, year_month
from storefold.plans import marts

DEC28 = "decimal(28,2)"


def dated_sales(erp_sale: DataFrame) -> DataFrame:
    """Reporting fact rows (live, dated ERP sales) with location and rep attached.

    The fact is a projection of erp_sale, so the attributes come from the same row
    instead of a join back on the sale id.
    """
    d = F.col("order_date")
    zero = F.lit(0).cast("decimal(18,2)")
    return erp_sale.where(is_live() & d.isNotNull()).select(
        F.col("id").alias("sale_id"),
        "customer_id",
        "order_number",
        "order_date",
        "status",
        F.coalesce("order_total", zero).alias("order_total"),
        F.coalesce("order_tax", zero).alias("order_tax"),
        F.coalesce("order_total_before_tax", zero).alias("order_total_before_tax"),
        F.year(d).alias("order_year"),
        F.quarter(d).alias("order_quarter"),
        F.month(d).alias("order_month"),
        "location",
        "sales_representative",
    )


def sales_kpis(erp_sale: DataFrame) -> DataFrame:
    """Headline KPIs per (location, year_month)."""
    s = dated_sales(erp_sale)
    agg = s.groupBy("location", year_month("order_date").alias("year_month")).agg(
        F.sum("order_total").cast(DEC28).alias("total_sales"),
        F.count_distinct("order_number").alias("orders_distinct"),
        F.count(F.lit(1)).alias("orders_rows"),
        F.sum("order_tax").cast(DEC28).alias("total_tax"),
        F.sum("order_total_before_tax").cast(DEC28).alias("net_sales"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.when(F.col("status") == "COMPLETED", F.col("order_total")).otherwise(0))
        .cast(DEC28)
        .alias("completed_sales"),
    )
    return agg.select(
        "location",
        "year_month",
        "total_sales",
        "orders_distinct",
        "orders_rows",
        F.when(
            F.col("orders_distinct") > 0, F.col("total_sales").cast("double") / F.col("orders_distinct")
        ).otherwise(0.0).alias("avg_order"),
        "total_tax",
        "net_sales",
        "customers",
        "completed_sales",
    )


def sales_to_date(erp_sale: DataFrame) -> DataFrame:
    """Daily sales with month-to-date and year-to-date running totals."""
    daily = (
        dated_sales(erp_sale)
        .groupBy(F.to_date("order_date").alias("sale_day"))
        .agg(F.sum("order_total").cast(DEC28).alias("day_sales"))
    )
    y, m = F.year("sale_day"), F.month("sale_day")
    upto = Window.unboundedPreceding
    mtd = Window.partitionBy(y, m).orderBy("sale_day").rowsBetween(upto, 0)
    ytd = Window.partitionBy(y).orderBy("sale_day").rowsBetween(upto, 0)
    return daily.select(
        "sale_day",
        "day_sales",
        F.sum("day_sales").over(mtd).cast(DEC28).alias("mtd_sales"),
        F.sum("day_sales").over(ytd).cast(DEC28).alias("ytd_sales"),
    )


def sales_month_over_month(erp_sale: DataFrame) -> DataFrame:
    """Monthly sales against the immediately preceding calendar month (gaps not bridged)."""
    monthly = (
        dated_sales(erp_sale)
        .groupBy(F.year("order_date").alias("_y"), F.month("order_date").alias("_m"))
        .agg(F.sum("order_total").cast(DEC28).alias("month_sales"))
        .withColumn("_idx", F.col("_y") * 12 + F.col("_m"))
    )
    prev_w = Window.orderBy("_idx").rangeBetween(-1, -1)
    zero = F.lit(0).cast(DEC28)
    out = monthly.withColumn(
        "prev_month_sales", F.coalesce(F.sum("month_sales").over(prev_w), zero).cast(DEC28)
    )
    change = (F.col("month_sales") - F.col("prev_month_sales")).cast(DEC28)
    return out.select(
        F.format_string("%04d-%02d", "_y", "_m").alias("year_month"),
        "month_sales",
        "prev_month_sales",
        change.alias("change"),
        F.when(
            F.col("prev_month_sales") != 0,
            change.cast("double") / F.col("prev_month_sales").cast("double") * 100.0,
        ).otherwise(0.0).alias("growth_percent"),
    )


def top_customers(erp_sale: DataFrame, erp_customer: DataFrame, n: int = 10) -> DataFrame:
    """Top n customer names by sales; ties at the boundary all stay.

    Sales are summed per customer before the join, so a walk-in customer with a large
    share of them arrives there as one row.
    """
    names = marts.clean_customer_dim(erp_customer).select("customer_id", "customer_name")
    per_name = (
        dated_sales(erp_sale)
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("sales"))
        .join(names, "customer_id")
        .groupBy("customer_name")
        .agg(F.sum("sales").cast(DEC28).alias("sales"))
    )
    w = Window.orderBy(F.col("sales").desc())
    return per_name.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


# Grouping sets of the drill-down and the level each one is reported as.
DRILLDOWN_LEVELS = [
    ("year", ["order_year"]),
    ("quarter", ["order_year", "order_quarter"]),
    ("month", ["order_year", "order_quarter", "order_month"]),
    ("location", ["location"]),
    ("rep", ["sales_representative"]),
]
DRILLDOWN_COLS = ["order_year", "order_quarter", "order_month", "location", "sales_representative"]


def sales_drilldown(erp_sale: DataFrame) -> DataFrame:
    """KPIs at year, quarter and month level and per location and rep, in one result.

    ``grouping_id`` tells the levels apart, so a NULL location or rep stays its own group
    within its level. Grouping sets copy each row once per level, and once more for every
    distinct count beside another measure. So each measure is computed on its own, from
    rows that are first reduced to what it needs.
    """
    s = dated_sales(erp_sale)
    sets = [[F.col(c) for c in cols] for _, cols in DRILLDOWN_LEVELS]

    def per_level(rows: DataFrame, measure: F.Column) -> DataFrame:
        grouped = rows.groupingSets(sets, *[F.col(c) for c in DRILLDOWN_COLS])
        return grouped.agg(F.grouping_id(*DRILLDOWN_COLS).alias("_gid"), measure)

    sums = s.groupBy(*DRILLDOWN_COLS).agg(F.sum("order_total").alias("order_total"))
    orders = s.select(*DRILLDOWN_COLS, "order_number").distinct()
    customers = s.select(*DRILLDOWN_COLS, "customer_id").distinct()
    agg = (
        per_level(sums, F.sum("order_total").cast(DEC28).alias("total_sales"))
        .unionByName(per_level(orders, F.count_distinct("order_number").alias("orders")), allowMissingColumns=True)
        .unionByName(per_level(customers, F.count_distinct("customer_id").alias("customers")), allowMissingColumns=True)
        .groupBy("_gid", *DRILLDOWN_COLS)
        .agg(*[F.max(c).alias(c) for c in ("total_sales", "orders", "customers")])
    )
    level = None
    for name, cols in DRILLDOWN_LEVELS:
        gid = sum(1 << (len(DRILLDOWN_COLS) - 1 - i) for i, c in enumerate(DRILLDOWN_COLS) if c not in cols)
        level = F.when(F.col("_gid") == gid, name) if level is None else level.when(F.col("_gid") == gid, name)
    return agg.select(level.alias("level"), *DRILLDOWN_COLS, "total_sales", "orders", "customers")


def product_performance(erp_sale_line: DataFrame, erp_product: DataFrame, erp_sale: DataFrame) -> DataFrame:
    """Units and revenue by brand and product, with brand subtotals and a grand total.

    Lines are summed per product before they meet the catalogue: one product (freight)
    sits on a large share of them.
    """
    lines = erp_sale_line.select("id", "sale_id", "product_id", "quantity", "line_total").distinct()
    live_sales = erp_sale.where(is_live()).select(F.col("id").alias("sale_id"))
    lines = lines.join(live_sales, "sale_id", "left_semi")
    sold = lines.groupBy(F.col("product_id").alias("_sold")).agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total")
    )
    prods = erp_product.select(F.col("id").alias("product_id"), "brand", F.col("price_tier_1").alias("_price"))
    j = sold.join(prods, F.col("_sold") == F.col("product_id"), "left")
    agg = j.rollup("brand", "product_id").agg(
        F.grouping_id("brand", "product_id").alias("_gid"),
        F.sum("quantity").cast("decimal(28,4)").alias("units"),
        F.sum("line_total").cast(DEC28).alias("revenue"),
        F.max("_price").alias("_price"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "brand").otherwise("total")
    return agg.select(
        level.alias("level"),
        "brand",
        "product_id",
        "units",
        "revenue",
        F.when(F.col("_gid") == 0, F.col("_price")).cast("decimal(18,2)").alias("retail_price"),
    )


def sales_heatmap(erp_sale: DataFrame) -> DataFrame:
    """ERP sales by weekday (1 = Sunday) and hour of day."""
    f = marts.fct_sales(erp_sale).where(F.col("order_date").isNotNull())
    return f.groupBy(
        F.dayofweek("order_date").alias("weekday"), F.hour("order_date").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(DEC28).alias("total_sales"),
    )


# Reference SQL (DuckDB dialect) for the report measures.
_DATED = """
SELECT id AS sale_id, customer_id, order_number, order_date, status, coalesce(order_total, 0) AS order_total,
       coalesce(order_tax, 0) AS order_tax, coalesce(order_total_before_tax, 0) AS order_total_before_tax,
       location, sales_representative
FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false AND order_date IS NOT NULL
"""

SALES_KPIS_SQL = f"""
SELECT location, strftime(order_date, '%Y-%m') AS year_month, sum(order_total) AS total_sales,
       count(DISTINCT order_number) AS orders_distinct, count(*) AS orders_rows,
       CASE WHEN count(DISTINCT order_number) > 0 THEN sum(order_total) / count(DISTINCT order_number) ELSE 0 END AS avg_order,
       sum(order_tax) AS total_tax, sum(order_total_before_tax) AS net_sales, count(DISTINCT customer_id) AS customers,
       sum(CASE WHEN status = 'COMPLETED' THEN order_total ELSE 0 END) AS completed_sales
FROM ({_DATED}) GROUP BY 1, 2
"""

SALES_TO_DATE_SQL = f"""
WITH d AS (SELECT CAST(order_date AS DATE) AS sale_day, sum(order_total) AS day_sales FROM ({_DATED}) GROUP BY 1)
SELECT sale_day, day_sales,
       sum(day_sales) OVER (PARTITION BY year(sale_day), month(sale_day) ORDER BY sale_day) AS mtd_sales,
       sum(day_sales) OVER (PARTITION BY year(sale_day) ORDER BY sale_day) AS ytd_sales
FROM d
"""

SALES_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS year_month, year(order_date) * 12 + month(order_date) AS idx,
                  sum(order_total) AS month_sales FROM ({_DATED}) GROUP BY 1, 2),
j AS (SELECT m.year_month, m.month_sales, coalesce(p.month_sales, 0) AS prev_month_sales
      FROM m LEFT JOIN m p ON p.idx = m.idx - 1)
SELECT year_month, month_sales, prev_month_sales, month_sales - prev_month_sales AS change,
       CASE WHEN prev_month_sales <> 0 THEN (month_sales - prev_month_sales) * 100.0 / prev_month_sales ELSE 0 END AS growth_percent
FROM j
"""

TOP_CUSTOMERS_SQL = f"""
WITH s AS (SELECT c.name AS customer_name, sum(d.order_total) AS sales FROM ({_DATED}) d
           JOIN erp_customer c ON c.id = d.customer_id AND coalesce(c._fivetran_deleted, false) = false
           GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 10
"""

SALES_DRILLDOWN_SQL = f"""
WITH d AS (SELECT *, year(order_date) AS order_year, quarter(order_date) AS order_quarter,
                  month(order_date) AS order_month FROM ({_DATED}))
SELECT 'year' AS level, order_year, NULL AS order_quarter, NULL AS order_month, NULL AS location, NULL AS sales_representative,
       sum(order_total) AS total_sales, count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
FROM d GROUP BY order_year
UNION ALL SELECT 'quarter', order_year, order_quarter, NULL, NULL, NULL, sum(order_total), count(DISTINCT order_number),
       count(DISTINCT customer_id) FROM d GROUP BY order_year, order_quarter
UNION ALL SELECT 'month', order_year, order_quarter, order_month, NULL, NULL, sum(order_total), count(DISTINCT order_number),
       count(DISTINCT customer_id) FROM d GROUP BY order_year, order_quarter, order_month
UNION ALL SELECT 'location', NULL, NULL, NULL, location, NULL, sum(order_total), count(DISTINCT order_number),
       count(DISTINCT customer_id) FROM d GROUP BY location
UNION ALL SELECT 'rep', NULL, NULL, NULL, NULL, sales_representative, sum(order_total), count(DISTINCT order_number),
       count(DISTINCT customer_id) FROM d GROUP BY sales_representative
"""

PRODUCT_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT * FROM erp_sale_line
           WHERE sale_id IN (SELECT id FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false)),
j AS (SELECT p.id AS product_id, p.brand, p.price_tier_1, l.quantity, l.line_total
      FROM l LEFT JOIN erp_product p ON p.id = l.product_id)
SELECT 'detail' AS level, brand, product_id, sum(quantity) AS units, sum(line_total) AS revenue, max(price_tier_1) AS retail_price
FROM j GROUP BY brand, product_id
UNION ALL SELECT 'brand', brand, NULL, sum(quantity), sum(line_total), NULL FROM j GROUP BY brand
UNION ALL SELECT 'total', NULL, NULL, sum(quantity), sum(line_total), NULL FROM j
"""

SALES_HEATMAP_SQL = """
SELECT dayofweek(order_date) + 1 AS weekday, hour(order_date) AS hour, count(*) AS orders,
       sum(coalesce(order_total, 0)) AS total_sales
FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false AND order_date IS NOT NULL GROUP BY 1, 2
"""
