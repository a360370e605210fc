"""Marts: facts and dimensions over the staged and unified tables.

Aggregating marts aggregate before they join, so every join is one row per key on
the aggregated side. Windows only run over per-day series, whose size is bounded by
the calendar rather than by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefold.functions.columns import (
    date_lit,
    is_live,
    month_boundaries,
    month_name,
    sunday_week,
    ts_lit,
    weekday_name,
    zero_if_null,
)
from storefold.settings import DEFAULT_AS_OF
from storefold.plans.unify import (
    PAID_STATUSES,
    PENDING_STATUSES,
    SALES_TRANSACTIONS_SQL,
    UNIFIED_CUSTOMERS_SQL,
    UNIFIED_PRODUCTS_SQL,
)

DEC28 = "decimal(28,2)"


# ---------------------------------------------------------------- daily sales fact


def daily_sales_fact(transactions: DataFrame) -> DataFrame:
    """Daily revenue, tax, shipping and payment completion per system and currency.

    Grain: (sale_date, source_system, currency_code); a NULL date or currency is its
    own group. ``transaction_id`` is unique within a system, so the transaction
    count is a plain row count and only the customer count needs a distinct
    aggregate, which keeps the plan free of an ``Expand`` that would multiply rows.
    """
    agg = transactions.groupBy(
        F.col("transaction_date").alias("sale_date"), "source_system", "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("subtotal_amount").cast(DEC28).alias("gross_revenue"),
        F.sum("total_amount").cast(DEC28).alias("net_revenue"),
        F.sum("tax_amount").cast(DEC28).alias("total_tax"),
        F.sum("shipping_amount").cast(DEC28).alias("total_shipping"),
        F.avg("total_amount").cast("double").alias("avg_transaction_value"),
        F.min("total_amount").alias("min_transaction_value"),
        F.max("total_amount").alias("max_transaction_value"),
        F.count_if(F.col("status").isin(*PAID_STATUSES)).alias("paid_transactions"),
        F.count_if(F.col("status").isin(*PENDING_STATUSES)).alias("pending_transactions"),
        F.max("last_synced_at").alias("last_updated_at"),
    )
    d = F.col("sale_date")
    gross = F.col("gross_revenue")
    return agg.select(
        "sale_date",
        "source_system",
        "currency_code",
        F.year(d).alias("sale_year"),
        F.month(d).alias("sale_month"),
        weekday_name(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.concat(F.when(F.month(d) <= 6, "H1-").otherwise("H2-"), F.year(d).cast("string")).alias(
            "fiscal_half"
        ),
        "total_transactions",
        "unique_customers",
        "gross_revenue",
        "net_revenue",
        "total_tax",
        "total_shipping",
        "avg_transaction_value",
        "min_transaction_value",
        "max_transaction_value",
        "paid_transactions",
        "pending_transactions",
        (F.col("paid_transactions") / F.col("total_transactions") * 100.0).alias(
            "payment_completion_rate"
        ),
        F.when(gross > 0, F.col("total_tax").cast("double") / gross.cast("double") * 100.0)
        .otherwise(0.0)
        .alias("effective_tax_rate"),
        "last_updated_at",
    )


# ---------------------------------------------------------------- ERP customer marts


def customer_analytics(customer_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Value segment, recency status and average order per ERP customer."""
    value = F.col("total_value")
    days = F.datediff(date_lit(as_of.date()), F.col("last_order_date"))
    segment = (
        F.when(value >= 10000, "VIP")
        .when(value >= 5000, "High Value")
        .when(value >= 1000, "Medium Value")
        .otherwise("Low Value")
    )
    status = (
        F.when(days <= 30, "Active")
        .when(days <= 90, "At Risk")
        .when(days <= 180, "Dormant")
        .otherwise("Lost")
    )
    avg = F.when(
        (F.col("total_orders") > 0) & value.isNotNull(),
        F.round(value / F.col("total_orders"), 2).cast("decimal(18,2)"),
    ).otherwise(F.lit(0).cast("decimal(18,2)"))
    return customer_orders.select(
        "customer_id",
        "total_orders",
        "total_value",
        segment.alias("value_segment"),
        days.alias("days_since_last_order"),
        status.alias("customer_status"),
        avg.alias("avg_order_value"),
    )


def daily_revenue(erp_sale: DataFrame) -> DataFrame:
    """Daily ERP order counts and revenue with a running total and 7-row moving mean.

    The windows run without a partition key, but over one row per calendar day,
    so their input is bounded by the length of the history, not by the sales volume.
    """
    day = F.to_date("order_date")
    daily = (
        erp_sale.where(is_live() & F.col("order_date").isNotNull())
        .groupBy(day.alias("order_day"))
        .agg(
            F.count("id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("order_total").alias("total_revenue"),
            F.avg("order_total").cast("double").alias("avg_order_value"),
            F.max("order_total").alias("max_order_value"),
            F.min("order_total").alias("min_order_value"),
        )
    )
    running = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    last7 = Window.orderBy("order_day").rowsBetween(-6, 0)
    return daily.select(
        "order_day",
        "total_orders",
        "unique_customers",
        F.col("total_revenue").cast(DEC28).alias("total_revenue"),
        "avg_order_value",
        "max_order_value",
        "min_order_value",
        F.sum("total_revenue").over(running).cast(DEC28).alias("cumulative_revenue"),
        F.avg(F.col("total_revenue").cast("double")).over(last7).alias("revenue_7d_avg"),
    )


# ---------------------------------------------------------------- conformed dimensions


def dim_customers(
    unified_customers: DataFrame, transactions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Customer dimension over unified customers with value, orders, segment and status.

    Transactions are reduced to one row per customer key before the join.
    """
    per_key = (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy(F.concat_ws("_", "source_system", "customer_id").alias("customer_key"))
        .agg(
            F.sum("total_amount").alias("tx_value"),
            # (source_system, transaction_id) is unique, so rows count transactions
            F.count(F.lit(1)).alias("tx_orders"),
            F.min("transaction_date").alias("first_order_date"),
            F.max("transaction_date").alias("last_order_date"),
        )
    )
    j = unified_customers.join(per_key, "customer_key", "left")
    value = F.coalesce(
        F.col("lifetime_value").cast(DEC28), F.col("tx_value").cast(DEC28), F.lit(0).cast(DEC28)
    )
    orders = F.coalesce(
        F.col("total_orders").cast("bigint"), F.col("tx_orders"), F.lit(0).cast("bigint")
    )
    j = j.select("*", value.alias("_value"), orders.alias("_orders"))
    v, n = F.col("_value"), F.col("_orders")
    last = F.col("last_order_date").cast("timestamp_ntz")
    t = ts_lit(as_of)
    status = (
        F.when(F.col("last_order_date").isNull(), "Never Purchased")
        .when(last >= t - F.expr("INTERVAL 30 DAYS"), "Active")
        .when(last >= t - F.expr("INTERVAL 90 DAYS"), "At Risk")
        .when(last >= t - F.expr("INTERVAL 180 DAYS"), "Dormant")
        .otherwise("Churned")
    )
    segment = (
        F.when(v > 10000, "VIP")
        .when(v > 5000, "High Value")
        .when(v > 1000, "Medium Value")
        .when(v > 0, "Low Value")
        .otherwise("No Purchase")
    )
    return j.select(
        "customer_key",
        "source_system",
        "customer_name",
        "email",
        v.alias("total_value"),
        n.alias("total_orders"),
        segment.alias("value_segment"),
        "first_order_date",
        "last_order_date",
        status.alias("customer_status"),
        F.when(n > 0, F.round(v / n, 2).cast("decimal(18,2)"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("avg_order_value"),
        F.datediff(date_lit(as_of.date()), F.col("last_order_date")).alias("days_since_last_order"),
        F.datediff("last_order_date", "first_order_date").alias("customer_lifetime_days"),
        F.col("email").isNotNull().cast("int").alias("has_email"),
        F.col("phone").isNotNull().cast("int").alias("has_phone"),
    )


def dim_products(unified_products: DataFrame) -> DataFrame:
    """Product dimension with price, stock and margin tiers and completeness flags."""
    price = F.col("selling_price")
    stock = F.col("stock_quantity")
    margin = F.col("margin_percent")
    price_tier = (
        F.when(price >= 1000, "Premium")
        .when(price >= 100, "Mid-Range")
        .when(price >= 20, "Standard")
        .when(price > 0, "Budget")
        .otherwise("No Price")
    )
    stock_status = (
        F.when(stock > 100, "High Stock")
        .when(stock > 20, "Normal Stock")
        .when(stock > 0, "Low Stock")
        .when(stock == 0, "Out of Stock")
        .otherwise("Stock Unknown")
    )
    margin_tier = (
        F.when(margin >= 50, "High Margin")
        .when(margin >= 30, "Medium Margin")
        .when(margin >= 10, "Low Margin")
        .when(margin > 0, "Minimal Margin")
        .when(margin.isNull(), "Unknown Margin")
        .otherwise("Negative Margin")
    )
    return unified_products.select(
        "product_key",
        "product_name",
        F.coalesce("product_category", F.lit("Uncategorized")).alias("product_category"),
        "selling_price",
        F.coalesce(stock, F.lit(0).cast("decimal(28,4)")).alias("stock_quantity"),
        price_tier.alias("price_tier"),
        stock_status.alias("stock_status"),
        margin_tier.alias("margin_tier"),
        F.col("sku").isNotNull().cast("int").alias("has_sku"),
        price.isNotNull().cast("int").alias("has_price"),
        F.col("product_category").isNotNull().cast("int").alias("has_category"),
    )


def rep_name_key(c: str) -> F.Column:
    """Rep names compare ignoring case and trailing blanks."""
    return F.lower(F.rtrim(F.col(c)))


def dim_sales_rep(
    sales_reps: DataFrame, erp_sale: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sales-rep dimension plus the fixed members for unknown and online sales."""
    spark: SparkSession = sales_reps.sparkSession
    start = dt.date(2020, 1, 1)
    fixed = spark.createDataFrame(
        [
            ("MANUAL_UNKNOWN", "Unknown", "Unassigned", None, start),
            ("MANUAL_ONLINE", "Online Sales", "Online", "Commission", start),
        ],
        "rep_code string, rep_name string, territory string, employment_type string, start_date date",
    )
    reps = sales_reps.select(
        "rep_code", "rep_name", "territory", "employment_type", "start_date"
    ).unionByName(fixed)
    # Sales are reduced to one row per rep name before they meet the roster, so a rep
    # carrying a large share of the sales costs only a partial aggregate.
    first_sale = (
        erp_sale.where(is_live() & F.col("sales_representative").isNotNull())
        .groupBy(rep_name_key("sales_representative").alias("_rep"))
        .agg(F.min(F.to_date("order_date")).alias("first_sale_date"))
    )
    j = reps.join(first_sale, rep_name_key("rep_name") == F.col("_rep"), "left")
    terr = F.col("territory")
    team = (
        F.when(terr.isin("Cape Town", "Gauteng", "KZN"), terr)
        .when(terr == "Online", "Digital")
        .otherwise("Regional Team")
    )
    category = (
        F.when(terr == "Online", "Digital Sales")
        .when(F.col("employment_type") == "Commission", "Commission Sales")
        .when(terr == "Unassigned", "Unassigned")
        .otherwise("Salary Sales")
    )
    return j.select(
        F.md5("rep_code").alias("rep_key"),
        "rep_code",
        "rep_name",
        team.alias("team"),
        category.alias("rep_category"),
        "start_date",
        "first_sale_date",
        month_boundaries("start_date", date_lit(as_of.date())).alias("tenure_months"),
    )


# ---------------------------------------------------------------- ERP direct marts


def fct_sales(erp_sale: DataFrame) -> DataFrame:
    """ERP sales fact with defaulted amounts, gross profit and margin; undated sales kept."""
    sub_raw, cogs_raw = F.col("order_total_before_tax"), F.col("cogs_amount")
    subtotal = zero_if_null(sub_raw)
    profit = F.coalesce((sub_raw - cogs_raw).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    d = F.col("order_date")
    return (
        erp_sale.where(is_live())
        .select(
            F.col("id").alias("sale_id"),
            "customer_id",
            "order_number",
            "order_date",
            F.col("type").alias("sale_type"),
            F.col("status").alias("sale_status"),
            "order_status",
            "source_channel",
            F.col("combined_payment_status").alias("payment_status"),
            F.col("combined_invoice_status").alias("invoice_status"),
            F.col("combined_shipping_status").alias("shipping_status"),
            F.col("base_currency").alias("currency"),
            zero_if_null("order_total").alias("order_total"),
            zero_if_null("order_tax").alias("order_tax"),
            subtotal.alias("subtotal"),
            zero_if_null("cogs_amount").alias("cogs"),
            profit.alias("gross_profit"),
            F.date_format(d, "yyyyMMdd").alias("date_key"),
            F.year(d).alias("order_year"),
            F.month(d).alias("order_month"),
            F.quarter(d).alias("order_quarter"),
            weekday_name(d).alias("order_weekday"),
        )
        .withColumn(
            "gross_margin_percent",
            F.when(
                F.col("subtotal") > 0,
                F.round(F.col("gross_profit") / F.col("subtotal") * 100, 2).cast("decimal(18,2)"),
            ).otherwise(F.lit(0).cast("decimal(18,2)")),
        )
        .select(
            "sale_id", "customer_id", "order_number", "order_date", "sale_type", "sale_status",
            "order_status", "source_channel", "payment_status", "invoice_status",
            "shipping_status", "currency", "order_total", "order_tax", "subtotal", "cogs",
            "gross_profit", "gross_margin_percent", "date_key", "order_year", "order_month",
            "order_quarter", "order_weekday",
        )
    )


def fct_sales_simple(erp_sale: DataFrame) -> DataFrame:
    """Live, dated ERP sales with three defaulted amounts and calendar parts."""
    d = F.col("order_date")
    return erp_sale.where(is_live() & d.isNotNull()).select(
        F.col("id").alias("sale_id"),
        "customer_id",
        "order_number",
        "order_date",
        "status",
        zero_if_null("order_total").alias("order_total"),
        zero_if_null("order_tax").alias("order_tax"),
        zero_if_null("order_total_before_tax").alias("order_total_before_tax"),
        "base_currency",
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.quarter(d).alias("order_quarter"),
    )


def dim_customers_v2(erp_customer: DataFrame) -> DataFrame:
    """Live ERP customers whose status is Active (any case, surrounding blanks)."""
    active = F.lower(F.trim("status")) == "active"
    return erp_customer.where(is_live() & active).select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "email",
        "phone",
        "location",
        zero_if_null("credit_limit").alias("credit_limit"),
        zero_if_null("discount", "decimal(5,2)").alias("discount"),
        "price_tier",
        "payment_term",
        "currency",
        "is_on_credit_hold",
        "tax_rule",
        "tax_number",
        "sales_representative",
    )


def dim_products_v2(erp_product: DataFrame) -> DataFrame:
    """Live ERP products with retail, wholesale and tier-3 prices and weight defaulted."""
    return erp_product.where(is_live()).select(
        F.col("id").alias("product_id"),
        "sku",
        F.col("name").alias("product_name"),
        "barcode",
        "category",
        "brand",
        F.col("type").alias("product_type"),
        "status",
        "uom",
        zero_if_null("price_tier_1").alias("retail_price"),
        zero_if_null("price_tier_2").alias("wholesale_price"),
        zero_if_null("price_tier_3").alias("tier3_price"),
        zero_if_null("cost_price").alias("cost_price"),
        zero_if_null("weight", "decimal(18,4)").alias("weight"),
    )


def clean_sales_fact(erp_sale: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reporting sales fact: the simple fact plus month name, week and refresh stamp."""
    d = F.col("order_date")
    return fct_sales_simple(erp_sale).select(
        "*",
        month_name(d).alias("month_name"),
        sunday_week(d).alias("order_week"),
        ts_lit(as_of).alias("last_refreshed"),
    )


def clean_customer_dim(erp_customer: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reporting customer dimension: live customers of any status."""
    return erp_customer.where(is_live()).select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "email",
        "phone",
        "status",
        "location",
        zero_if_null("credit_limit").alias("credit_limit"),
        zero_if_null("discount", "decimal(5,2)").alias("discount"),
        "payment_term",
        "is_on_credit_hold",
        "last_modified_on",
        ts_lit(as_of).alias("last_refreshed"),
    )


def clean_product_dim(erp_product: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reporting product dimension: live products with defaulted prices and weight."""
    return erp_product.where(is_live()).select(
        F.col("id").alias("product_id"),
        "sku",
        F.col("name").alias("product_name"),
        "category",
        "brand",
        "status",
        zero_if_null("price_tier_1").alias("retail_price"),
        zero_if_null("price_tier_2").alias("wholesale_price"),
        zero_if_null(F.round("weight", 2), "decimal(10,2)").alias("weight"),
        ts_lit(as_of).alias("last_refreshed"),
    )



# Reference SQL (DuckDB dialect) for the marts; the test suite compares with it.
DAILY_SALES_FACT_SQL = f"""
WITH t AS ({SALES_TRANSACTIONS_SQL})
SELECT transaction_date AS sale_date, source_system, currency_code,
       year(transaction_date) AS sale_year, month(transaction_date) AS sale_month,
       strftime(transaction_date, '%A') AS day_of_week, day(transaction_date) AS day_of_month,
       CASE WHEN month(transaction_date) <= 6 THEN 'H1-' ELSE 'H2-' END || CAST(year(transaction_date) AS VARCHAR) AS fiscal_half,
       count(DISTINCT transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       sum(subtotal_amount) AS gross_revenue, sum(total_amount) AS net_revenue, sum(tax_amount) AS total_tax,
       sum(shipping_amount) AS total_shipping, avg(total_amount) AS avg_transaction_value,
       min(total_amount) AS min_transaction_value, max(total_amount) AS max_transaction_value,
       count(*) FILTER (WHERE status IN ('PAID', 'paid', 'AUTHORISED')) AS paid_transactions,
       count(*) FILTER (WHERE status IN ('pending', 'SUBMITTED', 'DRAFT')) AS pending_transactions,
       count(*) FILTER (WHERE status IN ('PAID', 'paid', 'AUTHORISED')) * 100.0 / count(DISTINCT transaction_id) AS payment_completion_rate,
       CASE WHEN sum(subtotal_amount) > 0 THEN sum(tax_amount) * 100.0 / sum(subtotal_amount) ELSE 0 END AS effective_tax_rate,
       max(last_synced_at) AS last_updated_at
FROM t GROUP BY transaction_date, source_system, currency_code
"""

CUSTOMER_ANALYTICS_SQL = """
WITH s AS (
  SELECT customer_id, count(DISTINCT id) AS n, sum(order_total) AS v, max(CAST(order_date AS DATE)) AS l
  FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false GROUP BY customer_id
), co AS (
  SELECT c.id AS customer_id, coalesce(s.n, 0) AS total_orders, s.v AS total_value, s.l AS last_order_date
  FROM erp_customer c LEFT JOIN s ON s.customer_id = c.id WHERE coalesce(c._fivetran_deleted, false) = false
)
SELECT customer_id, total_orders, total_value,
       CASE WHEN total_value >= 10000 THEN 'VIP' WHEN total_value >= 5000 THEN 'High Value'
            WHEN total_value >= 1000 THEN 'Medium Value' ELSE 'Low Value' END AS value_segment,
       CAST(DATE '2025-09-01' - last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN DATE '2025-09-01' - last_order_date <= 30 THEN 'Active'
            WHEN DATE '2025-09-01' - last_order_date <= 90 THEN 'At Risk'
            WHEN DATE '2025-09-01' - last_order_date <= 180 THEN 'Dormant' ELSE 'Lost' END AS customer_status,
       CASE WHEN total_orders > 0 AND total_value IS NOT NULL THEN round(CAST(total_value / total_orders AS DECIMAL(38,6)), 2) ELSE 0 END AS avg_order_value
FROM co
"""

DAILY_REVENUE_SQL = """
WITH d AS (
  SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT id) AS total_orders,
         count(DISTINCT customer_id) AS unique_customers, sum(order_total) AS total_revenue,
         avg(order_total) AS avg_order_value, max(order_total) AS max_order_value, min(order_total) AS min_order_value
  FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false AND order_date IS NOT NULL GROUP BY 1
)
SELECT *, sum(total_revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       avg(total_revenue) OVER (ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d_avg
FROM d
"""

DIM_CUSTOMERS_SQL = f"""
WITH uc AS ({UNIFIED_CUSTOMERS_SQL}), t AS ({SALES_TRANSACTIONS_SQL}),
agg AS (
  SELECT source_system || '_' || customer_id AS customer_key, sum(total_amount) AS v,
         count(DISTINCT transaction_id) AS n, min(transaction_date) AS f, max(transaction_date) AS l
  FROM t WHERE customer_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT uc.*, coalesce(uc.lifetime_value, agg.v, 0) AS tv, coalesce(uc.total_orders, agg.n, 0) AS tn,
         agg.f, agg.l
  FROM uc LEFT JOIN agg USING (customer_key)
)
SELECT customer_key, source_system, customer_name, email, tv AS total_value, tn AS total_orders,
       CASE WHEN tv > 10000 THEN 'VIP' WHEN tv > 5000 THEN 'High Value' WHEN tv > 1000 THEN 'Medium Value'
            WHEN tv > 0 THEN 'Low Value' ELSE 'No Purchase' END AS value_segment,
       f AS first_order_date, l AS last_order_date,
       CASE WHEN l IS NULL THEN 'Never Purchased'
            WHEN l >= TIMESTAMP '2025-09-01' - INTERVAL 30 DAY THEN 'Active'
            WHEN l >= TIMESTAMP '2025-09-01' - INTERVAL 90 DAY THEN 'At Risk'
            WHEN l >= TIMESTAMP '2025-09-01' - INTERVAL 180 DAY THEN 'Dormant' ELSE 'Churned' END AS customer_status,
       CASE WHEN tn > 0 THEN round(CAST(tv / tn AS DECIMAL(38,6)), 2) ELSE 0 END AS avg_order_value,
       CAST(DATE '2025-09-01' - l AS INTEGER) AS days_since_last_order, CAST(l - f AS INTEGER) AS customer_lifetime_days,
       CASE WHEN email IS NOT NULL THEN 1 ELSE 0 END AS has_email,
       CASE WHEN phone IS NOT NULL THEN 1 ELSE 0 END AS has_phone
FROM j
"""

DIM_PRODUCTS_SQL = f"""
WITH up AS ({UNIFIED_PRODUCTS_SQL})
SELECT product_key, product_name, coalesce(product_category, 'Uncategorized') AS product_category,
       selling_price, coalesce(stock_quantity, 0) AS stock_quantity,
       CASE WHEN selling_price >= 1000 THEN 'Premium' WHEN selling_price >= 100 THEN 'Mid-Range'
            WHEN selling_price >= 20 THEN 'Standard' WHEN selling_price > 0 THEN 'Budget' ELSE 'No Price' END AS price_tier,
       CASE WHEN stock_quantity > 100 THEN 'High Stock' WHEN stock_quantity > 20 THEN 'Normal Stock'
            WHEN stock_quantity > 0 THEN 'Low Stock' WHEN stock_quantity = 0 THEN 'Out of Stock' ELSE 'Stock Unknown' END AS stock_status,
       CASE WHEN margin_percent >= 50 THEN 'High Margin' WHEN margin_percent >= 30 THEN 'Medium Margin'
            WHEN margin_percent >= 10 THEN 'Low Margin' WHEN margin_percent > 0 THEN 'Minimal Margin'
            WHEN margin_percent IS NULL THEN 'Unknown Margin' ELSE 'Negative Margin' END AS margin_tier,
       CASE WHEN sku IS NOT NULL THEN 1 ELSE 0 END AS has_sku,
       CASE WHEN selling_price IS NOT NULL THEN 1 ELSE 0 END AS has_price,
       CASE WHEN product_category IS NOT NULL THEN 1 ELSE 0 END AS has_category
FROM up
"""


DIM_SALES_REP_SQL = """
WITH reps AS (
  SELECT rep_code, rep_name, territory, employment_type, start_date FROM sales_reps
  UNION ALL SELECT 'MANUAL_UNKNOWN', 'Unknown', 'Unassigned', NULL, DATE '2020-01-01'
  UNION ALL SELECT 'MANUAL_ONLINE', 'Online Sales', 'Online', 'Commission', DATE '2020-01-01'
), fs AS (
  SELECT lower(rtrim(sales_representative)) AS k, min(CAST(order_date AS DATE)) AS d
  FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false GROUP BY 1
)
SELECT md5(rep_code) AS rep_key, rep_code, rep_name,
       CASE WHEN territory IN ('Cape Town', 'Gauteng', 'KZN') THEN territory WHEN territory = 'Online' THEN 'Digital'
            ELSE 'Regional Team' END AS team,
       CASE WHEN territory = 'Online' THEN 'Digital Sales' WHEN employment_type = 'Commission' THEN 'Commission Sales'
            WHEN territory = 'Unassigned' THEN 'Unassigned' ELSE 'Salary Sales' END AS rep_category,
       start_date, fs.d AS first_sale_date,
       CAST((2025 - year(start_date)) * 12 + (9 - month(start_date)) AS INTEGER) AS tenure_months
FROM reps LEFT JOIN fs ON fs.k = lower(rtrim(rep_name))
"""

FCT_SALES_SQL = """
SELECT id AS sale_id, customer_id, order_number, order_date, type AS sale_type, status AS sale_status,
       order_status, source_channel, combined_payment_status AS payment_status,
       combined_invoice_status AS invoice_status, combined_shipping_status AS shipping_status,
       base_currency AS currency, coalesce(order_total, 0) AS order_total, coalesce(order_tax, 0) AS order_tax,
       coalesce(order_total_before_tax, 0) AS subtotal, coalesce(cogs_amount, 0) AS cogs,
       coalesce(order_total_before_tax - cogs_amount, 0) AS gross_profit,
       CASE WHEN coalesce(order_total_before_tax, 0) > 0
            THEN round(CAST(coalesce(order_total_before_tax - cogs_amount, 0) * 100.0 / order_total_before_tax AS DECIMAL(38,10)), 2) ELSE 0 END AS gross_margin_percent,
       strftime(order_date, '%Y%m%d') AS date_key, year(order_date) AS order_year, month(order_date) AS order_month,
       quarter(order_date) AS order_quarter, strftime(order_date, '%A') AS order_weekday
FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false
"""

FCT_SALES_SIMPLE_SQL = """
SELECT id AS sale_id, customer_id, order_number, order_date, status, coalesce(order_total, 0) AS order_total,
       coalesce(order_tax, 0) AS order_tax, coalesce(order_total_before_tax, 0) AS order_total_before_tax,
       base_currency, year(order_date) AS order_year, month(order_date) AS order_month, quarter(order_date) AS order_quarter
FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false AND order_date IS NOT NULL
"""

CLEAN_SALES_FACT_SQL = f"""
SELECT *, strftime(order_date, '%B') AS month_name,
       CAST(floor((dayofyear(order_date) + dayofweek(make_date(year(order_date), 1, 1)) - 1) / 7) + 1 AS INTEGER) AS order_week,
       TIMESTAMP '2025-09-01 00:00:00' AS last_refreshed
FROM ({FCT_SALES_SIMPLE_SQL})
"""

DIM_CUSTOMERS_V2_SQL = """
SELECT id AS customer_id, name AS customer_name, email, phone, location, coalesce(credit_limit, 0) AS credit_limit,
       coalesce(discount, 0) AS discount, price_tier, payment_term, currency, is_on_credit_hold, tax_rule,
       tax_number, sales_representative
FROM erp_customer WHERE coalesce(_fivetran_deleted, false) = false AND lower(trim(status)) = 'active'
"""

DIM_PRODUCTS_V2_SQL = """
SELECT id AS product_id, sku, name AS product_name, barcode, category, brand, type AS product_type, status, uom,
       coalesce(price_tier_1, 0) AS retail_price, coalesce(price_tier_2, 0) AS wholesale_price,
       coalesce(price_tier_3, 0) AS tier3_price, coalesce(cost_price, 0) AS cost_price, coalesce(weight, 0) AS weight
FROM erp_product WHERE coalesce(_fivetran_deleted, false) = false
"""

CLEAN_CUSTOMER_DIM_SQL = """
SELECT id AS customer_id, name AS customer_name, email, phone, status, location,
       coalesce(credit_limit, 0) AS credit_limit, coalesce(discount, 0) AS discount, payment_term,
       is_on_credit_hold, last_modified_on, TIMESTAMP '2025-09-01 00:00:00' AS last_refreshed
FROM erp_customer WHERE coalesce(_fivetran_deleted, false) = false
"""

CLEAN_PRODUCT_DIM_SQL = """
SELECT id AS product_id, sku, name AS product_name, category, brand, status,
       coalesce(price_tier_1, 0) AS retail_price, coalesce(price_tier_2, 0) AS wholesale_price,
       coalesce(CAST(round(weight, 2) AS DECIMAL(10,2)), 0) AS weight, TIMESTAMP '2025-09-01 00:00:00' AS last_refreshed
FROM erp_product WHERE coalesce(_fivetran_deleted, false) = false
"""
