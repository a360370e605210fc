"""Customer profiles, per-sale economics, anomaly flags, commissions, shipping,
dimension extension, order reconciliation and simple enrichment joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from storefold.functions.columns import date_lit, is_live, money, year_month, zero_if_null
from storefold.operators import ranking
from storefold.operators.joins import spread_null_key
from storefold.plans import staging
from storefold.plans.marts import rep_name_key
from storefold.session import stored
from storefold.settings import DEFAULT_AS_OF, DEFAULTS, Settings

DEC28 = "decimal(28,2)"


def customer_rfm(erp_customer: DataFrame, erp_sale: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary profile per live ERP customer with dated sales.

    Deciles are equal-count groups over the whole customer list; they use a
    range-partitioned global ranking rather than a single-partition window.
    """
    today = date_lit(as_of.date())
    since_12m = F.add_months(today, -12)
    d = F.to_date("order_date")
    sales = erp_sale.where(is_live() & F.col("order_date").isNotNull())
    per = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),  # sale ids are unique
        F.sum("order_total").cast(DEC28).alias("total_value"),
        F.avg("order_total").cast("double").alias("avg_order_value"),
        F.min(d).alias("first_order_date"),
        F.max(d).alias("last_order_date"),
        F.count_distinct(year_month("order_date")).alias("active_months"),
        F.sum(F.when(d >= since_12m, F.col("order_total")).otherwise(0)).cast(DEC28).alias("revenue_12m"),
    )
    live = erp_customer.where(is_live()).select(F.col("id").alias("customer_id"))
    prof = per.join(live, "customer_id", "left_semi")
    r12, rec = F.col("revenue_12m"), F.datediff(today, F.col("last_order_date"))
    prof = prof.select(
        "*",
        F.datediff("last_order_date", "first_order_date").alias("lifetime_days"),
        rec.alias("recency_days"),
        F.when(r12 >= 10000, "VIP").when(r12 >= 5000, "Gold").when(r12 >= 1000, "Silver")
        .otherwise("Bronze").alias("value_tier"),
        F.when(rec <= 30, "Active").when(rec <= 90, "At Risk").when(rec <= 365, "Dormant")
        .otherwise("Churned").alias("recency_status"),
    )
    prof = ranking.equal_count_groups(
        stored(prof, "customer-profiles"), [F.col("total_value").desc_nulls_last(), F.col("customer_id").asc()], 10, "value_decile"
    )
    prof = ranking.equal_count_groups(
        prof, [F.col("orders").desc(), F.col("customer_id").asc()], 10, "frequency_decile"
    )
    return prof.select(
        "customer_id", "orders", "total_value", "avg_order_value", "first_order_date",
        "last_order_date", "lifetime_days", "recency_days", "active_months", "revenue_12m",
        "value_tier", "recency_status", "value_decile", "frequency_decile",
    )


def sales_contribution(erp_sale: DataFrame) -> DataFrame:
    """Per live sale: contribution margin and ratio, days to ship-by, date parts."""
    sub, cogs = F.col("order_total_before_tax"), F.col("cogs_amount")
    contribution = (sub - cogs).cast("decimal(18,2)")
    return erp_sale.where(is_live()).select(
        "id",
        contribution.alias("contribution"),
        F.when(sub != 0, contribution.cast("double") / sub.cast("double")).alias("contribution_ratio"),
        F.datediff(F.to_date("ship_by"), F.to_date("order_date")).alias("days_to_ship"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    )


def daily_anomalies(erp_sale: DataFrame, day: dt.date = dt.date(2025, 8, 31), baseline_days: int = 30) -> DataFrame:
    """Flag the day's sale count and revenue against the previous days' mean and stddev.

    Only the baseline window is read (the date filter reaches the scan), the daily
    series is at most ``baseline_days + 1`` rows, and missing days count as 0.
    """
    spark: SparkSession = erp_sale.sparkSession
    start = day - dt.timedelta(days=baseline_days)
    d = F.to_date("order_date")
    daily = (
        erp_sale.where(
            is_live()
            & (F.col("order_date") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
            & (F.col("order_date") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
        )
        .groupBy(d.alias("day"))
        .agg(F.count(F.lit(1)).cast("double").alias("n_sales"),
             F.sum("order_total").cast("double").alias("revenue"))
    )
    spine = spark.range(0, baseline_days + 1).select(
        F.date_sub(date_lit(day), F.col("id").cast("int")).alias("day")
    )
    full = spine.join(daily, "day", "left").fillna(0.0, subset=["n_sales", "revenue"])
    full = full.withColumn("_is_day", F.col("day") == date_lit(day))
    out = None
    for metric in ("n_sales", "revenue"):
        part = full.agg(
            F.max(F.when(F.col("_is_day"), F.col(metric))).alias("value"),
            F.avg(F.when(~F.col("_is_day"), F.col(metric))).alias("baseline_mean"),
            F.stddev_samp(F.when(~F.col("_is_day"), F.col(metric))).alias("baseline_stddev"),
        ).select(F.lit(metric).alias("metric"), "*")
        out = part if out is None else out.unionByName(part)
    z = F.when(F.col("baseline_stddev") != 0,
               F.abs(F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return out.withColumn("z_score", z).withColumn("is_anomaly", F.col("z_score") > 2)


def live_sale_lines(erp_sale_line: DataFrame, erp_sale: DataFrame, *cols: str) -> DataFrame:
    """Sale lines (re-delivered copies once) of live sales, with sale columns ``cols``."""
    lines = erp_sale_line.select("id", "sale_id", "product_id", "quantity", "line_total").distinct()
    sales = erp_sale.where(is_live()).select(F.col("id").alias("sale_id"), *cols)
    return lines.join(sales, "sale_id")


def sales_commission(erp_sale_line: DataFrame, erp_sale: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Commission per line from the sale's rep (matched by name) and the rep's rate."""
    lines = live_sale_lines(erp_sale_line, erp_sale, "sales_representative")
    reps = sales_reps.groupBy(rep_name_key("rep_name").alias("_rep")).agg(
        F.min_by("rep_code", "rep_code").alias("rep_code"),
        F.min_by("commission_rate", "rep_code").alias("commission_rate"),
    )
    j = lines.join(reps, rep_name_key("sales_representative") == F.col("_rep"), "left")
    rate = F.coalesce(F.col("commission_rate"), F.lit(0)).cast("decimal(5,4)")
    return j.select(
        F.col("id").alias("line_id"),
        "sale_id",
        "rep_code",
        "line_total",
        rate.alias("commission_rate"),
        F.round(F.col("line_total") * rate, 2).cast("decimal(18,2)").alias("commission"),
    )


def sales_with_shipping(shop_order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Shop lines with the order's shipping charged on its lowest line id."""
    lines = shop_order_lines.select("id", "order_id", "quantity", "price", "total_discount").distinct()
    orders = staging.stg_shop_orders(shop_orders).select("order_id", "shipping")
    j = lines.join(orders, "order_id")
    first = F.min("id").over(Window.partitionBy("order_id"))
    amount = (F.col("quantity") * F.col("price") - F.coalesce("total_discount", F.lit(0))).cast("decimal(18,2)")
    ship = F.when(F.col("id") == first, F.col("shipping")).otherwise(F.lit(0)).cast("decimal(18,2)")
    out = j.select(F.col("id").alias("line_id"), "order_id", amount.alias("line_amount"), ship.alias("shipping_cost"))
    return out.withColumn("total_with_shipping", (F.col("line_amount") + F.col("shipping_cost")).cast("decimal(18,2)"))


EXTRAS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("tax_exempt", BooleanType()),
        StructField("segment_code", StringType()),
    ]
)


def extend_customer_dimension(erp_customer: DataFrame, extras: DataFrame | None = None) -> DataFrame:
    """Customer dimension plus optional attributes, defaulted when absent."""
    spark = erp_customer.sparkSession
    if extras is None:
        extras = spark.createDataFrame([], EXTRAS_SCHEMA)
    dim = erp_customer.where(is_live()).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "tax_rule"
    )
    ex = extras.select("customer_id", F.col("tax_exempt").alias("_x_tax"), F.col("segment_code").alias("_x_seg"))
    j = dim.join(ex, "customer_id", "left")
    return j.select(
        "customer_id",
        "customer_name",
        F.coalesce("_x_tax", F.coalesce(F.col("tax_rule") == "Exempt", F.lit(False))).alias("tax_exempt"),
        F.coalesce("_x_seg", F.lit("STANDARD")).alias("segment_code"),
    )


def _referenced_orders(erp_sale: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Live ERP sales and current shop orders with ``ref``, the reference that their invoices carry."""
    erp = erp_sale.where(is_live()).select(
        F.lit("erp").alias("source_system"), F.col("order_number").alias("source_ref"), money("order_total").alias("order_total")
    )
    shop = staging.current_shop_orders(shop_orders).where(is_live()).select(
        F.lit("shop").alias("source_system"), F.col("name").alias("source_ref"), money("total_price").alias("order_total")
    )
    return erp.unionByName(shop).withColumn("ref", _reference("source_ref"))


def _reference(c: str) -> Column:
    return F.when(F.trim(c) != "", F.trim(c))


def _sales_invoices(ledger_invoices: DataFrame) -> DataFrame:
    return ledger_invoices.where(is_live() & (F.col("type") == "ACCREC")).withColumn("ref", _reference("reference"))


def unlinked_invoices(erp_sale: DataFrame, shop_orders: DataFrame, ledger_invoices: DataFrame) -> DataFrame:
    """Live sales invoices whose reference is NULL, blank or names no ERP sale or shop order."""
    known = _referenced_orders(erp_sale, shop_orders).select("ref").distinct()
    return _sales_invoices(ledger_invoices).join(known, "ref", "left_anti").drop("ref")


def reconcile_orders(erp_sale: DataFrame, shop_orders: DataFrame, ledger_invoices: DataFrame) -> DataFrame:
    """Reconcile ERP sales and shop orders with ledger sales invoices by reference.

    Orders meet the sum of their invoices, one row per trimmed reference, so no order fans out. An invoice
    whose reference is NULL, blank or unknown stays a row of its own.
    """
    invoiced = _sales_invoices(ledger_invoices).where("ref is not null").groupBy("ref").agg(F.sum("total").cast(DEC28).alias("invoiced_total"))
    linked = _referenced_orders(erp_sale, shop_orders).join(invoiced, "ref", "left").drop("ref")
    only = unlinked_invoices(erp_sale, shop_orders, ledger_invoices).select(
        F.lit("ledger_only").alias("source_system"), F.col("reference").alias("source_ref"),
        F.lit(None).cast("decimal(18,2)").alias("order_total"), F.col("total").cast(DEC28).alias("invoiced_total"),
    )
    allrows = linked.unionByName(only)
    diff = (F.col("order_total") - F.col("invoiced_total")).cast(DEC28)
    status = (
        F.when(F.col("source_system") == "ledger_only", "invoice_only")
        .when(F.col("invoiced_total").isNull(), "not_invoiced")
        .when(diff == 0, "matched")
        .otherwise("amount_mismatch")
    )
    return allrows.select(
        "source_system", "source_ref", "order_total", "invoiced_total",
        diff.alias("difference"), status.alias("status"),
    )


def sales_with_customer(erp_sale: DataFrame, erp_customer: DataFrame) -> DataFrame:
    """Live ERP sales with the name of their customer (any delete state).

    Sales without a customer are spread over all tasks; adaptive execution splits a
    customer with very many sales.
    """
    names = erp_customer.select(F.col("id").alias("_id"), F.col("name").alias("customer_name"))
    sales = erp_sale.where(is_live()).select("id", "order_number", "order_date", "order_total", "customer_id")
    return sales.join(names, spread_null_key(F.col("customer_id"), F.col("id")) == F.col("_id"), "left").select(
        "id", "order_number", "order_date", "order_total", "customer_id", "customer_name"
    )


def customer_purchase_history(erp_customer: DataFrame, erp_sale: DataFrame) -> DataFrame:
    """Per live customer: orders, value and last order (deleted sales included)."""
    per = erp_sale.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").alias("_value"),
        F.max("order_date").alias("last_order_date"),
    )
    cust = erp_customer.where(is_live()).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
        "credit_limit", "is_on_credit_hold",
    )
    return cust.join(per, "customer_id", "left").select(
        "customer_id", "customer_name", "credit_limit", "is_on_credit_hold",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("_value"), F.lit(0)).cast(DEC28).alias("total_value"),
        "last_order_date",
    )


def _taxed_sales(erp_sale: DataFrame, settings: Settings, rates: DataFrame | None) -> DataFrame:
    """Live sales on or after the start date, with ``amount``, ``tax_rate`` and ``tax``."""
    since = F.lit(dt.datetime.combine(settings.tax_since, dt.time())).cast("timestamp_ntz")
    sales = erp_sale.where(is_live() & (F.col("order_date") >= since)).withColumn("amount", zero_if_null("order_total_before_tax"))
    rate = F.lit(settings.tax_rate).cast("decimal(6,4)")
    if rates is not None:
        own = rates.select("location", F.col("tax_rate").cast("decimal(6,4)").alias("_rate"))
        sales, rate = sales.join(own, "location", "left"), F.coalesce("_rate", rate)
    sales = sales.withColumn("tax_rate", rate)
    return sales.withColumn("tax", F.round(F.col("amount") * F.col("tax_rate"), 2).cast("decimal(18,2)"))


def sales_tax(erp_sale: DataFrame, settings: Settings = DEFAULTS, rates: DataFrame | None = None) -> DataFrame:
    """Tax per live sale on or after the start date at the tenant's (or location's) rate.

    ``rates`` is an optional (location, tax_rate) table, one row per location.
    """
    return _taxed_sales(erp_sale, settings, rates).select("id", "location", "amount", "tax_rate", "tax")


def tax_return(erp_sale: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Tax due against tax charged per location and month; every sale's tax is rounded before it is added.

    ``rates`` is a (location, tax_rate) table, one row per location. Locations that it does not name, and sales
    without one, have the tenant's rate.
    """
    total = lambda c: F.sum(c).cast(DEC28)
    rows = _taxed_sales(erp_sale, settings, rates).groupBy("location", year_month("order_date").alias("year_month"), "tax_rate").agg(
        F.count(F.lit(1)).alias("sales"), total("amount").alias("taxable_amount"), total("tax").alias("tax_due"),
        total(zero_if_null("order_tax")).alias("tax_charged"),
    )
    return rows.select(
        "location", "year_month", "sales", "tax_rate", "taxable_amount", "tax_due", "tax_charged",
        (F.col("tax_charged") - F.col("tax_due")).cast(DEC28).alias("difference"),
    )


# Reference SQL (DuckDB dialect) for the profiles, reconciliations and joins.
_LIVE = "coalesce(_fivetran_deleted, false) = false"

CUSTOMER_RFM_SQL = f"""
WITH s AS (SELECT * FROM erp_sale WHERE {_LIVE} AND order_date IS NOT NULL),
m AS (
  SELECT customer_id, count(DISTINCT id) AS orders, sum(order_total) AS total_value, avg(order_total) AS avg_order_value,
         min(CAST(order_date AS DATE)) AS first_order_date, max(CAST(order_date AS DATE)) AS last_order_date,
         count(DISTINCT strftime(order_date, '%Y-%m')) AS active_months,
         sum(CASE WHEN CAST(order_date AS DATE) >= DATE '2024-09-01' THEN order_total ELSE 0 END) AS revenue_12m
  FROM s WHERE customer_id IN (SELECT id FROM erp_customer WHERE {_LIVE}) GROUP BY customer_id
)
SELECT customer_id, orders, total_value, avg_order_value, first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS INTEGER) AS lifetime_days,
       CAST(DATE '2025-09-01' - last_order_date AS INTEGER) AS recency_days, active_months, revenue_12m,
       CASE WHEN revenue_12m >= 10000 THEN 'VIP' WHEN revenue_12m >= 5000 THEN 'Gold'
            WHEN revenue_12m >= 1000 THEN 'Silver' ELSE 'Bronze' END AS value_tier,
       CASE WHEN DATE '2025-09-01' - last_order_date <= 30 THEN 'Active' WHEN DATE '2025-09-01' - last_order_date <= 90 THEN 'At Risk'
            WHEN DATE '2025-09-01' - last_order_date <= 365 THEN 'Dormant' ELSE 'Churned' END AS recency_status,
       CAST(ntile(10) OVER (ORDER BY total_value DESC NULLS LAST, customer_id) AS INTEGER) AS value_decile,
       CAST(ntile(10) OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS frequency_decile
FROM m
"""

SALES_CONTRIBUTION_SQL = f"""
SELECT id, order_total_before_tax - cogs_amount AS contribution,
       CASE WHEN order_total_before_tax <> 0 THEN CAST(order_total_before_tax - cogs_amount AS DOUBLE) / CAST(order_total_before_tax AS DOUBLE) END AS contribution_ratio,
       CAST(CAST(ship_by AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS days_to_ship,
       year(order_date) AS order_year, month(order_date) AS order_month
FROM erp_sale WHERE {_LIVE}
"""

DAILY_ANOMALIES_SQL = f"""
WITH days AS (SELECT CAST(DATE '2025-08-31' - INTERVAL (i) DAY AS DATE) AS day FROM range(0, 31) t(i)),
d AS (SELECT CAST(order_date AS DATE) AS day, count(*) AS n_sales, sum(order_total) AS revenue
      FROM erp_sale WHERE {_LIVE} GROUP BY 1),
f AS (SELECT days.day, CAST(coalesce(d.n_sales, 0) AS DOUBLE) AS n_sales, CAST(coalesce(d.revenue, 0) AS DOUBLE) AS revenue
      FROM days LEFT JOIN d USING (day)),
u AS (SELECT day, 'n_sales' AS metric, n_sales AS v FROM f UNION ALL SELECT day, 'revenue', revenue FROM f),
a AS (SELECT metric, max(v) FILTER (WHERE day = DATE '2025-08-31') AS value,
             avg(v) FILTER (WHERE day < DATE '2025-08-31') AS baseline_mean,
             stddev_samp(v) FILTER (WHERE day < DATE '2025-08-31') AS baseline_stddev FROM u GROUP BY metric)
SELECT *, CASE WHEN baseline_stddev <> 0 THEN abs(value - baseline_mean) / baseline_stddev END AS z_score,
       CASE WHEN baseline_stddev <> 0 THEN abs(value - baseline_mean) / baseline_stddev END > 2 AS is_anomaly
FROM a
"""

SALES_COMMISSION_SQL = f"""
WITH l AS (SELECT DISTINCT id, sale_id, line_total FROM erp_sale_line),
s AS (SELECT id, sales_representative FROM erp_sale WHERE {_LIVE}),
r AS (SELECT lower(rtrim(rep_name)) AS k, min(rep_code) AS rep_code, arg_min(commission_rate, rep_code) AS commission_rate
      FROM sales_reps GROUP BY 1)
SELECT l.id AS line_id, l.sale_id, r.rep_code, l.line_total, coalesce(r.commission_rate, 0) AS commission_rate,
       round(l.line_total * coalesce(r.commission_rate, 0), 2) AS commission
FROM l JOIN s ON s.id = l.sale_id LEFT JOIN r ON r.k = lower(rtrim(s.sales_representative))
"""

SALES_WITH_SHIPPING_SQL = f"""
WITH cur AS (SELECT * FROM shop_orders
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1),
o AS (SELECT id, coalesce(total_shipping_price_set, 0) AS shipping FROM cur WHERE {_LIVE}),
l AS (SELECT DISTINCT id, order_id, quantity, price, total_discount FROM shop_order_lines),
j AS (SELECT l.*, o.shipping, min(l.id) OVER (PARTITION BY l.order_id) AS first_id FROM l JOIN o ON o.id = l.order_id)
SELECT id AS line_id, order_id, CAST(quantity * price - coalesce(total_discount, 0) AS DECIMAL(18,2)) AS line_amount,
       CASE WHEN id = first_id THEN shipping ELSE 0 END AS shipping_cost,
       CAST(quantity * price - coalesce(total_discount, 0) AS DECIMAL(18,2)) + CASE WHEN id = first_id THEN shipping ELSE 0 END AS total_with_shipping
FROM j
"""

EXTEND_CUSTOMER_DIMENSION_SQL = f"""
SELECT id AS customer_id, name AS customer_name, coalesce(tax_rule = 'Exempt', false) AS tax_exempt,
       'STANDARD' AS segment_code
FROM erp_customer WHERE {_LIVE}
"""

RECONCILE_ORDERS_SQL = f"""
WITH i AS (SELECT reference, nullif(trim(reference), '') AS ref, total FROM ledger_invoices WHERE {_LIVE} AND type = 'ACCREC'),
inv AS (SELECT ref, sum(total) AS invoiced_total FROM i GROUP BY 1),
cur AS (SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1),
o AS (SELECT 'erp' AS source_system, order_number AS source_ref, order_total, nullif(trim(order_number), '') AS k
      FROM erp_sale WHERE {_LIVE}
      UNION ALL SELECT 'shop', name, total_price, nullif(trim(name), '') FROM cur WHERE {_LIVE}),
linked AS (SELECT o.source_system, o.source_ref, o.order_total, inv.invoiced_total FROM o LEFT JOIN inv ON inv.ref = o.k),
unlinked AS (SELECT 'ledger_only' AS source_system, reference AS source_ref, NULL::DECIMAL(18,2) AS order_total, total AS invoiced_total
         FROM i WHERE ref IS NULL OR ref NOT IN (SELECT k FROM o WHERE k IS NOT NULL))
SELECT *, order_total - invoiced_total AS difference,
       CASE WHEN source_system = 'ledger_only' THEN 'invoice_only' WHEN invoiced_total IS NULL THEN 'not_invoiced'
            WHEN order_total - invoiced_total = 0 THEN 'matched' ELSE 'amount_mismatch' END AS status
FROM (SELECT * FROM linked UNION ALL SELECT * FROM unlinked)
"""

SALES_WITH_CUSTOMER_SQL = f"""
SELECT s.id, s.order_number, s.order_date, s.order_total, s.customer_id, c.name AS customer_name
FROM erp_sale s LEFT JOIN erp_customer c ON c.id = s.customer_id WHERE coalesce(s._fivetran_deleted, false) = false
"""

CUSTOMER_PURCHASE_HISTORY_SQL = f"""
WITH s AS (SELECT customer_id, count(*) AS n, sum(order_total) AS v, max(order_date) AS l FROM erp_sale GROUP BY 1)
SELECT c.id AS customer_id, c.name AS customer_name, c.credit_limit, c.is_on_credit_hold, coalesce(s.n, 0) AS order_count,
       coalesce(s.v, 0) AS total_value, s.l AS last_order_date
FROM erp_customer c LEFT JOIN s ON s.customer_id = c.id WHERE coalesce(c._fivetran_deleted, false) = false
"""

SALES_TAX_SQL = f"""
SELECT id, location, coalesce(order_total_before_tax, 0) AS amount, CAST(0.0725 AS DECIMAL(6,4)) AS tax_rate,
       round(coalesce(order_total_before_tax, 0) * CAST(0.0725 AS DECIMAL(6,4)), 2) AS tax
FROM erp_sale WHERE {_LIVE} AND order_date >= TIMESTAMP '2024-01-01 00:00:00'
"""

TAX_RETURN_SQL = f"""
WITH r(location, rate) AS (VALUES ('Cape Town Warehouse', 0.15), ('Johannesburg DC', 0.15), ('Durban Store', 0.14), ('Online Fulfilment', 0.155)),
s AS (SELECT e.location, strftime(order_date, '%Y-%m') AS year_month, CAST(coalesce(rate, 0.0725) AS DECIMAL(6,4)) AS tax_rate,
             coalesce(order_total_before_tax, 0) AS amount, coalesce(order_tax, 0) AS charged
      FROM erp_sale e LEFT JOIN r ON r.location = e.location WHERE {_LIVE} AND order_date >= TIMESTAMP '2024-01-01 00:00:00')
SELECT location, year_month, count(*) AS sales, tax_rate, sum(amount) AS taxable_amount, sum(round(amount * tax_rate, 2)) AS tax_due,
       sum(charged) AS tax_charged, sum(charged) - sum(round(amount * tax_rate, 2)) AS difference
FROM s GROUP BY location, year_month, tax_rate
"""
