"""Fulfilment, open invoices, and profit and loss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit, is_live, year_month, zero_if_null
from storefold.plans.marts import fct_sales
from storefold.plans.patterns import sales_commission
from storefold.settings import DEFAULT_AS_OF

DEC28 = "decimal(28,2)"


def fulfilment_metrics(erp_sale: DataFrame, erp_shipment: DataFrame) -> DataFrame:
    """Days from order to shipment to delivery, and late shipments, per carrier and month of shipment.

    Every shipment of a live sale counts. A mean leaves out shipments that lack one of its two dates.
    """
    shipments = erp_shipment.select("shipment_id", "sale_id", "carrier", "shipped_at", "delivered_at").distinct()
    sales = erp_sale.where(is_live()).select(F.col("id").alias("sale_id"), "order_date", "ship_by")
    days = lambda start, end: F.avg(F.datediff(end, start))
    return shipments.join(sales, "sale_id").groupBy("carrier", year_month("shipped_at").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("delivered_at").alias("delivered"),
        days("order_date", "shipped_at").alias("processing_days"),
        days("shipped_at", "delivered_at").alias("shipping_days"),
        days("order_date", "delivered_at").alias("fulfilment_days"),
        F.count_if(F.to_date("shipped_at") > F.to_date("ship_by")).alias("late_shipments"),
    )


# Days overdue at which each bucket of the aging report ends.
AGING_BUCKETS = {"not_due": 0, "days_1_30": 30, "days_31_60": 60, "days_61_90": 90, "over_90": None}


def invoice_aging(ledger_invoices: DataFrame, ledger_contacts: DataFrame, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Open amounts of approved invoices and bills per contact and currency, by days overdue on ``as_of``.

    Credits count with their negative amounts; an invoice without a due date is not overdue.
    """
    ledger = F.when(F.col("type") == "ACCREC", "receivable").when(F.col("type") == "ACCPAY", "payable")
    overdue = F.coalesce(F.datediff(date_lit(as_of), "due_date"), F.lit(0))
    open_ = ledger_invoices.where(is_live() & (F.col("status") == "AUTHORISED")).select(
        ledger.alias("ledger"), "contact_id", F.upper("currency_code").alias("currency_code"),
        (F.col("total") - F.col("amount_paid")).alias("open"), overdue.alias("overdue"),
    ).where("ledger is not null and open <> 0")
    buckets, above = [], None
    for name, last in AGING_BUCKETS.items():
        inside = F.lit(True) if above is None else F.col("overdue") > above
        if last is not None:
            inside = inside & (F.col("overdue") <= last)
        buckets.append(F.sum(F.when(inside, F.col("open")).otherwise(0)).cast(DEC28).alias(name))
        above = last
    totals = open_.groupBy("ledger", "contact_id", "currency_code").agg(
        F.count(F.lit(1)).alias("invoices"), *buckets, F.sum("open").cast(DEC28).alias("total_open")
    )
    names = ledger_contacts.select("contact_id", F.col("name").alias("contact_name"))
    return totals.join(names, "contact_id", "left").select(
        "ledger", "contact_id", "currency_code", "contact_name", "invoices", *AGING_BUCKETS, "total_open"
    )


def profit_and_loss(erp_sale: DataFrame, erp_sale_line: DataFrame, erp_shipment: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Revenue, costs and operating profit per month, location and currency.

    Shipping and commission are added up per sale before they meet it, so every amount counts once.
    """
    place = erp_sale.select(F.col("id").alias("sale_id"), "location")
    shipping = erp_shipment.select("shipment_id", "sale_id", "shipping_cost").distinct().groupBy("sale_id").agg(
        F.sum("shipping_cost").alias("shipping_cost")
    )
    commission = sales_commission(erp_sale_line, erp_sale, sales_reps).groupBy("sale_id").agg(F.sum("commission").alias("commission"))
    sales = fct_sales(erp_sale).join(place, "sale_id").join(shipping, "sale_id", "left").join(commission, "sale_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(DEC28)
    sums = sales.groupBy(year_month("order_date").alias("year_month"), "location", F.upper(F.trim("currency")).alias("currency_code")).agg(
        total("subtotal").alias("revenue"), total("cogs").alias("cost_of_goods"), total("gross_profit").alias("gross_profit"),
        total("shipping_cost").alias("shipping_cost"), total("commission").alias("commission"),
    )
    profit = (F.col("gross_profit") - F.col("shipping_cost") - F.col("commission")).cast(DEC28)
    margin = F.when(F.col("revenue") > 0, F.col("operating_profit").cast("double") / F.col("revenue").cast("double"))
    return sums.withColumn("operating_profit", profit).withColumn("operating_margin", margin)


# Reference SQL (DuckDB dialect).
_LIVE = "coalesce(_fivetran_deleted, false) = false"

FULFILMENT_METRICS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM erp_shipment)
SELECT h.carrier, strftime(shipped_at, '%Y-%m') AS ship_month, count(*) AS shipments, count(delivered_at) AS delivered,
       avg(CAST(shipped_at AS DATE) - CAST(order_date AS DATE)) AS processing_days,
       avg(CAST(delivered_at AS DATE) - CAST(shipped_at AS DATE)) AS shipping_days,
       avg(CAST(delivered_at AS DATE) - CAST(order_date AS DATE)) AS fulfilment_days,
       count(*) FILTER (WHERE CAST(shipped_at AS DATE) > CAST(ship_by AS DATE)) AS late_shipments
FROM h JOIN erp_sale s ON s.id = h.sale_id WHERE {_LIVE.replace('_f', 's._f')} GROUP BY 1, 2
"""

INVOICE_AGING_SQL = f"""
WITH i AS (SELECT *, total - amount_paid AS o, coalesce(DATE '2025-09-01' - due_date, 0) AS d FROM ledger_invoices
           WHERE {_LIVE} AND status = 'AUTHORISED' AND type IN ('ACCREC', 'ACCPAY') AND total <> amount_paid)
SELECT CASE type WHEN 'ACCREC' THEN 'receivable' ELSE 'payable' END AS ledger, i.contact_id, upper(currency_code) AS currency_code,
       any_value(c.name) AS contact_name, count(*) AS invoices, coalesce(sum(o) FILTER (WHERE d <= 0), 0) AS not_due,
       coalesce(sum(o) FILTER (WHERE d BETWEEN 1 AND 30), 0) AS days_1_30, coalesce(sum(o) FILTER (WHERE d BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(o) FILTER (WHERE d BETWEEN 61 AND 90), 0) AS days_61_90, coalesce(sum(o) FILTER (WHERE d > 90), 0) AS over_90,
       sum(o) AS total_open
FROM i LEFT JOIN ledger_contacts c ON c.contact_id = i.contact_id GROUP BY 1, 2, 3
"""

PROFIT_AND_LOSS_SQL = f"""
WITH r AS (SELECT lower(rtrim(rep_name)) AS k, arg_min(coalesce(commission_rate, 0), rep_code) AS rate FROM sales_reps GROUP BY 1),
s AS (SELECT *, strftime(order_date, '%Y-%m') AS ym, upper(trim(base_currency)) AS cur FROM erp_sale WHERE {_LIVE}),
h AS (SELECT DISTINCT * FROM erp_shipment), l AS (SELECT DISTINCT * FROM erp_sale_line),
u AS (
  SELECT ym, location, cur, coalesce(order_total_before_tax, 0) AS rev, coalesce(cogs_amount, 0) AS cogs,
         coalesce(order_total_before_tax - cogs_amount, 0) AS gross, 0 AS ship, 0 AS comm FROM s
  UNION ALL SELECT ym, s.location, cur, 0, 0, 0, coalesce(shipping_cost, 0), 0 FROM h JOIN s ON s.id = h.sale_id
  UNION ALL SELECT ym, location, cur, 0, 0, 0, 0, round(line_total * coalesce(rate, 0), 2)
  FROM l JOIN s ON s.id = l.sale_id LEFT JOIN r ON r.k = lower(rtrim(sales_representative)))
SELECT ym AS year_month, location, cur AS currency_code, sum(rev) AS revenue, sum(cogs) AS cost_of_goods, sum(gross) AS gross_profit,
       sum(ship) AS shipping_cost, sum(comm) AS commission, sum(gross) - sum(ship) - sum(comm) AS operating_profit,
       CASE WHEN sum(rev) > 0 THEN CAST(sum(gross) - sum(ship) - sum(comm) AS DOUBLE) / CAST(sum(rev) AS DOUBLE) END AS operating_margin
FROM u GROUP BY 1, 2, 3
"""
