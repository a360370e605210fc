"""Supplier scorecard: what was ordered, billed and paid, and how long deliveries took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import is_live

DEC28 = "decimal(28,2)"


def supplier_performance(
    erp_purchase: DataFrame, erp_purchase_document: DataFrame, erp_stock_movement: DataFrame, ledger_contacts: DataFrame
) -> DataFrame:
    """One row per supplier of live purchases; purchases without one form a row of their own.

    Purchases, invoices and payments each bring their own amount to the supplier and are added there, so an
    invoice with several payments counts once. A purchase is received with the first goods movement that names
    its number and is not earlier than the order.
    """
    purchases = erp_purchase.where(is_live()).select(
        F.col("id").alias("purchase_id"), "supplier_id", "total_amount",
        F.col("purchase_order_number").alias("number"), F.to_date("order_date").alias("ordered"),
    )
    documents = erp_purchase_document.distinct()
    suppliers = purchases.select("purchase_id", "supplier_id").distinct()
    invoices = documents.where("document_type = 'Invoice'").join(suppliers, "purchase_id").select(
        "supplier_id", "due_date", "amount", F.col("document_id").alias("invoice_id")
    )
    payments = documents.where("document_type = 'Payment'").select("invoice_id", "document_date", F.col("amount").alias("paid"))
    paid = payments.join(invoices, "invoice_id")

    arrivals = erp_stock_movement.where("movement_type = 'Purchase'").select(
        F.col("reference_id").alias("number"), F.to_date("movement_date").alias("arrived")
    ).distinct()
    received = (
        purchases.select("number", "ordered").distinct().join(arrivals, "number").where("arrived >= ordered")
        .groupBy("number", "ordered").agg(F.datediff(F.min("arrived"), "ordered").alias("lead_days"))
    )
    measured = [
        purchases.join(received, ["number", "ordered"], "left").select(
            "supplier_id", F.lit(1).alias("purchases"), F.col("total_amount").alias("ordered_value"), "lead_days"
        ),
        invoices.select("supplier_id", F.col("amount").alias("invoiced_value")),
        paid.select("supplier_id", F.col("paid").alias("paid_value"), F.expr("document_date > due_date").alias("late")),
    ]
    rows = measured[0]
    for more in measured[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(DEC28).alias(c)
    totals = rows.groupBy("supplier_id").agg(
        F.count("purchases").alias("purchases"), amount("ordered_value"), amount("invoiced_value"), amount("paid_value"),
        F.count_if("late").alias("late_payments"), F.count("lead_days").alias("received_purchases"), F.avg("lead_days").alias("avg_lead_days"),
    )
    latest = F.coalesce(F.max_by("name", "_fivetran_synced"), F.max("name"))  # a load time may be missing
    names = ledger_contacts.groupBy(F.col("contact_id").alias("supplier_id")).agg(latest.alias("supplier_name"))
    return totals.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "purchases", "ordered_value", "invoiced_value", "paid_value",
        (F.col("invoiced_value") - F.col("paid_value")).cast(DEC28).alias("open_balance"),
        "late_payments", "received_purchases", "avg_lead_days",
    )


# Reference SQL (DuckDB dialect).
SUPPLIER_PERFORMANCE_SQL = """
WITH p AS (SELECT * FROM erp_purchase WHERE coalesce(_fivetran_deleted, false) = false),
d AS (SELECT DISTINCT * FROM erp_purchase_document),
s AS (SELECT DISTINCT id, supplier_id FROM p),
i AS (SELECT s.supplier_id, d.* FROM d JOIN s ON s.id = d.purchase_id WHERE document_type = 'Invoice'),
y AS (SELECT i.supplier_id, d.amount, d.document_date > i.due_date AS late FROM d JOIN i ON i.document_id = d.invoice_id
      WHERE d.document_type = 'Payment'),
r AS (SELECT p.supplier_id, p.total_amount,
             (SELECT min(CAST(m.movement_date AS DATE)) FROM erp_stock_movement m
              WHERE m.movement_type = 'Purchase' AND m.reference_id = p.purchase_order_number
                AND CAST(m.movement_date AS DATE) >= CAST(p.order_date AS DATE)) - CAST(p.order_date AS DATE) AS lead
      FROM p),
a AS (SELECT supplier_id, count(*) AS purchases, coalesce(sum(total_amount), 0) AS ordered_value,
             count(lead) AS received_purchases, avg(lead) AS avg_lead_days FROM r GROUP BY 1),
b AS (SELECT supplier_id, sum(amount) AS v FROM i GROUP BY 1),
c AS (SELECT supplier_id, sum(amount) AS v, count(*) FILTER (WHERE late) AS late FROM y GROUP BY 1),
n AS (SELECT contact_id, coalesce(arg_max(name, _fivetran_synced), max(name)) AS name FROM ledger_contacts GROUP BY 1)
SELECT a.supplier_id, n.name AS supplier_name, purchases, ordered_value, coalesce(b.v, 0) AS invoiced_value,
       coalesce(c.v, 0) AS paid_value, coalesce(b.v, 0) - coalesce(c.v, 0) AS open_balance, coalesce(c.late, 0) AS late_payments,
       received_purchases, avg_lead_days
FROM a LEFT JOIN b ON b.supplier_id IS NOT DISTINCT FROM a.supplier_id
       LEFT JOIN c ON c.supplier_id IS NOT DISTINCT FROM a.supplier_id LEFT JOIN n ON n.contact_id = a.supplier_id
"""
