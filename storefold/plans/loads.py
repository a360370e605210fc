"""Account for every raw sales row: what was loaded, and why the rest was not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import is_live

DEC28 = "decimal(28,2)"

# The raw sales table and the amount column of each system.
SALES_TABLES = {"ledger": ("ledger_invoices", "total"), "erp": ("erp_sale", "order_total"), "shop": ("shop_orders", "total_price")}


def load_outcomes(ledger_invoices: DataFrame, erp_sale: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Rows and amounts of each raw sales table by outcome, over all its rows.

    Of identical rows one goes on and the others are ``repeated``. The first outcome that applies counts.
    """
    latest = Window.partitionBy("id").orderBy(F.desc("updated_at"), F.desc("_fivetran_synced"))
    raw = {"ledger": ledger_invoices, "erp": erp_sale, "shop": shop_orders}
    reasons: dict[str, list[tuple[str, Column]]] = {
        "ledger": [("deleted", ~is_live()), ("not_sales", F.coalesce(F.col("type") != "ACCREC", F.lit(True)))],
        "erp": [("deleted", ~is_live())],
        "shop": [("superseded", F.col("_version") > 1), ("deleted", ~is_live()), ("cancelled", F.col("cancelled_at").isNotNull())],
    }
    parts = []
    for system, (table, amount) in SALES_TABLES.items():
        rows = raw[system].groupBy(*raw[system].columns).agg(F.count(F.lit(1)).alias("_copies"))
        if system == "shop":
            rows = rows.withColumn("_version", F.row_number().over(latest))
        outcome = F.coalesce(*[F.when(applies, F.lit(name)) for name, applies in reasons[system]], F.lit("loaded"))
        entry = lambda name, n: F.struct(name.alias("outcome"), n.alias("row_count"))
        entries = F.array(entry(outcome, F.lit(1).cast("bigint")), entry(F.lit("repeated"), F.col("_copies") - 1))
        value = F.coalesce(F.col(amount), F.lit(0)).alias("amount")
        parts.append(
            rows.select(value, F.inline(entries)).where("row_count > 0").groupBy(F.lit(table).alias("table_name"), "outcome").agg(
                F.sum("row_count").alias("row_count"), F.sum(F.col("amount") * F.col("row_count")).cast(DEC28).alias("amount")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_loaded(outcomes: DataFrame, transactions: DataFrame) -> None:
    """Compare the loaded rows and amounts with the finished transactions; ``ValueError`` names systems that differ."""
    done = {r.source_system: (r.n, r.amount or 0) for r in transactions.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")).collect()}
    loaded = {r.table_name: (r.row_count, r.amount) for r in outcomes.where("outcome = 'loaded'").collect()}
    wrong = [
        f"{system}: {loaded.get(table, (0, 0))} rows and amount loaded, {done.get(system, (0, 0))} in the transactions"
        for system, (table, _) in SALES_TABLES.items() if loaded.get(table, (0, 0)) != done.get(system, (0, 0))
    ]
    if wrong:
        raise ValueError("; ".join(wrong))


# Reference SQL (DuckDB dialect).
LOAD_RECONCILIATION_SQL = """
WITH i AS (SELECT *, row_number() OVER (PARTITION BY i) AS copy FROM ledger_invoices i),
e AS (SELECT *, row_number() OVER (PARTITION BY e) AS copy FROM erp_sale e),
o AS (SELECT *, row_number() OVER (PARTITION BY o) AS copy,
             max(updated_at) OVER (PARTITION BY id) AS newest FROM shop_orders o),
u AS (
  SELECT 'ledger_invoices' AS table_name, total AS amount,
         CASE WHEN copy > 1 THEN 'repeated' WHEN _fivetran_deleted THEN 'deleted' WHEN type <> 'ACCREC' THEN 'not_sales' ELSE 'loaded' END AS outcome FROM i
  UNION ALL SELECT 'erp_sale', order_total, CASE WHEN copy > 1 THEN 'repeated' WHEN _fivetran_deleted THEN 'deleted' ELSE 'loaded' END FROM e
  UNION ALL SELECT 'shop_orders', total_price,
         CASE WHEN copy > 1 THEN 'repeated' WHEN updated_at < newest THEN 'superseded' WHEN _fivetran_deleted THEN 'deleted'
              WHEN cancelled_at IS NOT NULL THEN 'cancelled' ELSE 'loaded' END FROM o)
SELECT table_name, outcome, count(*) AS row_count, coalesce(sum(amount), 0) AS amount FROM u GROUP BY 1, 2
"""
