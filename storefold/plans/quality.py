"""The project's declared data tests, run against the raw replicas.

``quality_report`` evaluates the whole rule set in one job and returns a failure
count and status per rule; the ``check_*`` functions return the violating rows of
one test each, so a failure can be inspected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import is_live
from storefold.operators import checks
from storefold.settings import DEFAULT_AS_OF

# Accepted values of the two categorical rules.
INVOICE_TYPES = ["ACCREC", "ACCPAY"]
SHOP_FINANCIAL_STATUSES = [
    "pending",
    "authorized",
    "paid",
    "partially_paid",
    "partially_refunded",
    "refunded",
    "voided",
]


def _rule(rule_id: str, table: str, violations: DataFrame) -> DataFrame:
    """One report row: the rule's violation count."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(rule_id).alias("rule_id"), F.lit(table).alias("table_name"), "failures"
    )


def quality_report(
    erp_customer: DataFrame,
    erp_product: DataFrame,
    erp_sale: DataFrame,
    erp_sale_line: DataFrame,
    shop_orders: DataFrame,
    shop_order_lines: DataFrame,
    ledger_invoices: DataFrame,
) -> DataFrame:
    """One row per rule: failures over every row (deleted included) and pass / fail.

    Row-level rules on one table are fused into a single aggregate of conditional
    counts, so each table is scanned once for them.
    """
    unique_rules = [
        ("erp_customer_id_unique", "erp_customer", checks.check_unique(erp_customer, "id")),
        ("erp_product_id_unique", "erp_product", checks.check_unique(erp_product, "id")),
        ("erp_sale_id_unique", "erp_sale", checks.check_unique(erp_sale, "id")),
        ("ledger_invoices_id_unique", "ledger_invoices", checks.check_unique(ledger_invoices, "invoice_id")),
    ]
    parts = [_rule(r, t, v) for r, t, v in unique_rules]
    sale_rows = erp_sale.agg(
        F.count_if(F.col("customer_id").isNull()).alias("erp_sale_customer_not_null"),
        F.count_if(F.col("order_total") < 0).alias("erp_sale_total_positive"),
    )
    line_rows = erp_sale_line.agg(
        F.count_if(F.col("sale_id").isNull()).alias("erp_sale_line_sale_id_not_null")
    )
    invoice_rows = ledger_invoices.agg(
        F.count_if(~F.col("type").isin(*INVOICE_TYPES)).alias("ledger_invoices_type_accepted")
    )
    order_rows = shop_orders.agg(
        F.count_if(~F.col("financial_status").isin(*SHOP_FINANCIAL_STATUSES)).alias(
            "shop_orders_financial_status_accepted"
        )
    )
    for table, agg in [
        ("erp_sale", sale_rows),
        ("erp_sale_line", line_rows),
        ("ledger_invoices", invoice_rows),
        ("shop_orders", order_rows),
    ]:
        for rule in agg.columns:
            parts.append(
                agg.select(
                    F.lit(rule).alias("rule_id"),
                    F.lit(table).alias("table_name"),
                    F.col(rule).cast("bigint").alias("failures"),
                )
            )
    for rule, table, child, col, parent in [
        ("erp_sale_line_sale_exists", "erp_sale_line", erp_sale_line, "sale_id", erp_sale),
        ("shop_order_lines_order_exists", "shop_order_lines", shop_order_lines, "order_id", shop_orders),
    ]:
        parts.append(
            checks.count_orphans(child, col, parent, "id").select(
                F.lit(rule).alias("rule_id"), F.lit(table).alias("table_name"), "failures"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def check_unique_sale_line_ids(erp_sale_line: DataFrame) -> DataFrame:
    return checks.check_unique(erp_sale_line, "id")


def check_accepted_range_quantity(erp_sale_line: DataFrame, lo=0, hi=10000) -> DataFrame:
    return checks.check_accepted_range(erp_sale_line, "quantity", lo, hi).select(
        "id", "sale_id", "quantity"
    )


def check_at_least_one_email(erp_customer: DataFrame) -> DataFrame:
    return checks.check_at_least_one(erp_customer, "email", by=["location"])


def check_cardinality_sale_lines(erp_sale_line: DataFrame) -> DataFrame:
    """Sale ids whose line count differs between raw lines and distinct lines."""
    return checks.check_cardinality_equality(
        # rows sharing a line id are identical copies, so (id, sale_id) is a row's identity
        erp_sale_line, "sale_id", erp_sale_line.select("id", "sale_id").distinct(), "sale_id"
    ).withColumnRenamed("value", "sale_id")


def check_equal_rowcount_shop_lines(shop_order_lines: DataFrame) -> DataFrame:
    distinct_ids = shop_order_lines.select("order_id", "id").distinct()
    return checks.check_equal_rowcount(shop_order_lines, distinct_ids, by=["order_id"])


def check_sale_totals_expression(erp_sale: DataFrame) -> DataFrame:
    expr = F.col("order_total") == F.col("order_total_before_tax") + F.col("order_tax")
    return checks.check_expression(erp_sale, expr).select(
        "id", "order_total", "order_total_before_tax", "order_tax"
    )


def check_fewer_rows_than(shop_orders: DataFrame) -> DataFrame:
    """Current orders (distinct ids) must be fewer than change-log rows."""
    return checks.check_fewer_rows_than(shop_orders.select("id").distinct(), shop_orders)


def check_not_accepted_currency(erp_sale: DataFrame) -> DataFrame:
    c = F.col("base_currency")
    return (
        erp_sale.where(c.isNotNull() & (c != F.upper(F.trim(c))))
        .groupBy("base_currency")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_not_empty_string(erp_customer: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """Empty-after-trim emails and phones per table and column."""
    out = None
    for table, df in [("erp_customer", erp_customer), ("shop_customers", shop_customers)]:
        counts = df.agg(
            *[F.count_if(F.trim(F.col(c)) == "").alias(c) for c in ("email", "phone")]
        )
        for c in ("email", "phone"):
            part = counts.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("bigint").alias("n_rows"),
            ).where(F.col("n_rows") > 0)
            out = part if out is None else out.unionByName(part)
    return out


def check_not_null_proportion(
    erp_customer: DataFrame, shop_customers: DataFrame, ledger_contacts: DataFrame,
    at_least: float = 0.8, at_most: float = 1.0,
) -> DataFrame:
    out = None
    for table, df, col in [
        ("erp_customer", erp_customer, "email"),
        ("shop_customers", shop_customers, "email"),
        ("ledger_contacts", ledger_contacts, "email_address"),
    ]:
        part = checks.check_not_null_proportion(df, col, at_least, at_most).select(
            F.lit(table).alias("table_name"), "share"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_recency(
    erp_sale: DataFrame, shop_orders: DataFrame, ledger_invoices: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF, interval: str = "1 day",
) -> DataFrame:
    out = None
    for table, df, field in [
        ("erp_sale", erp_sale, "order_date"),
        ("shop_orders", shop_orders, "created_at"),
        ("ledger_invoices", ledger_invoices, "date"),
    ]:
        part = checks.check_recency(df, field, as_of, interval).select(
            F.lit(table).alias("table_name"), "newest"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships_where(
    erp_sale_line: DataFrame, erp_sale: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Lines synced by as_of must point at a live sale."""
    return checks.check_relationships_where(
        erp_sale_line,
        "sale_id",
        erp_sale,
        "id",
        from_condition=F.col("sale_id").isNotNull()
        & (F.col("_fivetran_synced") <= F.lit(as_of).cast("timestamp_ntz")),
        to_condition=is_live(),
    ).select("id", "sale_id")


def check_sequential_order_numbers(shop_orders: DataFrame) -> DataFrame:
    """Shop order numbers must step by 1 in order of creation."""
    versions = shop_orders.select("order_number", "created_at").distinct()
    return checks.check_sequential_values(
        versions, "order_number", 1, order_by=["created_at", "order_number"]
    ).select("order_number", "previous_order_number")


def check_unique_combination(erp_sale_line: DataFrame) -> DataFrame:
    return checks.check_unique_combination(erp_sale_line, ["sale_id", "product_id", "line_total"])


def check_not_constant(erp_sale: DataFrame) -> DataFrame:
    return checks.check_not_constant(erp_sale, "status", by=["location"])


def check_landing_equality(landing: DataFrame, erp_customer: DataFrame) -> DataFrame:
    """Landing copy of erp_customer (without extracted_at) against its kept source rows."""
    a = landing.drop("extracted_at")
    b = erp_customer.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    return checks.check_equality(a, b).select("tag", "id")


def check_exclusive_ranges_history(history: DataFrame) -> DataFrame:
    return checks.check_exclusive_ranges(
        history, "valid_from", "valid_to", ["id"], gaps="not_allowed"
    ).select("id", "valid_from", "valid_to", "reason")


def source_freshness(
    tables: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF,
    warn_hours: int = 24, error_hours: int = 48,
) -> DataFrame:
    return checks.source_freshness(tables, as_of, warn_hours=warn_hours, error_hours=error_hours)



# Reference SQL (DuckDB dialect) for the data tests.
QUALITY_REPORT_SQL = """
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'erp_customer_id_unique' AS rule_id, 'erp_customer' AS table_name,
         (SELECT count(*) FROM (SELECT id FROM erp_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'erp_product_id_unique', 'erp_product',
         (SELECT count(*) FROM (SELECT id FROM erp_product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'erp_sale_id_unique', 'erp_sale',
         (SELECT count(*) FROM (SELECT id FROM erp_sale WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'ledger_invoices_id_unique', 'ledger_invoices',
         (SELECT count(*) FROM (SELECT invoice_id FROM ledger_invoices WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'erp_sale_customer_not_null', 'erp_sale', (SELECT count(*) FROM erp_sale WHERE customer_id IS NULL)
  UNION ALL SELECT 'erp_sale_line_sale_id_not_null', 'erp_sale_line', (SELECT count(*) FROM erp_sale_line WHERE sale_id IS NULL)
  UNION ALL SELECT 'erp_sale_line_sale_exists', 'erp_sale_line',
         (SELECT count(*) FROM erp_sale_line WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM erp_sale WHERE id IS NOT NULL))
  UNION ALL SELECT 'shop_order_lines_order_exists', 'shop_order_lines',
         (SELECT count(*) FROM shop_order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))
  UNION ALL SELECT 'erp_sale_total_positive', 'erp_sale', (SELECT count(*) FROM erp_sale WHERE order_total < 0)
  UNION ALL SELECT 'ledger_invoices_type_accepted', 'ledger_invoices',
         (SELECT count(*) FROM ledger_invoices WHERE type NOT IN ('ACCREC', 'ACCPAY'))
  UNION ALL SELECT 'shop_orders_financial_status_accepted', 'shop_orders',
         (SELECT count(*) FROM shop_orders WHERE financial_status NOT IN
           ('pending', 'authorized', 'paid', 'partially_paid', 'partially_refunded', 'refunded', 'voided'))
)
"""

CHECK_UNIQUE_SALE_LINE_IDS_SQL = """
SELECT id, count(*) AS n_rows FROM erp_sale_line WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_ACCEPTED_RANGE_QUANTITY_SQL = """
SELECT id, sale_id, quantity FROM erp_sale_line WHERE quantity < 0 OR quantity > 10000
"""

CHECK_AT_LEAST_ONE_EMAIL_SQL = """
SELECT location, count(*) AS n_rows FROM erp_customer GROUP BY location HAVING count(email) = 0
UNION ALL SELECT NULL, 0 WHERE (SELECT count(*) FROM erp_customer) = 0
"""

CHECK_CARDINALITY_SALE_LINES_SQL = """
WITH l AS (SELECT sale_id, count(*) AS n FROM erp_sale_line WHERE sale_id IS NOT NULL GROUP BY 1),
r AS (SELECT sale_id, count(*) AS n FROM (SELECT DISTINCT * FROM erp_sale_line) WHERE sale_id IS NOT NULL GROUP BY 1)
SELECT 'left_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL SELECT 'right_only', * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""

CHECK_EQUAL_ROWCOUNT_SHOP_LINES_SQL = """
WITH a AS (SELECT order_id, count(*) AS a FROM shop_order_lines GROUP BY 1),
b AS (SELECT order_id, count(DISTINCT id) AS b FROM shop_order_lines GROUP BY 1)
SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a, 0) AS a, coalesce(b, 0) AS b,
       abs(coalesce(a, 0) - coalesce(b, 0)) AS diff
FROM a FULL JOIN b ON a.order_id IS NOT DISTINCT FROM b.order_id WHERE coalesce(a, 0) <> coalesce(b, 0)
"""

CHECK_SALE_TOTALS_EXPRESSION_SQL = """
SELECT id, order_total, order_total_before_tax, order_tax FROM erp_sale
WHERE order_total <> order_total_before_tax + order_tax
"""

CHECK_FEWER_ROWS_THAN_SQL = """
WITH c AS (SELECT (SELECT count(DISTINCT id) FROM shop_orders) AS a, (SELECT count(*) FROM shop_orders) AS b)
SELECT a, b, CASE WHEN a > b THEN a - b WHEN a = b THEN 1 ELSE 0 END AS failures FROM c
"""

CHECK_NOT_ACCEPTED_CURRENCY_SQL = """
SELECT base_currency, count(*) AS n_rows FROM erp_sale
WHERE base_currency IS NOT NULL AND base_currency <> upper(trim(base_currency)) GROUP BY 1
"""

CHECK_NOT_EMPTY_STRING_SQL = """
SELECT * FROM (
  SELECT 'erp_customer' AS table_name, 'email' AS column_name, count(*) AS n_rows FROM erp_customer WHERE trim(email) = ''
  UNION ALL SELECT 'erp_customer', 'phone', count(*) FROM erp_customer WHERE trim(phone) = ''
  UNION ALL SELECT 'shop_customers', 'email', count(*) FROM shop_customers WHERE trim(email) = ''
  UNION ALL SELECT 'shop_customers', 'phone', count(*) FROM shop_customers WHERE trim(phone) = ''
) WHERE n_rows > 0
"""

CHECK_NOT_NULL_PROPORTION_SQL = """
SELECT * FROM (
  SELECT 'erp_customer' AS table_name, count(email) * 1.0 / count(*) AS share FROM erp_customer HAVING count(*) > 0
  UNION ALL SELECT 'shop_customers', count(email) * 1.0 / count(*) FROM shop_customers HAVING count(*) > 0
  UNION ALL SELECT 'ledger_contacts', count(email_address) * 1.0 / count(*) FROM ledger_contacts HAVING count(*) > 0
) WHERE share < 0.8 OR share > 1
"""

CHECK_RECENCY_SQL = """
SELECT * FROM (
  SELECT 'erp_sale' AS table_name, max(order_date) AS newest FROM erp_sale
  UNION ALL SELECT 'shop_orders', max(created_at) FROM shop_orders
  UNION ALL SELECT 'ledger_invoices', CAST(max(date) AS TIMESTAMP) FROM ledger_invoices
) WHERE newest < TIMESTAMP '2025-08-31 00:00:00'
"""

CHECK_RELATIONSHIPS_WHERE_SQL = """
SELECT id, sale_id FROM erp_sale_line
WHERE sale_id IS NOT NULL AND _fivetran_synced <= TIMESTAMP '2025-09-01 00:00:00'
  AND sale_id NOT IN (SELECT id FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false AND id IS NOT NULL)
"""

CHECK_SEQUENTIAL_ORDER_NUMBERS_SQL = """
WITH v AS (SELECT DISTINCT order_number, created_at FROM shop_orders),
l AS (SELECT order_number, lag(order_number) OVER (ORDER BY created_at, order_number) AS previous_order_number FROM v)
SELECT * FROM l WHERE previous_order_number IS NOT NULL AND order_number <> previous_order_number + 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT sale_id, product_id, line_total, count(*) AS n_rows FROM erp_sale_line
GROUP BY sale_id, product_id, line_total HAVING count(*) > 1
"""

CHECK_NOT_CONSTANT_SQL = """
SELECT location, max(status) AS status FROM erp_sale GROUP BY location HAVING count(DISTINCT status) = 1
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'erp_customer' AS table_name, max(_fivetran_synced) AS max_loaded_at FROM erp_customer
  UNION ALL SELECT 'erp_product', max(_fivetran_synced) FROM erp_product
  UNION ALL SELECT 'erp_sale', max(_fivetran_synced) FROM erp_sale
  UNION ALL SELECT 'erp_sale_line', max(_fivetran_synced) FROM erp_sale_line
  UNION ALL SELECT 'erp_stock_movement', max(_fivetran_synced) FROM erp_stock_movement
  UNION ALL SELECT 'shop_customers', max(_fivetran_synced) FROM shop_customers
  UNION ALL SELECT 'shop_variants', max(_fivetran_synced) FROM shop_variants
  UNION ALL SELECT 'shop_orders', max(_fivetran_synced) FROM shop_orders
  UNION ALL SELECT 'shop_order_lines', max(_fivetran_synced) FROM shop_order_lines
  UNION ALL SELECT 'ledger_contacts', max(_fivetran_synced) FROM ledger_contacts
  UNION ALL SELECT 'ledger_invoices', max(_fivetran_synced) FROM ledger_invoices
)
SELECT table_name, max_loaded_at,
       CAST(floor(epoch_us(TIMESTAMP '2025-09-01 00:00:00' - max_loaded_at) / 3600000000.0) AS BIGINT) AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN max_loaded_at < TIMESTAMP '2025-09-01 00:00:00' - INTERVAL 48 HOUR THEN 'error'
            WHEN max_loaded_at < TIMESTAMP '2025-09-01 00:00:00' - INTERVAL 24 HOUR THEN 'warn' ELSE 'pass' END AS status
FROM m
"""
