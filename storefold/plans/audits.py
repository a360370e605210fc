"""Profiling and relationship audits of the raw ERP, shop and ledger replicas.

Audits keep rows whose soft-delete flag is exactly false (NULL flags are dropped too),
unless they say they read all rows. Each audit is one global aggregate, or one per
table unioned together; joins only meet tables already reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import is_kept_by_audit, status_equals
from storefold.operators.transforms import haversine_km

DEC28 = "decimal(28,2)"


def audit_sales_customers(erp_sale: DataFrame, erp_customer: DataFrame) -> DataFrame:
    """Distinct sales and customers, orphan sales and the order date range.

    Sales are first reduced to one row per customer id (map-side partial
    aggregation), so the join with customers is one row per key on both sides and a
    customer holding a large share of sales, or the NULL customer, cannot skew it.
    """
    per_customer = (
        erp_sale.where(is_kept_by_audit())
        .groupBy("customer_id")
        .agg(
            F.count("id").alias("_n"),  # sale ids are unique, so rows are distinct sales
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
        )
    )
    known = erp_customer.where(is_kept_by_audit()).select(F.col("id").alias("_cust")).distinct()
    j = per_customer.join(known, per_customer["customer_id"] == known["_cust"], "left")
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("distinct_sales"),
        F.count("customer_id").alias("distinct_customers_in_sales"),
        F.coalesce(F.sum(F.when(F.col("_cust").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_sales"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )


def audit_order_lines(erp_sale_line: DataFrame) -> DataFrame:
    """Line count, distinct sales and products, mean quantity and unit price."""
    return erp_sale_line.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("sale_id").alias("distinct_sales"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.avg("quantity").cast("double").alias("avg_quantity"),
        F.avg("unit_price").cast("double").alias("avg_unit_price"),
    )


def _non_empty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def audit_customer_completeness(erp_customer: DataFrame) -> DataFrame:
    """Customers, distinct emails, missing emails and phones, active and on-hold counts."""
    return erp_customer.where(is_kept_by_audit()).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("email").alias("distinct_emails"),
        F.count_if(_blank("email")).alias("missing_email"),
        F.count_if(_blank("phone")).alias("missing_phone"),
        F.count_if(status_equals("status", "Active")).alias("active_customers"),
        F.count_if(F.coalesce(F.col("is_on_credit_hold"), F.lit(False))).alias("on_credit_hold"),
    )


def audit_product_stock(erp_product: DataFrame, erp_stock_movement: DataFrame) -> DataFrame:
    """Distinct products, SKUs and barcodes, products with movements, active products.

    Movements are reduced to distinct product ids before the join, so a product is
    counted once however many movements it has.
    """
    moved = erp_stock_movement.select(F.col("product_id").alias("_moved")).distinct()
    prods = erp_product.where(is_kept_by_audit())
    j = prods.join(moved, prods["id"] == moved["_moved"], "left")
    return j.agg(
        F.count_distinct("id").alias("total_products"),
        F.count_distinct(_non_empty("sku")).alias("distinct_skus"),
        F.count_distinct(_non_empty("barcode")).alias("distinct_barcodes"),
        F.count_distinct(F.when(F.col("_moved").isNotNull(), F.col("id"))).alias(
            "products_with_movements"
        ),
        F.count_distinct(F.when(F.col("status") == "Active", F.col("id"))).alias("active_products"),
    )


def audit_stock_movements(erp_stock_movement: DataFrame) -> DataFrame:
    """Per movement type: movements, total absolute quantity, distinct products."""
    return erp_stock_movement.groupBy("movement_type").agg(
        F.count(F.lit(1)).alias("movement_count"),
        F.sum(F.abs("quantity")).cast("decimal(28,4)").alias("total_abs_quantity"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def audit_key_metrics(erp_sale: DataFrame, erp_customer: DataFrame, erp_product: DataFrame) -> DataFrame:
    """Three rows: sales value and customers; customer credit and reps; prices and brands."""

    def metric(df: DataFrame, name: str, value: str, entity: str) -> DataFrame:
        return df.where(is_kept_by_audit()).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(value).cast(DEC28).alias("total_value"),
            F.count_distinct(entity).alias("distinct_entities"),
        ).select(F.lit(name).alias("metric"), "records", "total_value", "distinct_entities")

    return (
        metric(erp_sale, "sales", "order_total", "customer_id")
        .unionByName(metric(erp_customer, "customers", "credit_limit", "sales_representative"))
        .unionByName(metric(erp_product, "products", "price_tier_1", "brand"))
    )


# Business time column per source table; line tables have none.
BUSINESS_TIME = {
    "erp_customer": "last_modified_on",
    "erp_product": "last_modified_on",
    "erp_sale": "order_date",
    "erp_sale_line": None,
    "erp_stock_movement": "movement_date",
    "shop_customers": "updated_at",
    "shop_variants": "updated_at",
    "shop_orders": "created_at",
    "shop_order_lines": None,
    "ledger_contacts": "updated_date_utc",
    "ledger_invoices": "updated_date_utc",
}


def audit_table_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: latest sync, latest business time and row count, all rows included."""
    out = None
    for name, df in tables.items():
        biz = BUSINESS_TIME.get(name)
        biz_col = F.max(F.col(biz).cast("timestamp_ntz")) if biz else F.lit(None).cast("timestamp_ntz")
        part = df.agg(
            F.max("_fivetran_synced").alias("latest_sync"),
            biz_col.alias("latest_business_time"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(name).alias("table_name"), "latest_sync", "latest_business_time", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def latest_sync(df: DataFrame, loaded_at: str = "_fivetran_synced") -> DataFrame:
    """One row: the latest load time of a replica table."""
    return df.agg(F.max(loaded_at).alias("latest_sync"))


def audit_bills_to_pay(ledger_invoices: DataFrame) -> DataFrame:
    """Purchase-to-pay over ledger bills: bills, paid bills, suppliers, billed and paid."""
    bills = ledger_invoices.where(is_kept_by_audit() & (F.col("type") == "ACCPAY"))
    return bills.agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(F.col("status") == "PAID").alias("paid_bills"),
        F.count_distinct("contact_id").alias("suppliers"),
        F.sum("total").cast(DEC28).alias("value_billed"),
        F.sum("amount_paid").cast(DEC28).alias("value_paid"),
    )


def audit_address_coverage(erp_customer: DataFrame, customer_address: DataFrame) -> DataFrame:
    """Addresses of each customer, most first; customers without one have 0. Reads all addresses."""
    n = customer_address.groupBy(F.col("customer_id").alias("_cust")).agg(F.count(F.lit(1)).alias("_n"))
    customers = erp_customer.where(is_kept_by_audit()).select("id", "name")
    return (
        customers.join(n, F.col("id") == F.col("_cust"), "left")
        .select(
            F.col("id").alias("customer_id"),
            F.col("name").alias("customer_name"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("address_count"),
        )
        .orderBy(F.desc("address_count"))
    )


def purchase_to_pay(erp_purchase: DataFrame, erp_purchase_document: DataFrame) -> DataFrame:
    """Purchases, invoiced purchases, paid invoices, value bought and value paid.

    Payments are summed per invoice and invoices per purchase before they are joined, so a
    purchase with several of them counts once. Repeated rows of a document count once.
    """
    documents = erp_purchase_document.distinct()
    payments = (
        documents.where("document_type = 'Payment' and invoice_id is not null")
        .groupBy(F.col("invoice_id").alias("_paid_invoice"))
        .agg(F.sum("amount").alias("_paid"))
    )
    invoices = documents.where("document_type = 'Invoice' and purchase_id is not null")
    per_purchase = (
        invoices.join(payments, F.col("document_id") == F.col("_paid_invoice"), "left")
        .groupBy(F.col("purchase_id").alias("_purchase"))
        .agg(F.count("_paid_invoice").alias("_n_paid"), F.sum("_paid").alias("_paid"))
    )
    bought = erp_purchase.where(is_kept_by_audit()).select("id", "total_amount")
    return bought.join(per_purchase, F.col("id") == F.col("_purchase"), "left").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count("_purchase").alias("invoiced_purchases"),
        F.coalesce(F.sum("_n_paid"), F.lit(0)).cast("bigint").alias("paid_invoices"),
        F.sum("total_amount").cast(DEC28).alias("total_purchase_value"),
        F.sum("_paid").cast(DEC28).alias("total_paid"),
    )


def shipment_distances(erp_shipment: DataFrame, unit: str = "mi") -> DataFrame:
    """Great-circle distance from site to delivery address, per site and carrier.

    A shipment that lacks a coordinate counts, but has no distance. Repeated rows count once.
    """
    places = [F.when(~F.isnan(c), F.col(c)) for c in ("from_latitude", "from_longitude", "to_latitude", "to_longitude")]
    return (
        erp_shipment.distinct()
        .select("location", "carrier", haversine_km(*places, unit).alias("_d"))
        .groupBy("location", "carrier")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count("_d").alias("located"),
            F.sum("_d").alias("total_distance"),
            F.avg("_d").alias("avg_distance"),
            F.max("_d").alias("max_distance"),
        )
    )


# Reference SQL (DuckDB dialect) for the audits.
_KEPT = "coalesce(_fivetran_deleted = false, false)"

AUDIT_SALES_CUSTOMERS_SQL = f"""
WITH s AS (SELECT * FROM erp_sale WHERE {_KEPT}), c AS (SELECT id FROM erp_customer WHERE {_KEPT})
SELECT count(DISTINCT s.id) AS distinct_sales, count(DISTINCT s.customer_id) AS distinct_customers_in_sales,
       count(*) FILTER (WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT id FROM c)) AS orphan_sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM s
"""

AUDIT_ORDER_LINES_SQL = """
SELECT count(*) AS total_lines, count(DISTINCT sale_id) AS distinct_sales,
       count(DISTINCT product_id) AS distinct_products, avg(quantity) AS avg_quantity,
       avg(unit_price) AS avg_unit_price
FROM erp_sale_line
"""

AUDIT_CUSTOMER_COMPLETENESS_SQL = f"""
SELECT count(*) AS total_customers, count(DISTINCT email) AS distinct_emails,
       count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS missing_email,
       count(*) FILTER (WHERE phone IS NULL OR trim(phone) = '') AS missing_phone,
       count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active_customers,
       count(*) FILTER (WHERE is_on_credit_hold) AS on_credit_hold
FROM erp_customer WHERE {_KEPT}
"""

AUDIT_PRODUCT_STOCK_SQL = f"""
SELECT count(DISTINCT id) AS total_products, count(DISTINCT nullif(sku, '')) AS distinct_skus,
       count(DISTINCT nullif(barcode, '')) AS distinct_barcodes,
       count(DISTINCT id) FILTER (WHERE id IN (SELECT product_id FROM erp_stock_movement)) AS products_with_movements,
       count(DISTINCT id) FILTER (WHERE status = 'Active') AS active_products
FROM erp_product WHERE {_KEPT}
"""

AUDIT_STOCK_MOVEMENTS_SQL = """
SELECT movement_type, count(*) AS movement_count, sum(abs(quantity)) AS total_abs_quantity,
       count(DISTINCT product_id) AS distinct_products
FROM erp_stock_movement GROUP BY movement_type
"""

AUDIT_KEY_METRICS_SQL = f"""
SELECT 'sales' AS metric, count(*) AS records, sum(order_total) AS total_value, count(DISTINCT customer_id) AS distinct_entities
FROM erp_sale WHERE {_KEPT}
UNION ALL SELECT 'customers', count(*), sum(credit_limit), count(DISTINCT sales_representative) FROM erp_customer WHERE {_KEPT}
UNION ALL SELECT 'products', count(*), sum(price_tier_1), count(DISTINCT brand) FROM erp_product WHERE {_KEPT}
"""

AUDIT_BILLS_TO_PAY_SQL = f"""
SELECT count(*) AS bills, count(*) FILTER (WHERE status = 'PAID') AS paid_bills,
       count(DISTINCT contact_id) AS suppliers, sum(total) AS value_billed, sum(amount_paid) AS value_paid
FROM ledger_invoices WHERE type = 'ACCPAY' AND {_KEPT}
"""

AUDIT_ADDRESS_COVERAGE_SQL = f"""
SELECT id AS customer_id, name AS customer_name, (SELECT count(*) FROM customer_address a WHERE a.customer_id = c.id) AS address_count
FROM erp_customer c WHERE {_KEPT}
"""

PURCHASE_TO_PAY_SQL = f"""
WITH p AS (SELECT id, total_amount FROM erp_purchase WHERE {_KEPT}),
     d AS (SELECT DISTINCT * FROM erp_purchase_document),
     i AS (SELECT * FROM d WHERE document_type = 'Invoice' AND purchase_id IN (SELECT id FROM p)),
     y AS (SELECT * FROM d WHERE document_type = 'Payment' AND invoice_id IN (SELECT document_id FROM i))
SELECT (SELECT count(*) FROM p) AS total_purchases, (SELECT count(DISTINCT purchase_id) FROM i) AS invoiced_purchases,
       (SELECT count(DISTINCT invoice_id) FROM y) AS paid_invoices,
       (SELECT sum(total_amount) FROM p) AS total_purchase_value, (SELECT sum(amount) FROM y) AS total_paid
"""

DISTANCE_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM erp_shipment),
     d AS (SELECT location, carrier, 2 * 3961 * asin(sqrt(
               pow(sin(radians(to_latitude - from_latitude) / 2), 2) + cos(radians(from_latitude))
               * cos(radians(to_latitude)) * pow(sin(radians(to_longitude - from_longitude) / 2), 2))) AS mi
           FROM s)
SELECT location, carrier, count(*) AS shipments, count(mi) AS located, sum(mi) AS total_distance,
       avg(mi) AS avg_distance, max(mi) AS max_distance
FROM d GROUP BY location, carrier
"""
