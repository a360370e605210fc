"""Staging: one typed, renamed, soft-delete-filtered view per raw replica table.

Every function here is a narrow projection plus a filter, so none of them shuffles
and Catalyst pushes the live filter and the column list into the Parquet scan. The
one exception is the shop order change log, which must be reduced to its current
version per order first (see ``current_shop_orders``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import is_live, money


def latest_version(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """Keep the first row per key when ordered by ``order_desc`` descending.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most one row per key: a key holding a
    large share of the rows cannot overload the reducer that owns it.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Latest version of every shop order from the change log, deleted ones included.

    The latest version has the greatest ``updated_at``; among equal ``updated_at``
    the greatest ``_fivetran_synced`` wins (such rows are re-deliveries of one version).
    """
    return latest_version(shop_orders, ["id"], ["updated_at", "_fivetran_synced"])


def stg_erp_customers(erp_customer: DataFrame) -> DataFrame:
    return erp_customer.where(is_live()).select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        F.lower("email").alias("email"),
        "phone",
        "location",
        money("credit_limit").alias("credit_limit"),
        "currency",
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_erp_products(erp_product: DataFrame) -> DataFrame:
    retail = money("price_tier_1")
    cost = money("cost_price")
    margin = retail - cost
    pct = F.round(margin / retail * 100, 2).try_cast("decimal(5,2)")
    return erp_product.where(is_live()).select(
        F.col("id").alias("product_id"),
        "sku",
        F.col("name").alias("product_name"),
        "category",
        cost.alias("cost_price"),
        retail.alias("retail_price"),
        margin.cast("decimal(18,2)").alias("gross_margin"),
        F.when(retail > 0, pct).otherwise(F.lit(0).cast("decimal(5,2)")).alias("margin_percent"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_erp_sales(erp_sale: DataFrame) -> DataFrame:
    return erp_sale.where(is_live()).select(
        F.col("id").alias("sales_order_id"),
        "order_number",
        "customer_id",
        F.to_date("order_date").alias("order_date"),
        "order_status",
        money("order_total").alias("total_amount"),
        money("order_total_before_tax").alias("subtotal"),
        money("order_tax").alias("tax_amount"),
        F.upper("base_currency").alias("currency"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_erp_sale_lines(erp_sale_line: DataFrame) -> DataFrame:
    qty = F.col("quantity").cast("decimal(18,4)")
    total = money("line_total")
    return erp_sale_line.select(
        F.col("id").alias("line_id"),
        F.col("sale_id").alias("sales_order_id"),
        "product_id",
        qty.alias("quantity"),
        F.col("unit_price").cast("decimal(18,4)").alias("unit_price"),
        total.alias("line_total"),
        money("discount_amount").alias("discount_amount"),
        F.when(qty != 0, F.round(total / qty, 4).cast("decimal(18,4)")).alias(
            "effective_unit_price"
        ),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_shop_customers(shop_customers: DataFrame) -> DataFrame:
    full_name = F.concat(
        F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))
    )
    return shop_customers.where(is_live() & (F.col("state") == "enabled")).select(
        F.col("id").alias("customer_id"),
        F.lower("email").alias("email"),
        "first_name",
        "last_name",
        full_name.alias("full_name"),
        "phone",
        F.col("orders_count").cast("int").alias("total_orders"),
        money("total_spent").alias("lifetime_value"),
        "created_at",
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Current, live shop orders; an order whose latest version is deleted is absent."""
    cur = current_shop_orders(shop_orders)
    return cur.where(is_live()).select(
        F.col("id").alias("order_id"),
        "order_number",
        "customer_id",
        "created_at",
        "processed_at",
        "cancelled_at",
        "financial_status",
        "fulfillment_status",
        money("total_price").alias("total_price"),
        money("subtotal_price").alias("subtotal_price"),
        money("total_tax").alias("total_tax"),
        F.coalesce(money("total_shipping_price_set"), F.lit(0).cast("decimal(18,2)")).alias(
            "shipping"
        ),
        F.upper("currency").alias("currency"),
        F.col("cancelled_at").isNotNull().cast("int").alias("is_cancelled"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_shop_order_lines(shop_order_lines: DataFrame) -> DataFrame:
    gross = (F.col("quantity") * F.col("price")).cast("decimal(18,2)")
    return shop_order_lines.select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_id",
        "variant_id",
        "sku",
        F.col("quantity").cast("int").alias("quantity"),
        money("price").alias("price"),
        money("total_discount").alias("total_discount"),
        gross.alias("gross_amount"),
        (gross - money("total_discount")).cast("decimal(18,2)").alias("net_amount"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_shop_products(shop_variants: DataFrame) -> DataFrame:
    return shop_variants.where(is_live()).select(
        F.col("id").alias("variant_id"),
        "product_id",
        F.col("product_title").alias("product_name"),
        F.col("handle").alias("url_handle"),
        "vendor",
        "product_type",
        "sku",
        "barcode",
        money("price").alias("price"),
        (F.col("product_status") == "active").cast("int").alias("is_active"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_ledger_contacts(ledger_contacts: DataFrame) -> DataFrame:
    return ledger_contacts.where(is_live() & (F.col("contact_status") == "ACTIVE")).select(
        "contact_id",
        F.col("name").alias("contact_name"),
        F.lower("email_address").alias("email"),
        "phone",
        "is_customer",
        "is_supplier",
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def stg_ledger_invoices(ledger_invoices: DataFrame) -> DataFrame:
    return ledger_invoices.where(is_live()).select(
        "invoice_id",
        "invoice_number",
        "contact_id",
        F.col("type").alias("invoice_type"),
        F.col("status").alias("invoice_status"),
        F.col("date").alias("invoice_date"),
        "due_date",
        "reference",
        money("total").alias("total_amount"),
        money("sub_total").alias("subtotal"),
        money("total_tax").alias("tax_amount"),
        money("amount_paid").alias("amount_paid"),
        F.upper("currency_code").alias("currency_code"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


# Reference SQL (DuckDB dialect, raw tables as views by name) stating what each
# staging view returns; the test suite compares the Spark jobs with it.
LIVE_SQL = "coalesce(_fivetran_deleted, false) = false"

STG_ERP_CUSTOMERS_SQL = f"""
SELECT id AS customer_id, name AS customer_name, lower(email) AS email, phone, location,
       credit_limit, currency, _fivetran_synced AS last_synced_at
FROM erp_customer WHERE {LIVE_SQL}
"""

STG_ERP_PRODUCTS_SQL = f"""
SELECT id AS product_id, sku, name AS product_name, category, cost_price,
       price_tier_1 AS retail_price, price_tier_1 - cost_price AS gross_margin,
       CASE WHEN price_tier_1 > 0 THEN
              TRY_CAST(round(CAST((price_tier_1 - cost_price) * 100.0 / price_tier_1 AS DECIMAL(38,10)), 2) AS DECIMAL(5,2))
            ELSE 0 END AS margin_percent,
       _fivetran_synced AS last_synced_at
FROM erp_product WHERE {LIVE_SQL}
"""

STG_ERP_SALES_SQL = f"""
SELECT id AS sales_order_id, order_number, customer_id, CAST(order_date AS DATE) AS order_date,
       order_status, order_total AS total_amount, order_total_before_tax AS subtotal,
       order_tax AS tax_amount, upper(base_currency) AS currency, _fivetran_synced AS last_synced_at
FROM erp_sale WHERE {LIVE_SQL}
"""

STG_ERP_SALE_LINES_SQL = """
SELECT id AS line_id, sale_id AS sales_order_id, product_id, quantity, unit_price, line_total,
       discount_amount,
       CASE WHEN quantity <> 0 THEN CAST(round(CAST(line_total / quantity AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END
         AS effective_unit_price,
       _fivetran_synced AS last_synced_at
FROM erp_sale_line
"""

STG_SHOP_CUSTOMERS_SQL = f"""
SELECT id AS customer_id, lower(email) AS email, first_name, last_name,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name, phone,
       orders_count AS total_orders, total_spent AS lifetime_value, created_at,
       _fivetran_synced AS last_synced_at
FROM shop_customers WHERE {LIVE_SQL} AND state = 'enabled'
"""

CURRENT_SHOP_ORDERS_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
"""

STG_SHOP_ORDERS_SQL = f"""
SELECT id AS order_id, order_number, customer_id, created_at, processed_at, cancelled_at,
       financial_status, fulfillment_status, total_price, subtotal_price, total_tax,
       coalesce(total_shipping_price_set, 0) AS shipping, upper(currency) AS currency,
       CASE WHEN cancelled_at IS NOT NULL THEN 1 ELSE 0 END AS is_cancelled,
       _fivetran_synced AS last_synced_at
FROM ({CURRENT_SHOP_ORDERS_SQL}) WHERE {LIVE_SQL}
"""

STG_SHOP_ORDER_LINES_SQL = """
SELECT id AS line_id, order_id, product_id, variant_id, sku, quantity, price, total_discount,
       CAST(quantity * price AS DECIMAL(18,2)) AS gross_amount,
       CAST(quantity * price AS DECIMAL(18,2)) - total_discount AS net_amount,
       _fivetran_synced AS last_synced_at
FROM shop_order_lines
"""

STG_SHOP_PRODUCTS_SQL = f"""
SELECT id AS variant_id, product_id, product_title AS product_name, handle AS url_handle, vendor,
       product_type, sku, barcode, price,
       CASE WHEN product_status = 'active' THEN 1 ELSE 0 END AS is_active,
       _fivetran_synced AS last_synced_at
FROM shop_variants WHERE {LIVE_SQL}
"""

STG_LEDGER_CONTACTS_SQL = f"""
SELECT contact_id, name AS contact_name, lower(email_address) AS email, phone, is_customer,
       is_supplier, _fivetran_synced AS last_synced_at
FROM ledger_contacts WHERE {LIVE_SQL} AND contact_status = 'ACTIVE'
"""

STG_LEDGER_INVOICES_SQL = f"""
SELECT invoice_id, invoice_number, contact_id, type AS invoice_type, status AS invoice_status,
       date AS invoice_date, due_date, reference, total AS total_amount, sub_total AS subtotal,
       total_tax AS tax_amount, amount_paid, upper(currency_code) AS currency_code,
       _fivetran_synced AS last_synced_at
FROM ledger_invoices WHERE {LIVE_SQL}
"""
