"""Table shaping over the raw replicas with the generic transforms: unions, dedup,
pivots, keys, unpivots, value profiles, histograms, URL roll-ups and schema mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import SURROGATE_KEY_NULL, is_live, status_equals, year_month
from storefold.functions.urls import url_host, url_parameter, url_path
from storefold.operators import transforms
from storefold.plans import staging

# Source channels pivoted into revenue columns, in output order.
CHANNELS = ["Wholesale", "Retail Store", "Online", "Marketplace"]

# Customer attributes turned into rows.
CUSTOMER_ATTRIBUTES = ["status", "location", "price_tier", "payment_term", "currency", "is_on_credit_hold"]

# A tenant's product column list: (name, type, default when absent).
TENANT_PRODUCT_COLUMNS = [
    ("id", "string", None),
    ("sku", "string", None),
    ("name", "string", None),
    ("category", "string", None),
    ("brand", "string", None),
    ("retail_price", "decimal(18,2)", None),
    ("tax_exempt", "boolean", False),
    ("season", "string", "ALL"),
    ("min_order_qty", "int", 1),
]


def union_sale_lines(erp_sale_line: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """ERP and shop order lines over the column superset with an origin column."""
    return transforms.union_relations(
        {"erp_sale_line": erp_sale_line, "shop_order_lines": shop_order_lines}
    )


def union_by_pattern_summary(union: DataFrame) -> DataFrame:
    """Rows per origin table of a pattern union."""
    return union.groupBy("_source_relation").agg(F.count(F.lit(1)).alias("n_rows"))


def sale_line_dedup(erp_sale_line: DataFrame) -> DataFrame:
    """One row per line id: the latest synced copy."""
    return transforms.deduplicate(erp_sale_line, ["id"], [F.col("_fivetran_synced").desc()])


def pivot_channel_revenue(erp_sale: DataFrame) -> DataFrame:
    """Monthly live ERP revenue with one column per source channel, empty cells 0."""
    sales = erp_sale.where(is_live() & F.col("order_date").isNotNull()).select(
        year_month("order_date").alias("year_month"),
        "source_channel",
        F.coalesce("order_total", F.lit(0)).cast("decimal(18,2)").alias("order_total"),
    )
    p = transforms.pivot(sales, ["year_month"], "source_channel", CHANNELS, "order_total")
    return p.select("year_month", *[F.col(c).cast("decimal(28,2)").alias(c) for c in p.columns[1:]])


def sale_line_surrogate_keys(erp_sale_line: DataFrame) -> DataFrame:
    keyed = transforms.surrogate_keys(erp_sale_line, ["sale_id", "product_id", "sku"], "line_key")
    return keyed.select("line_key", "id", "sale_id", "product_id", "sku")


def unpivot_customer_attributes(erp_customer: DataFrame) -> DataFrame:
    return transforms.unpivot(erp_customer, ["id"], columns=CUSTOMER_ATTRIBUTES)


def top_column_values(erp_sale: DataFrame, max_records: int | None = None) -> DataFrame:
    return transforms.column_values(erp_sale, "source_channel", max_records)


def null_safe_measures(erp_sale: DataFrame) -> DataFrame:
    out = transforms.null_safe_measures(
        erp_sale,
        {
            "total_check": transforms.safe_add("order_total_before_tax", "order_tax").cast("decimal(18,2)"),
            "profit": transforms.safe_subtract("order_total_before_tax", "cogs_amount").cast("decimal(18,2)"),
            "cogs_ratio": transforms.safe_divide("cogs_amount", "order_total_before_tax").cast("double"),
        },
    )
    return out.select("id", "total_check", "profit", "cogs_ratio")


def order_value_histogram(shop_orders: DataFrame, lo: float = 0, hi: float = 10000, n: int = 20) -> DataFrame:
    orders = staging.stg_shop_orders(shop_orders)
    return transforms.bucket_histogram(orders, "total_price", lo, hi, n).withColumnRenamed(
        "n_rows", "n_orders"
    )


def url_breakdown(pages: DataFrame, parameter: str = "utm_source") -> DataFrame:
    """Pages per (host, path, parameter value)."""
    return pages.groupBy(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", parameter).alias("param"),
    ).agg(F.count(F.lit(1)).alias("n_pages"))


def nullcheck_customers(erp_customer: DataFrame) -> DataFrame:
    return transforms.nullcheck_table(
        erp_customer.select("id", "name", "email", "phone", "status", "tags")
    )


def _name_or_default(c):
    return F.when(c.isNull() | (c == ""), F.lit("Unknown Customer")).otherwise(c)


def conform_customers(
    erp_customer: DataFrame, shop_customers: DataFrame, ledger_contacts: DataFrame
) -> DataFrame:
    """ERP, shop and ledger customers on one schema, with defaults for missing fields."""
    zero = F.lit(0).cast("decimal(18,2)")
    erp = erp_customer.where(is_live()).select(
        F.lit("erp").alias("source_system"),
        F.col("id").alias("source_id"),
        _name_or_default(F.col("name")).alias("customer_name"),
        "email",
        "phone",
        F.col("credit_limit").cast("decimal(18,2)").alias("credit_limit"),
        status_equals("status", "Active").alias("is_active"),
    )
    shop = shop_customers.where(is_live()).select(
        F.lit("shop").alias("source_system"),
        F.col("id").cast("string").alias("source_id"),
        _name_or_default(F.concat_ws(" ", "first_name", "last_name")).alias("customer_name"),
        "email",
        "phone",
        zero.alias("credit_limit"),
        F.coalesce(F.col("state") == "enabled", F.lit(False)).alias("is_active"),
    )
    ledger = ledger_contacts.where(is_live()).select(
        F.lit("ledger").alias("source_system"),
        F.col("contact_id").alias("source_id"),
        _name_or_default(F.col("name")).alias("customer_name"),
        F.col("email_address").alias("email"),
        "phone",
        zero.alias("credit_limit"),
        F.coalesce(F.col("contact_status") == "ACTIVE", F.lit(False)).alias("is_active"),
    )
    return erp.unionByName(shop).unionByName(ledger)


def align_product_schema(erp_product: DataFrame) -> DataFrame:
    return transforms.align_schema(
        erp_product, TENANT_PRODUCT_COLUMNS, rename={"retail_price": "price_tier_1"}
    )


# Reference SQL (DuckDB dialect) for the shaping jobs.
SALE_LINE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) AS rn
                            FROM erp_sale_line) WHERE rn = 1
"""

PIVOT_CHANNEL_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
       sum(CASE WHEN source_channel = 'Wholesale' THEN coalesce(order_total, 0) ELSE 0 END) AS wholesale,
       sum(CASE WHEN source_channel = 'Retail Store' THEN coalesce(order_total, 0) ELSE 0 END) AS retail_store,
       sum(CASE WHEN source_channel = 'Online' THEN coalesce(order_total, 0) ELSE 0 END) AS online,
       sum(CASE WHEN source_channel = 'Marketplace' THEN coalesce(order_total, 0) ELSE 0 END) AS marketplace
FROM erp_sale WHERE coalesce(_fivetran_deleted, false) = false AND order_date IS NOT NULL GROUP BY 1
"""

SALE_LINE_SURROGATE_KEYS_SQL = f"""
SELECT md5(coalesce(sale_id, '{SURROGATE_KEY_NULL}') || '-' || coalesce(product_id, '{SURROGATE_KEY_NULL}')
           || '-' || coalesce(sku, '{SURROGATE_KEY_NULL}')) AS line_key, id, sale_id, product_id, sku
FROM erp_sale_line
"""

UNPIVOT_CUSTOMER_ATTRIBUTES_SQL = """
SELECT id, 'status' AS field_name, status AS value FROM erp_customer
UNION ALL SELECT id, 'location', location FROM erp_customer
UNION ALL SELECT id, 'price_tier', price_tier FROM erp_customer
UNION ALL SELECT id, 'payment_term', payment_term FROM erp_customer
UNION ALL SELECT id, 'currency', currency FROM erp_customer
UNION ALL SELECT id, 'is_on_credit_hold', CAST(is_on_credit_hold AS VARCHAR) FROM erp_customer
"""

TOP_COLUMN_VALUES_SQL = """
SELECT source_channel AS value, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, source_channel ASC NULLS LAST) AS INTEGER) AS rank
FROM erp_sale GROUP BY source_channel
"""

NULL_SAFE_MEASURES_SQL = """
SELECT id, coalesce(order_total_before_tax, 0) + coalesce(order_tax, 0) AS total_check,
       coalesce(order_total_before_tax, 0) - coalesce(cogs_amount, 0) AS profit,
       CASE WHEN order_total_before_tax <> 0 THEN CAST(cogs_amount AS DOUBLE) / CAST(order_total_before_tax AS DOUBLE) END AS cogs_ratio
FROM erp_sale
"""

ORDER_VALUE_HISTOGRAM_SQL = """
WITH cur AS (SELECT * FROM shop_orders
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1)
SELECT CASE WHEN total_price IS NULL THEN NULL WHEN total_price < 0 THEN 0 WHEN total_price >= 10000 THEN 21
            ELSE CAST(floor(total_price / 500) AS BIGINT) + 1 END AS bucket, count(*) AS n_orders
FROM cur WHERE coalesce(_fivetran_deleted, false) = false GROUP BY 1
"""

NULLCHECK_CUSTOMERS_SQL = """
SELECT id, nullif(name, '') AS name, nullif(email, '') AS email, nullif(phone, '') AS phone,
       nullif(status, '') AS status, nullif(tags, '') AS tags
FROM erp_customer
"""

CONFORM_CUSTOMERS_SQL = """
SELECT 'erp' AS source_system, id AS source_id, CASE WHEN coalesce(name, '') = '' THEN 'Unknown Customer' ELSE name END AS customer_name,
       email, phone, credit_limit, coalesce(lower(trim(status)) = 'active', false) AS is_active
FROM erp_customer WHERE coalesce(_fivetran_deleted, false) = false
UNION ALL
SELECT 'shop', CAST(id AS VARCHAR),
       CASE WHEN coalesce(concat_ws(' ', first_name, last_name), '') = '' THEN 'Unknown Customer'
            ELSE concat_ws(' ', first_name, last_name) END,
       email, phone, 0, coalesce(state = 'enabled', false)
FROM shop_customers WHERE coalesce(_fivetran_deleted, false) = false
UNION ALL
SELECT 'ledger', contact_id, CASE WHEN coalesce(name, '') = '' THEN 'Unknown Customer' ELSE name END,
       email_address, phone, 0, coalesce(contact_status = 'ACTIVE', false)
FROM ledger_contacts WHERE coalesce(_fivetran_deleted, false) = false
"""

ALIGN_PRODUCT_SCHEMA_SQL = """
SELECT id, sku, name, category, brand, price_tier_1 AS retail_price, false AS tax_exempt, 'ALL' AS season,
       1 AS min_order_qty
FROM erp_product
"""

UNION_RELATIONS_SQL = """
SELECT 'erp_sale_line' AS _source_relation, id, sale_id, product_id, sku, quantity, unit_price, discount_amount,
       line_total, _fivetran_synced, NULL::BIGINT AS order_id, NULL::BIGINT AS variant_id, NULL AS title,
       NULL::DECIMAL(18,2) AS price, NULL::DECIMAL(18,2) AS total_discount
FROM erp_sale_line
UNION ALL
SELECT 'shop_order_lines', CAST(id AS VARCHAR), NULL, CAST(product_id AS VARCHAR), sku,
       CAST(quantity AS DECIMAL(18,4)), NULL, NULL, NULL, _fivetran_synced, order_id, variant_id, title, price, total_discount
FROM shop_order_lines
"""

URL_BREAKDOWN_SQL = """
WITH u AS (SELECT url, regexp_replace(url, '^(https?://|android-app://)', '') AS rest FROM pages)
SELECT regexp_extract(rest, '^([^/?]*)', 1) AS host, regexp_extract(rest, '^[^/?]*/([^?#]*)', 1) AS path,
       nullif(regexp_extract(url, '[?&]utm_source=([^&#]*)', 1), '') AS param, count(*) AS n_pages
FROM u GROUP BY 1, 2, 3
"""
