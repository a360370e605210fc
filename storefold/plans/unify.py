"""Cross-system unification: one transaction, customer and product model.

The three systems are combined with ``unionByName``; the only shuffles are the
deduplication of customers by email (a window with a partial group limit) and the
per-product stock sum (a partially aggregated ``groupBy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import is_live, money, sunday_week, zero_if_null
from storefold.plans import staging

# Payment statuses counted as paid or pending in the daily fact (exact text).
PAID_STATUSES = ("PAID", "paid", "AUTHORISED")
PENDING_STATUSES = ("pending", "SUBMITTED", "DRAFT")


def _with_calendar(df: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return df.select(
        *[c for c in df.columns if c != "last_synced_at"],
        F.year(d).alias("transaction_year"),
        F.quarter(d).alias("transaction_quarter"),
        F.month(d).alias("transaction_month"),
        sunday_week(d).alias("transaction_week"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        "last_synced_at",
    )


ALL_SYSTEMS = ("shop", "erp", "ledger")


def _union_enabled(parts: dict[str, DataFrame], systems: tuple[str, ...]) -> DataFrame:
    """Union the parts of the enabled systems, in the order given by ``parts``."""
    chosen = [df for name, df in parts.items() if name in systems]
    if not chosen:
        raise ValueError("no source system enabled")
    out = chosen[0]
    for df in chosen[1:]:
        out = out.unionByName(df)
    return out


def _ledger_sales(ledger_invoices: DataFrame) -> DataFrame:
    return ledger_invoices.where(is_live() & (F.col("type") == "ACCREC")).select(
        F.lit("ledger").alias("source_system"),
        F.col("invoice_id").alias("transaction_id"),
        F.lit("ACCREC").alias("transaction_type"),
        F.col("contact_id").alias("customer_id"),
        F.col("date").alias("transaction_date"),
        F.col("status").alias("status"),
        money("total").alias("total_amount"),
        money("sub_total").alias("subtotal_amount"),
        money("total_tax").alias("tax_amount"),
        money(F.lit(0)).alias("shipping_amount"),
        F.upper("currency_code").alias("currency_code"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def _erp_sales(erp_sale: DataFrame) -> DataFrame:
    return erp_sale.where(is_live()).select(
        F.lit("erp").alias("source_system"),
        F.col("id").alias("transaction_id"),
        F.lit("SALES_ORDER").alias("transaction_type"),
        F.col("customer_id"),
        F.to_date("order_date").alias("transaction_date"),
        F.col("order_status").alias("status"),
        money("order_total").alias("total_amount"),
        money("order_total_before_tax").alias("subtotal_amount"),
        money("order_tax").alias("tax_amount"),
        money(F.lit(0)).alias("shipping_amount"),
        F.upper("base_currency").alias("currency_code"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def _shop_sales(shop_orders: DataFrame) -> DataFrame:
    current = staging.current_shop_orders(shop_orders).where(is_live() & F.col("cancelled_at").isNull())
    return current.select(
        F.lit("shop").alias("source_system"),
        F.col("id").cast("string").alias("transaction_id"),
        F.lit("ECOMMERCE_ORDER").alias("transaction_type"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.to_date("created_at").alias("transaction_date"),
        F.col("financial_status").alias("status"),
        money("total_price").alias("total_amount"),
        money("subtotal_price").alias("subtotal_amount"),
        money("total_tax").alias("tax_amount"),
        zero_if_null("total_shipping_price_set").alias("shipping_amount"),
        F.upper("currency").alias("currency_code"),
        F.col("_fivetran_synced").alias("last_synced_at"),
    )


def sales_transactions(
    ledger_invoices: DataFrame | None,
    erp_sale: DataFrame | None,
    shop_orders: DataFrame | None,
    systems: tuple[str, ...] = ALL_SYSTEMS,
) -> DataFrame:
    """Sales from all three systems as one table keyed by (source_system, transaction_id).

    Ledger sales invoices (type ACCREC), ERP sales and uncancelled current shop
    orders. There is deliberately no cross-system dedup and no currency conversion.
    A tenant without one of the systems lists only the others in ``systems``; the table
    of a system that is not listed is not looked at and may be None.
    """
    sources = {"ledger": (_ledger_sales, ledger_invoices), "erp": (_erp_sales, erp_sale), "shop": (_shop_sales, shop_orders)}
    return _with_calendar(_union_enabled({n: sales(rows) for n, (sales, rows) in sources.items() if n in systems}, systems))


def unified_customers(
    shop_customers: DataFrame,
    erp_customer: DataFrame,
    ledger_contacts: DataFrame,
    systems: tuple[str, ...] = ALL_SYSTEMS,
) -> DataFrame:
    """One customer list; per email one whole row survives, shop before ERP before ledger.

    Emails group on lower-cased text without trailing blanks; NULL-email rows all
    survive and bypass the window, so they never form one huge partition.
    """
    empty_money = F.lit(None).cast("decimal(18,2)")
    empty_int = F.lit(None).cast("int")
    shop = staging.stg_shop_customers(shop_customers).select(
        F.lit("shop").alias("source_system"),
        F.col("customer_id").cast("string").alias("source_id"),
        F.col("full_name").alias("customer_name"),
        "email",
        "phone",
        "lifetime_value",
        "total_orders",
    )
    erp = staging.stg_erp_customers(erp_customer).select(
        F.lit("erp").alias("source_system"),
        F.col("customer_id").alias("source_id"),
        "customer_name",
        "email",
        "phone",
        empty_money.alias("lifetime_value"),
        empty_int.alias("total_orders"),
    )
    ledger = (
        staging.stg_ledger_contacts(ledger_contacts)
        .where(F.coalesce(F.col("is_customer"), F.lit(False)))
        .select(
            F.lit("ledger").alias("source_system"),
            F.col("contact_id").alias("source_id"),
            F.col("contact_name").alias("customer_name"),
            "email",
            "phone",
            empty_money.alias("lifetime_value"),
            empty_int.alias("total_orders"),
        )
    )
    allc = _union_enabled({"shop": shop, "erp": erp, "ledger": ledger}, systems)
    priority = (
        F.when(F.col("source_system") == "shop", 1)
        .when(F.col("source_system") == "erp", 2)
        .otherwise(3)
    )
    grouped = allc.where(F.col("email").isNotNull()).withColumn(
        "_email_key", F.rtrim(F.lower("email"))
    ).withColumn("_prio", priority)
    w = Window.partitionBy("_email_key").orderBy("_prio", "source_id")
    winners = (
        grouped.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", "_prio", "_email_key")
    )
    kept = winners.unionByName(allc.where(F.col("email").isNull()))
    return kept.select(
        F.concat_ws("_", "source_system", "source_id").alias("customer_key"),
        "source_system",
        "source_id",
        "customer_name",
        "email",
        "phone",
        "lifetime_value",
        "total_orders",
    )


def distinct_movements(erp_stock_movement: DataFrame, *cols: str) -> DataFrame:
    """Stock movements with re-delivered copies removed.

    Rows sharing a movement_id are identical copies, so deduplicating on the id plus
    the needed columns equals a whole-row distinct while reading only those columns.
    """
    return erp_stock_movement.select("movement_id", *cols).distinct()


def erp_stock_by_product(erp_stock_movement: DataFrame) -> DataFrame:
    """Summed movement quantity per ERP product, identical repeated rows counted once."""
    return (
        distinct_movements(erp_stock_movement, "product_id", "quantity")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("stock_quantity"))
    )


def unified_products(
    erp_product: DataFrame,
    erp_stock_movement: DataFrame,
    shop_variants: DataFrame,
    systems: tuple[str, ...] = ALL_SYSTEMS,
) -> DataFrame:
    """ERP products and active shop variants in one list, without dedup."""
    stock = erp_stock_by_product(erp_stock_movement)
    erp = (
        erp_product.where(is_live())
        .join(stock, erp_product["id"] == stock["product_id"], "left")
        .select(
            F.lit("erp").alias("source_system"),
            F.col("id").alias("source_id"),
            F.col("name").alias("product_name"),
            "sku",
            F.col("category").alias("product_category"),
            money("price_tier_1").alias("selling_price"),
            money("cost_price").alias("cost_price"),
            F.col("stock_quantity").cast("decimal(28,4)").alias("stock_quantity"),
        )
    )
    shop = shop_variants.where(is_live() & (F.col("product_status") == "active")).select(
        F.lit("shop").alias("source_system"),
        F.col("id").cast("string").alias("source_id"),
        F.col("product_title").alias("product_name"),
        "sku",
        F.col("product_type").alias("product_category"),
        money("price").alias("selling_price"),
        F.lit(None).cast("decimal(18,2)").alias("cost_price"),
        F.col("inventory_quantity").cast("decimal(28,4)").alias("stock_quantity"),
    )
    both = _union_enabled({"erp": erp, "shop": shop}, systems)
    price, cost = F.col("selling_price"), F.col("cost_price")
    has_margin = (price > 0) & (cost > 0)
    margin = (price - cost).cast("decimal(18,2)")
    return both.select(
        F.concat_ws("_", "source_system", "source_id").alias("product_key"),
        "source_system",
        "product_name",
        "sku",
        "product_category",
        "selling_price",
        "cost_price",
        "stock_quantity",
        F.when(has_margin, margin).alias("margin_amount"),
        F.when(has_margin, F.round(margin / price * 100, 2).try_cast("decimal(5,2)")).alias(
            "margin_percent"
        ),
    )


def customer_orders(erp_customer: DataFrame, erp_sale: DataFrame) -> DataFrame:
    """Per live ERP customer: order count, value, first and last order date.

    Sales are aggregated per customer before the join, so the join is one-to-one
    and a customer holding a large share of the sales costs only a partial aggregate.
    """
    per_customer = (
        erp_sale.where(is_live())
        .groupBy("customer_id")
        .agg(
            # ids are unique in erp_sale, so a row count is the distinct order count
            F.count("id").alias("total_orders"),
            F.sum("order_total").alias("total_value"),
            F.min(F.to_date("order_date")).alias("first_order_date"),
            F.max(F.to_date("order_date")).alias("last_order_date"),
        )
    )
    cust = erp_customer.where(is_live()).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name")
    )
    return cust.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("total_value").cast("decimal(28,2)").alias("total_value"),
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("days_between"),
    )


# Reference SQL (DuckDB dialect) for the unified tables.
_LIVE = "coalesce(_fivetran_deleted, false) = false"


def _sunday_week_sql(d: str) -> str:
    return (f"CAST(floor((dayofyear({d}) + dayofweek(make_date(year({d}), 1, 1)) - 1) / 7) + 1 AS INTEGER)")


SALES_TRANSACTIONS_SQL = f"""
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
), u AS (
  SELECT 'ledger' AS source_system, invoice_id AS transaction_id, 'ACCREC' AS transaction_type,
         contact_id AS customer_id, date AS transaction_date, status, total AS total_amount,
         sub_total AS subtotal_amount, total_tax AS tax_amount, CAST(0 AS DECIMAL(18,2)) AS shipping_amount,
         upper(currency_code) AS currency_code, _fivetran_synced AS last_synced_at
  FROM ledger_invoices WHERE {_LIVE} AND type = 'ACCREC'
  UNION ALL
  SELECT 'erp', id, 'SALES_ORDER', customer_id, CAST(order_date AS DATE), order_status, order_total,
         order_total_before_tax, order_tax, 0, upper(base_currency), _fivetran_synced
  FROM erp_sale WHERE {_LIVE}
  UNION ALL
  SELECT 'shop', CAST(id AS VARCHAR), 'ECOMMERCE_ORDER', CAST(customer_id AS VARCHAR),
         CAST(created_at AS DATE), financial_status, total_price, subtotal_price, total_tax,
         coalesce(total_shipping_price_set, 0), upper(currency), _fivetran_synced
  FROM cur WHERE {_LIVE} AND cancelled_at IS NULL
)
SELECT * EXCLUDE (last_synced_at), year(transaction_date) AS transaction_year, quarter(transaction_date) AS transaction_quarter,
       month(transaction_date) AS transaction_month, {_sunday_week_sql("transaction_date")} AS transaction_week,
       strftime(transaction_date, '%Y-%m') AS year_month, last_synced_at
FROM u
"""

UNIFIED_CUSTOMERS_SQL = f"""
WITH allc AS (
  SELECT 'shop' AS source_system, CAST(id AS VARCHAR) AS source_id,
         coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
         lower(email) AS email, phone, total_spent AS lifetime_value, orders_count AS total_orders, 1 AS prio
  FROM shop_customers WHERE {_LIVE} AND state = 'enabled'
  UNION ALL
  SELECT 'erp', id, name, lower(email), phone, NULL, NULL, 2 FROM erp_customer WHERE {_LIVE}
  UNION ALL
  SELECT 'ledger', contact_id, name, lower(email_address), phone, NULL, NULL, 3
  FROM ledger_contacts WHERE {_LIVE} AND contact_status = 'ACTIVE' AND is_customer
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rtrim(lower(email)) ORDER BY prio, source_id) AS rn
  FROM allc WHERE email IS NOT NULL
)
SELECT source_system || '_' || source_id AS customer_key, source_system, source_id, customer_name,
       email, phone, lifetime_value, total_orders
FROM (SELECT * FROM ranked WHERE rn = 1 UNION ALL SELECT *, 1 FROM allc WHERE email IS NULL)
"""

UNIFIED_PRODUCTS_SQL = f"""
WITH mv AS (SELECT DISTINCT * FROM erp_stock_movement),
stock AS (SELECT product_id, sum(quantity) AS q FROM mv GROUP BY product_id),
u AS (
  SELECT 'erp' AS source_system, p.id AS source_id, p.name AS product_name, p.sku,
         p.category AS product_category, p.price_tier_1 AS selling_price, p.cost_price,
         CAST(s.q AS DECIMAL(28,4)) AS stock_quantity
  FROM erp_product p LEFT JOIN stock s ON s.product_id = p.id WHERE {_LIVE.replace('_fivetran', 'p._fivetran')}
  UNION ALL
  SELECT 'shop', CAST(id AS VARCHAR), product_title, sku, product_type, price, NULL,
         CAST(inventory_quantity AS DECIMAL(28,4))
  FROM shop_variants WHERE {_LIVE} AND product_status = 'active'
)
SELECT source_system || '_' || source_id AS product_key, source_system, product_name, sku,
       product_category, selling_price, cost_price, stock_quantity,
       CASE WHEN selling_price > 0 AND cost_price > 0 THEN selling_price - cost_price END AS margin_amount,
       CASE WHEN selling_price > 0 AND cost_price > 0 THEN
         TRY_CAST(round(CAST((selling_price - cost_price) * 100.0 / selling_price AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END
         AS margin_percent
FROM u
"""

CUSTOMER_ORDERS_SQL = f"""
WITH s AS (
  SELECT customer_id, count(DISTINCT id) AS n, sum(order_total) AS v,
         min(CAST(order_date AS DATE)) AS f, max(CAST(order_date AS DATE)) AS l
  FROM erp_sale WHERE {_LIVE} GROUP BY customer_id
)
SELECT c.id AS customer_id, c.name AS customer_name, coalesce(s.n, 0) AS total_orders,
       s.v AS total_value, s.f AS first_order_date, s.l AS last_order_date,
       CAST(s.l - s.f AS INTEGER) AS days_between
FROM erp_customer c LEFT JOIN s ON s.customer_id = c.id
WHERE coalesce(c._fivetran_deleted, false) = false
"""
