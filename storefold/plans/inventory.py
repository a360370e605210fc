"""Stock positions from the ERP movement ledger and their comparison with the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import is_live, year_month
from storefold.plans.unify import distinct_movements, erp_stock_by_product

QTY28 = "decimal(28,4)"


def stock_on_hand(erp_stock_movement: DataFrame) -> DataFrame:
    """Non-zero stock per (product, location), re-delivered movements counted once."""
    moves = distinct_movements(erp_stock_movement, "product_id", "location", "movement_date", "quantity")
    return (
        moves.groupBy("product_id", "location")
        .agg(
            F.sum("quantity").cast(QTY28).alias("quantity_on_hand"),
            F.max("movement_date").alias("last_movement_at"),
            # after removing copies every row is one movement
            F.count(F.lit(1)).alias("movement_count"),
        )
        .where(F.col("quantity_on_hand") != 0)
    )


def product_stock(erp_product: DataFrame, erp_stock_movement: DataFrame) -> DataFrame:
    """Live ERP products with total stock on hand over all locations, 0 when none."""
    stock = erp_stock_by_product(erp_stock_movement)
    prods = erp_product.where(is_live()).select(
        F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name")
    )
    return prods.join(stock, "product_id", "left").select(
        "product_id",
        "sku",
        "product_name",
        F.coalesce(F.col("stock_quantity"), F.lit(0)).cast(QTY28).alias("stock_on_hand"),
    )


def _sku_key(c: str):
    k = F.lower(F.trim(F.col(c)))
    return F.when(k != "", k)


def reconcile_inventory(
    erp_product: DataFrame, erp_stock_movement: DataFrame, shop_variants: DataFrame
) -> DataFrame:
    """ERP stock against shop inventory per normalised SKU, both sides pre-aggregated."""
    erp = (
        product_stock(erp_product, erp_stock_movement)
        .where(_sku_key("sku").isNotNull())
        .groupBy(_sku_key("sku").alias("sku"))
        .agg(F.sum("stock_on_hand").cast(QTY28).alias("erp_stock"), F.lit(True).alias("in_erp"))
    )
    shop = (
        shop_variants.where(is_live() & _sku_key("sku").isNotNull())
        .groupBy(_sku_key("sku").alias("sku"))
        .agg(F.sum("inventory_quantity").cast("bigint").alias("shop_stock"), F.lit(True).alias("in_shop"))
    )
    j = erp.join(shop, "sku", "full")
    diff = (F.col("erp_stock") - F.col("shop_stock")).cast(QTY28)
    status = (
        F.when(F.col("in_shop").isNull(), "erp_only")  # a SKU may be known but without a stock figure
        .when(F.col("in_erp").isNull(), "shop_only")
        .when(diff == 0, "equal")
        .otherwise("differs")
    )
    return j.select("sku", "erp_stock", "shop_stock", diff.alias("difference"), status.alias("status"))


def inventory_turnover(erp_stock_movement: DataFrame, last_month: str = "2025-08") -> DataFrame:
    """Stock ledger per product and month, from the first movement to ``last_month``, empty months included.

    Movements are summed per month first. A month's row then also stands for the empty months up to the next
    one, which carry its closing stock.
    """
    last = F.to_date(F.lit(f"{last_month}-01"))
    month = F.to_date(F.trunc("movement_date", "month"))
    quantity = F.coalesce("quantity", F.lit(0))
    monthly = (
        erp_stock_movement.distinct().where(month <= last).groupBy("product_id", month.alias("first")).agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("moved_in"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("moved_out"),
            F.sum(F.when(F.col("movement_type") == "Sale", -quantity).otherwise(0)).alias("sold"),
        )
    )
    product = Window.partitionBy("product_id").orderBy("first")
    closing = F.sum(F.col("moved_in") - F.col("moved_out")).over(product)
    until = F.coalesce(F.add_months(F.lead("first").over(product), -1), last)
    spread = monthly.select("*", closing.alias("stock"), until.alias("until")).withColumn(
        "month", F.explode(F.sequence("first", "until", F.expr("interval 1 month")))
    )
    flow = lambda c: F.when(F.col("month") == F.col("first"), F.col(c)).otherwise(0).cast(QTY28)
    rows = spread.select(
        "product_id", year_month("month").alias("month"),
        (F.col("stock") - flow("moved_in") + flow("moved_out")).cast(QTY28).alias("opening_stock"),
        flow("moved_in").alias("quantity_in"), flow("moved_out").alias("quantity_out"),
        F.col("stock").cast(QTY28).alias("closing_stock"), flow("sold").alias("units_sold"),
    )
    mean = (F.col("opening_stock").cast("double") + F.col("closing_stock").cast("double")) / 2
    return rows.withColumn("turnover", F.when(mean > 0, F.col("units_sold").cast("double") / mean))


# Reference SQL (DuckDB dialect) for the stock positions.
STOCK_ON_HAND_SQL = """
SELECT product_id, location, sum(quantity) AS quantity_on_hand, max(movement_date) AS last_movement_at,
       count(DISTINCT movement_id) AS movement_count
FROM (SELECT DISTINCT * FROM erp_stock_movement)
GROUP BY product_id, location HAVING sum(quantity) <> 0
"""

PRODUCT_STOCK_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM erp_stock_movement) GROUP BY 1)
SELECT p.id AS product_id, p.sku, p.name AS product_name, coalesce(s.q, 0) AS stock_on_hand
FROM erp_product p LEFT JOIN s ON s.product_id = p.id
WHERE coalesce(p._fivetran_deleted, false) = false
"""

RECONCILE_INVENTORY_SQL = f"""
WITH ps AS ({PRODUCT_STOCK_SQL}),
e AS (SELECT lower(trim(sku)) AS sku, sum(stock_on_hand) AS erp_stock FROM ps
      WHERE lower(trim(sku)) <> '' GROUP BY 1),
s AS (SELECT lower(trim(sku)) AS sku, sum(inventory_quantity) AS shop_stock FROM shop_variants
      WHERE coalesce(_fivetran_deleted, false) = false AND lower(trim(sku)) <> '' GROUP BY 1)
SELECT coalesce(e.sku, s.sku) AS sku, e.erp_stock, s.shop_stock, e.erp_stock - s.shop_stock AS difference,
       CASE WHEN s.sku IS NULL THEN 'erp_only' WHEN e.sku IS NULL THEN 'shop_only'
            WHEN e.erp_stock = s.shop_stock THEN 'equal' ELSE 'differs' END AS status
FROM e FULL JOIN s ON e.sku = s.sku
"""

INVENTORY_TURNOVER_SQL = """
WITH m AS (SELECT DISTINCT * FROM erp_stock_movement WHERE movement_date < TIMESTAMP '2025-09-01 00:00:00'),
spine AS (SELECT product_id, unnest(generate_series(min(date_trunc('month', movement_date)), TIMESTAMP '2025-08-01', INTERVAL 1 MONTH)) AS d
          FROM m GROUP BY 1),
s AS (SELECT s.product_id, s.d,
             coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS i, coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS o,
             coalesce(-sum(quantity) FILTER (WHERE movement_type = 'Sale'), 0) AS sold
      FROM spine s LEFT JOIN m ON m.product_id IS NOT DISTINCT FROM s.product_id AND date_trunc('month', movement_date) = s.d GROUP BY 1, 2),
c AS (SELECT *, sum(i - o) OVER (PARTITION BY product_id ORDER BY d) AS stock FROM s)
SELECT product_id, strftime(d, '%Y-%m') AS month, stock - i + o AS opening_stock, i AS quantity_in, o AS quantity_out,
       stock AS closing_stock, sold AS units_sold,
       CASE WHEN 2 * stock - i + o > 0 THEN sold::DOUBLE / ((2 * stock - i + o)::DOUBLE / 2) END AS turnover
FROM c
"""
