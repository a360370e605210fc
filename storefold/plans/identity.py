"""Customer and product identity across the ERP, shop and ledger systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import email_key, is_live, name_key, phone_key
from storefold.operators.graph import connected_components
from storefold.operators.joins import spread_null_key

# Link rules from strongest to weakest.
RULES = ["email", "name", "phone"]


def _erp_key_map(erp: DataFrame, key: str) -> DataFrame:
    """One row per key value: the smallest ERP id holding it."""
    return erp.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{key}")).agg(
        F.min("erp_id").alias(f"_erp_{key}")
    )


def _link(src: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Attach the ERP master by email, else name, else phone, with the rule used.

    Records without a key get a unique non-matching join key, so the many NULL
    emails or phones do not all shuffle into one partition.
    """
    j = src
    for k, m in maps.items():
        probe = spread_null_key(F.col(k), F.concat_ws(":", "system", "source_id"))
        j = j.join(m, probe == m[f"_{k}"], "left").drop(f"_{k}")
    erp_id = F.coalesce(*[F.col(f"_erp_{k}") for k in maps])
    rule = F.when(F.col("_erp_email").isNotNull(), "email").when(
        F.col("_erp_name").isNotNull(), "name"
    ).when(F.col("_erp_phone").isNotNull(), "phone")
    return j.select("system", "source_id", erp_id.alias("erp_id"), rule.alias("rule"))


def customer_match_crosswalk(
    erp_customer: DataFrame, shop_customers: DataFrame, ledger_contacts: DataFrame
) -> DataFrame:
    """Master customer records linking ERP, shop and ledger ids.

    Every join is against a map with one row per key value, so no record can fan
    out; the cascade is three left joins, never an OR join.
    """
    erp = erp_customer.where(is_live()).select(
        F.col("id").alias("erp_id"),
        email_key("email").alias("email"),
        name_key("name").alias("name"),
        phone_key("phone").alias("phone"),
    )
    maps = {k: _erp_key_map(erp, k) for k in RULES}
    shop = shop_customers.where(is_live()).select(
        F.lit("shop").alias("system"),
        F.col("id").cast("string").alias("source_id"),
        email_key("email").alias("email"),
        name_key(F.concat_ws(" ", "first_name", "last_name")).alias("name"),
        phone_key("phone").alias("phone"),
    )
    ledger = ledger_contacts.where(is_live()).select(
        F.lit("ledger").alias("system"),
        F.col("contact_id").alias("source_id"),
        email_key("email_address").alias("email"),
        name_key("name").alias("name"),
        phone_key("phone").alias("phone"),
    )
    links = _link(shop.unionByName(ledger), maps)
    rank = F.when(F.col("rule") == "email", 1).when(F.col("rule") == "name", 2).otherwise(3)
    linked = links.where(F.col("erp_id").isNotNull()).groupBy("erp_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("system") == "shop", F.col("source_id").cast("bigint")))).alias("shop_ids"),
        F.sort_array(F.collect_list(F.when(F.col("system") == "ledger", F.col("source_id")))).alias("ledger_ids"),
        F.max(rank).alias("_weakest"),
    )
    masters = erp.select("erp_id").join(linked, "erp_id", "left").select(
        F.col("erp_id").alias("master_id"),
        "erp_id",
        F.coalesce("shop_ids", F.array().cast("array<bigint>")).alias("shop_ids"),
        F.coalesce("ledger_ids", F.array().cast("array<string>")).alias("ledger_ids"),
        F.when(F.col("_weakest") == 1, "email").when(F.col("_weakest") == 2, "name")
        .when(F.col("_weakest") == 3, "phone").otherwise("none").alias("match_rule"),
    )
    alone = links.where(F.col("erp_id").isNull()).select(
        F.col("source_id").alias("master_id"),
        F.lit(None).cast("string").alias("erp_id"),
        F.when(F.col("system") == "shop", F.array(F.col("source_id").cast("bigint")))
        .otherwise(F.array().cast("array<bigint>")).alias("shop_ids"),
        F.when(F.col("system") == "ledger", F.array(F.col("source_id")))
        .otherwise(F.array().cast("array<string>")).alias("ledger_ids"),
        F.lit("none").alias("match_rule"),
    )
    return masters.unionByName(alone)


def customer_identity_clusters(
    erp_customer: DataFrame, shop_customers: DataFrame, ledger_contacts: DataFrame
) -> DataFrame:
    """Records of all three systems sharing an email or phone, grouped transitively."""
    recs = (
        erp_customer.where(is_live()).select(
            F.concat(F.lit("erp_"), F.col("id")).alias("record_id"), "email", "phone")
        .unionByName(shop_customers.where(is_live()).select(
            F.concat(F.lit("shop_"), F.col("id").cast("string")).alias("record_id"), "email", "phone"))
        .unionByName(ledger_contacts.where(is_live()).select(
            F.concat(F.lit("ledger_"), F.col("contact_id")).alias("record_id"),
            F.col("email_address").alias("email"), "phone"))
    )
    edges = recs.select("record_id", F.concat(F.lit("e:"), email_key("email")).alias("key")).unionByName(
        recs.select("record_id", F.concat(F.lit("p:"), phone_key("phone")).alias("key"))
    )
    comp = connected_components(recs.select("record_id"), edges)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component_id").select(
        "record_id", F.col("component_id").alias("identity_id"), "cluster_size"
    )


def _sku(c):
    k = F.lower(F.trim(F.col(c)))
    return F.when(k != "", k)


def _barcode(c):
    k = F.regexp_replace(F.col(c), r"[^0-9]", "")
    return F.when(k != "", k)


def _title(c):
    k = F.lower(F.trim(F.col(c)))
    return F.when(k != "", k)


def match_products(shop_variants: DataFrame, erp_product: DataFrame) -> DataFrame:
    """Each live shop variant linked to one live ERP product by SKU, barcode, then name."""
    erp = erp_product.where(is_live()).select(
        F.col("id").alias("erp_id"),
        _sku("sku").alias("sku"), _barcode("barcode").alias("barcode"), _title("name").alias("name"),
    )
    keys = ["sku", "barcode", "name"]
    maps = {k: _erp_key_map(erp, k) for k in keys}
    j = shop_variants.where(is_live()).select(
        F.col("id").alias("variant_id"),
        _sku("sku").alias("sku"), _barcode("barcode").alias("barcode"), _title("product_title").alias("name"),
    )
    for k, m in maps.items():
        probe = spread_null_key(F.col(k), F.col("variant_id"))
        j = j.join(m, probe == m[f"_{k}"], "left").drop(f"_{k}")
    return j.select(
        "variant_id",
        F.coalesce("_erp_sku", "_erp_barcode", "_erp_name").alias("erp_product_id"),
        F.when(F.col("_erp_sku").isNotNull(), "sku").when(F.col("_erp_barcode").isNotNull(), "barcode")
        .when(F.col("_erp_name").isNotNull(), "name").otherwise("none").alias("match_rule"),
    )


# Reference SQL (DuckDB dialect) for the product match.
MATCH_PRODUCTS_SQL = """
WITH e AS (SELECT id, nullif(lower(trim(sku)), '') AS sku, nullif(regexp_replace(barcode, '[^0-9]', '', 'g'), '') AS bc,
                  nullif(lower(trim(name)), '') AS nm
           FROM erp_product WHERE coalesce(_fivetran_deleted, false) = false),
v AS (SELECT id AS variant_id, nullif(lower(trim(sku)), '') AS sku, nullif(regexp_replace(barcode, '[^0-9]', '', 'g'), '') AS bc,
             nullif(lower(trim(product_title)), '') AS nm
      FROM shop_variants WHERE coalesce(_fivetran_deleted, false) = false),
ms AS (SELECT sku, min(id) AS id FROM e WHERE sku IS NOT NULL GROUP BY 1),
mb AS (SELECT bc, min(id) AS id FROM e WHERE bc IS NOT NULL GROUP BY 1),
mn AS (SELECT nm, min(id) AS id FROM e WHERE nm IS NOT NULL GROUP BY 1)
SELECT v.variant_id, coalesce(ms.id, mb.id, mn.id) AS erp_product_id,
       CASE WHEN ms.id IS NOT NULL THEN 'sku' WHEN mb.id IS NOT NULL THEN 'barcode' WHEN mn.id IS NOT NULL THEN 'name'
            ELSE 'none' END AS match_rule
FROM v LEFT JOIN ms ON ms.sku = v.sku LEFT JOIN mb ON mb.bc = v.bc LEFT JOIN mn ON mn.nm = v.nm
"""
