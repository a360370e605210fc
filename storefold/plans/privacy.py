"""Erasure requests: remove the personal data of people who asked for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.columns import email_key
from storefold.operators.joins import spread_null_key

# Columns that hold personal data, per table.
PERSONAL_COLUMNS = {
    "ledger_contacts": ["name", "email_address", "phone"],
    "erp_customer": ["name", "email", "phone", "tax_number", "comments"],
    "shop_customers": ["email", "first_name", "last_name", "phone"],
    "customer_address": ["address_line_1", "city", "postal_code"],
    "shop_orders": ["email", "note"],
}
REQUEST_STATUS = "GDPRREQUEST"


def mark_concerned(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All rows of the five tables with ``_concerned``: does an erasure request cover the row?

    A request is a ledger contact with that status. It covers the rows with its e-mail address in every system, and
    the addresses and orders of the customers so found. Deleted, repeated and superseded rows are covered like others.
    """
    asked = F.coalesce(F.col("contact_status") == REQUEST_STATUS, F.lit(False))
    requests = tables["ledger_contacts"].where(asked).select(email_key("email_address").alias("_key")).where("_key is not null").distinct()

    def marked(rows: DataFrame, key, row_id: str, keys: DataFrame) -> DataFrame:
        """``rows`` with ``_concerned`` set where ``key`` is one of ``keys``, or was set before."""
        before = F.col("_concerned") if "_concerned" in rows.columns else F.lit(False)
        joined = rows.join(keys, spread_null_key(key, F.col(row_id)) == F.col("_key"), "left")
        return joined.withColumn("_concerned", before | F.col("_key").isNotNull()).drop("_key")

    def concerned(customers: DataFrame) -> DataFrame:
        return customers.where("_concerned and id is not null").select(F.col("id").cast("string").alias("_key")).distinct()

    contacts = marked(tables["ledger_contacts"], email_key("email_address"), "contact_id", requests)
    erp = marked(tables["erp_customer"], email_key("email"), "id", requests)
    shop = marked(tables["shop_customers"], email_key("email"), "id", requests)
    orders = marked(tables["shop_orders"], email_key("email"), "id", requests)
    return {
        "ledger_contacts": contacts.withColumn("_concerned", F.col("_concerned") | asked),
        "erp_customer": erp,
        "shop_customers": shop,
        "customer_address": marked(tables["customer_address"], F.col("customer_id"), "id", concerned(erp)),
        "shop_orders": marked(orders, F.col("customer_id").cast("string"), "id", concerned(shop)),
    }


def erased(marked: DataFrame, table: str) -> DataFrame:
    """The table with NULL in the personal columns of concerned rows."""
    personal = PERSONAL_COLUMNS[table]
    return marked.select(*[F.when(~F.col("_concerned"), F.col(c)).alias(c) if c in personal else c for c in marked.columns if c != "_concerned"])


def erasure_counts(marked: dict[str, DataFrame]) -> DataFrame:
    """Per table, the concerned rows and the personal values that they hold."""
    parts = []
    for table, rows in marked.items():
        values = reduce(lambda a, b: a + b, [F.count(c) for c in PERSONAL_COLUMNS[table]])
        parts.append(rows.where("_concerned").agg(F.count(F.lit(1)).alias("erased_rows"), values.alias("erased_values")).select(
            F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
