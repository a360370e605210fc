"""Stock reconciliation and reporting types on rows written by hand."""

import datetime as dt
from decimal import Decimal as Dec

from storefold.plans.inventory import reconcile_inventory
from storefold.sources.sinks import to_bi_types


def test_sku_without_stock_figure_is_not_an_absent_side(spark):
    product = spark.createDataFrame([("p1", "A"), ("p2", "B")], "id string, sku string")
    product = product.selectExpr("*", "'n' name", "'Active' status", "false _fivetran_deleted")
    movement = spark.createDataFrame(
        [("m1", "p1", Dec("4.0000"), "x", dt.datetime(2024, 1, 1))],
        "movement_id string, product_id string, quantity decimal(18,4), location string, movement_date timestamp_ntz",
    )
    shop = spark.createDataFrame(
        [(1, "a ", None, False), (2, "C", 3, False)],
        "id long, sku string, inventory_quantity int, _fivetran_deleted boolean",
    )
    found = {r.sku: r.status for r in reconcile_inventory(product, movement, shop).collect()}
    assert found == {"a": "differs", "b": "erp_only", "c": "shop_only"}


def test_reporting_types(spark):
    df = spark.sql("select cast(1 as decimal(18,2)) total, cast(2 as decimal(5,2)) discount, cast(3 as decimal(10,2)) weight, 1 is_open")
    assert dict(to_bi_types(df).dtypes) == {"total": "decimal(19,4)", "discount": "double", "weight": "double", "is_open": "boolean"}
