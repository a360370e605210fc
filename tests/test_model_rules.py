"""Business rules of the models on small hand-built rows, boundaries and odd values included.

All names, emails and amounts below are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from storefold.plans import marts, measures, reports, staging, unify
from storefold.settings import Settings


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    """Build a raw table from dicts, with the replica's real schema; absent columns NULL."""
    schemas = {}

    def make(table, rows):
        if table not in schemas:
            schemas[table] = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).schema
        schema = schemas[table]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    return make


T0 = dt.datetime(2025, 1, 1)


def test_transactions_take_latest_live_uncancelled_shop_version(raw):
    orders = raw("shop_orders", [
        dict(id=1, updated_at=T0, _fivetran_synced=T0, created_at=T0, total_price=D("1.00"), currency="zar"),
        dict(id=1, updated_at=T0 + dt.timedelta(hours=1), _fivetran_synced=T0, created_at=T0,
             total_price=D("2.00"), currency="zar", total_shipping_price_set=None),
        dict(id=2, updated_at=T0, _fivetran_synced=T0, created_at=T0, total_price=D("5.00"), currency="ZAR"),
        dict(id=2, updated_at=T0, _fivetran_synced=T0 + dt.timedelta(days=1), created_at=T0,
             total_price=D("6.00"), currency="ZAR", cancelled_at=T0),
        dict(id=3, updated_at=T0, _fivetran_synced=T0, created_at=T0, total_price=D("7.00"), currency="ZAR"),
        dict(id=3, updated_at=T0 + dt.timedelta(hours=2), _fivetran_synced=T0, created_at=T0,
             total_price=D("7.00"), currency="ZAR", _fivetran_deleted=True),
    ])
    empty_inv = raw("ledger_invoices", []).limit(0)
    empty_sale = raw("erp_sale", []).limit(0)
    tx = unify.sales_transactions(empty_inv, empty_sale, orders).collect()
    assert [(r.transaction_id, r.total_amount, r.currency_code, r.shipping_amount) for r in tx] == [
        ("1", D("2.00"), "ZAR", D("0.00"))]


def test_unified_customers_email_priority_and_nulls(raw):
    shop = raw("shop_customers", [
        dict(id=20, email="Ann@X.example ", state="enabled", first_name=None, last_name="Lee"),
        dict(id=21, email=None, state="enabled"),
        dict(id=22, email="", state="enabled"),
    ])
    erp = raw("erp_customer", [
        dict(id="b", name="Ann B", email="ann@x.example"),
        dict(id="a", name="Ann A", email="ann@x.example"),
        dict(id="c", name="Cy", email="cy@x.example"),
        dict(id="d", name="Dee", email="cy@x.example  "),
        dict(id="e", name="Eve", email=None),
        dict(id="f", name="Fay", email=""),
    ])
    ledger = raw("ledger_contacts", [
        dict(contact_id="L1", name="CY", email_address="CY@X.EXAMPLE", contact_status="ACTIVE", is_customer=True),
        dict(contact_id="L2", name="Noc", email_address="n@x.example", contact_status="ACTIVE", is_customer=None),
    ])
    got = {r.customer_key: r.customer_name for r in unify.unified_customers(shop, erp, ledger).collect()}
    assert got == {"shop_20": " Lee", "shop_21": " ", "shop_22": " ", "erp_c": "Cy", "erp_e": "Eve"}


def test_margin_percent_overflow_and_defaults(raw):
    prods = raw("erp_product", [
        dict(id="p1", name="x", price_tier_1=D("0.01"), cost_price=D("100.00")),
        dict(id="p2", name="y", price_tier_1=None, cost_price=D("1.00")),
        dict(id="p3", name="z", price_tier_1=D("10.00"), cost_price=None),
        dict(id="p4", name="w", price_tier_1=D("3.00"), cost_price=D("1.00")),
    ])
    got = {r.product_id: r.margin_percent for r in staging.stg_erp_products(prods).collect()}
    assert got == {"p1": None, "p2": D("0.00"), "p3": None, "p4": D("66.67")}


def test_fct_sales_profit_rule(raw):
    sales = raw("erp_sale", [
        dict(id="s1", order_total_before_tax=D("100.00"), cogs_amount=None, order_date=T0),
        dict(id="s2", order_total_before_tax=D("100.00"), cogs_amount=D("40.00"), order_date=None),
        dict(id="s3", order_total_before_tax=None, cogs_amount=D("5.00"), order_date=T0),
    ])
    got = {r.sale_id: (r.gross_profit, r.gross_margin_percent, r.cogs, r.date_key) for r in marts.fct_sales(sales).collect()}
    assert got == {"s1": (D("0.00"), D("0.00"), D("0.00"), "20250101"),
                   "s2": (D("60.00"), D("60.00"), D("40.00"), None),
                   "s3": (D("0.00"), D("0.00"), D("5.00"), "20250101")}


def test_customer_analytics_boundaries(spark):
    as_of = dt.datetime(2025, 9, 1)
    rows = [("a", 1, D("10000.00"), dt.date(2025, 8, 2)), ("b", 2, D("9999.99"), dt.date(2025, 8, 1)),
            ("c", 0, None, None), ("d", 3, D("1000.00"), dt.date(2025, 3, 4))]
    co = spark.createDataFrame(rows, "customer_id string, total_orders bigint, total_value decimal(28,2), last_order_date date")
    got = {r.customer_id: (r.value_segment, r.customer_status, r.avg_order_value)
           for r in marts.customer_analytics(co, as_of).collect()}
    assert got == {"a": ("VIP", "Active", D("10000.00")), "b": ("High Value", "At Risk", D("5000.00")),
                   "c": ("Low Value", "Lost", D("0.00")), "d": ("Medium Value", "Lost", D("333.33"))}


def test_dim_customers_strict_segments_and_status(spark):
    uc = spark.createDataFrame(
        [("shop_1", "shop", "A", "a@x", None, D("10000.00"), 2), ("erp_2", "erp", "B", None, "1", None, None),
         ("erp_3", "erp", "C", None, None, None, None)],
        "customer_key string, source_system string, customer_name string, email string, phone string, "
        "lifetime_value decimal(18,2), total_orders int")
    tx = spark.createDataFrame(
        [("erp", "t1", "2", dt.date(2025, 8, 2), D("600.00")), ("erp", "t2", "2", dt.date(2025, 3, 1), D("400.00")),
         ("shop", "t3", "1", dt.date(2025, 8, 1), D("1.00"))],
        "source_system string, transaction_id string, customer_id string, transaction_date date, total_amount decimal(18,2)")
    got = {r.customer_key: (r.value_segment, r.customer_status, r.total_orders, r.avg_order_value, r.has_phone)
           for r in marts.dim_customers(uc, tx, dt.datetime(2025, 9, 1)).collect()}
    assert got == {"shop_1": ("High Value", "At Risk", 2, D("5000.00"), 0),
                   "erp_2": ("Low Value", "Active", 2, D("500.00"), 1),
                   "erp_3": ("No Purchase", "Never Purchased", 0, D("0.00"), 0)}


def test_product_tiers_and_inventory_bands(spark):
    up = spark.createDataFrame(
        [("erp_1", "erp", "n", "s", None, D("1000.00"), D("1.00"), None, D("50.00")),
         ("erp_2", "erp", "n", "s", "c", D("19.99"), D("20.00"), D("-1.0000"), D("0.00")),
         ("erp_3", "erp", "n", None, "c", None, None, D("10.0000"), None),
         ("erp_4", "erp", "n", "s", "c", D("100.00"), D("50.00"), D("51.0000"), D("9.99"))],
        "product_key string, source_system string, product_name string, sku string, product_category string, "
        "selling_price decimal(18,2), cost_price decimal(18,2), stock_quantity decimal(28,4), margin_percent decimal(5,2)")
    dims = {r.product_key: (r.product_category, r.price_tier, r.stock_status, r.margin_tier, r.has_category)
            for r in marts.dim_products(up).collect()}
    assert dims == {"erp_1": ("Uncategorized", "Premium", "Stock Unknown", "High Margin", 0),
                    "erp_2": ("c", "Budget", "Stock Unknown", "Negative Margin", 1),
                    "erp_3": ("c", "No Price", "Low Stock", "Unknown Margin", 1),
                    "erp_4": ("c", "Mid-Range", "Normal Stock", "Minimal Margin", 1)}
    inv = {r.product_key: (r.stock_band, r.price_band, r.markup_percent)
           for r in reports.inventory_status(up, Settings()).collect()}
    assert inv == {"erp_1": ("Out of Stock", "Premium Item", D("99900.00")),
                   "erp_2": ("Low Stock", "Low Value Item", D("-0.05")),
                   "erp_4": ("High Stock", "Medium Value Item", D("100.00"))}


def test_daily_revenue_rows_not_days_and_month_gaps(raw):
    days = [dt.datetime(2025, 1, d) for d in (1, 2, 5)] + [dt.datetime(2025, 3, 1)]
    sales = raw("erp_sale", [dict(id=f"s{i}", order_date=d, order_total=D("10.00") * (i + 1), customer_id="c")
                             for i, d in enumerate(days)])
    rev = {r.order_day.day if r.order_day.month == 1 else 0: (r.cumulative_revenue, r.revenue_7d_avg)
           for r in marts.daily_revenue(sales).collect()}
    assert rev[5] == (D("60.00"), 20.0)
    mom = {r.year_month: (r.prev_month_sales, r.growth_percent) for r in measures.sales_month_over_month(sales).collect()}
    assert mom == {"2025-01": (D("0.00"), 0.0), "2025-03": (D("0.00"), 0.0)}


def test_business_summary_on_empty_input(raw, spark):
    def empty(table):
        return raw(table, []).limit(0)

    tx = unify.sales_transactions(empty("ledger_invoices"), empty("erp_sale"), empty("shop_orders"))
    uc = unify.unified_customers(empty("shop_customers"), empty("erp_customer"), empty("ledger_contacts"))
    up = unify.unified_products(empty("erp_product"), empty("erp_stock_movement"), empty("shop_variants"))
    rows = reports.business_summary(tx, uc, up).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_transactions, r.total_customers, r.activation_rate, r.revenue_per_customer) == (0, 0, 0.0, 0.0)


def test_disabled_system_is_left_out_of_the_unions(spark, data_dir):
    from storefold.sources.raw import RawTables

    t = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    tx = unify.sales_transactions(t.ledger_invoices, t.erp_sale, t.shop_orders, systems=("erp", "shop"))
    assert {r.source_system for r in tx.select("source_system").distinct().collect()} == {"erp", "shop"}
    up = unify.unified_products(t.erp_product, t.erp_stock_movement, t.shop_variants, systems=("erp",))
    assert {r.source_system for r in up.select("source_system").distinct().collect()} == {"erp"}


def test_tenant_table_renames(spark, data_dir, scratch):
    from storefold.sources.raw import RawTables

    spark.read.parquet(os.path.join(data_dir, "sf0.001", "erp_sale.parquet")).write.parquet(f"{scratch}/sales_orders.parquet")
    t = RawTables(spark, scratch, renames={"erp_sale": "sales_orders"})
    assert t.erp_sale.count() == spark.read.parquet(os.path.join(data_dir, "sf0.001", "erp_sale.parquet")).count()
