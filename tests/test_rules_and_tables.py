"""Rule lists, named tables and the newer reports on a handful of made-up rows."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storefold import jobs
from storefold.operators.rules import Rule, run_rules
from storefold.plans import inventory, outlook, patterns, suppliers, tenants, warehouse
from storefold.settings import Settings
from storefold.sources.catalog import store_table

TS = lambda *d: dt.datetime(*d, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rules_count_limit_and_restrict(spark):
    table = spark.createDataFrame(
        [("a", 1, "x"), ("a", -1, "y"), ("b", None, None), (None, -2, "x"), (None, 3, "z")], "k string, n int, c string"
    )
    rules = [
        Rule("t", "k", "unique"), Rule("t", "k", "unique", where="n > 0"), Rule("t", "k", "not_null", warn_above=1, error_above=2),
        Rule("t", "k", "not_null", warn_above=2, error_above=2), Rule("t", "n", "non_negative"), Rule("t", "c", "unique"),
        Rule("t", "n", "non_negative", where="k is not null", error_above=1), Rule("t", "c", "accepted", values=("x", "y")),
        Rule("empty", "n", "not_null"),
    ]
    found = run_rules(rules, {"t": table, "empty": table.limit(0)}.__getitem__)
    assert rows(found) == sorted([
        ("t", "k", "unique", 1, "error"), ("t", "k", "unique", 0, "pass"), ("t", "k", "not_null", 2, "warn"),
        ("t", "k", "not_null", 2, "pass"), ("t", "n", "non_negative", 2, "error"), ("t", "c", "unique", 1, "error"),
        ("t", "n", "non_negative", 1, "warn"), ("t", "c", "accepted", 1, "error"), ("empty", "n", "not_null", 0, "pass"),
    ], key=str)
    with pytest.raises(ValueError, match="unknown tests: odd"):
        run_rules([Rule("t", "k", "odd")], lambda _: table)


def test_mart_rules_hold_on_the_shared_tables(spark, data_dir):
    found = jobs.mart_tests(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(found) == len(warehouse.MART_RULES)
    assert {r.status for r in found if r.test == "unique"} == {"pass"}
    one = jobs.mart_tests(spark, os.path.join(data_dir, "sf0.001"), rules=[Rule("fct_sales_simple", "sale_id", "not_null")])
    assert rows(one) == [("fct_sales_simple", "sale_id", "not_null", 0, "pass")]


def test_a_second_build_replaces_the_tables(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    first = rows(jobs.warehouse_build(spark, os.path.join(data_dir, "sf0.01"), schema="build_test"))
    second = rows(jobs.warehouse_build(spark, sf, schema="build_test"))
    assert second == rows(jobs.warehouse_build(spark, sf, schema="build_test")) != first
    assert len(second) == 28
    for layer, model, n in second:
        assert spark.table(f"build_test.{model}" if layer == "marts" else model).count() == n
    assert dict((m, n) for _, m, n in second)["dim_customers"] == jobs.dim_customers(spark, sf).count()


def test_tenants_read_their_own_tables(spark, raw):
    spark.sql("CREATE SCHEMA IF NOT EXISTS tenant_test")
    sales = raw("erp_sale", [dict(id="1", order_total=D("2.50")), dict(id="2"), dict(id="3", order_total=D("9.00"), _fivetran_deleted=True)])
    store_table(sales, "tenant_test.transactions")
    store_table(raw("shop_orders", []), "tenant_test.shop_orders")
    own = Settings(schema="tenant_test", systems=("erp", "shop"), table_names={"erp_sale": "transactions"})
    assert rows(tenants.tenant_sales(spark, {"t": own})) == [("t", "erp", 2, D("2.50")), ("t", "shop", 0, D("0.00"))]
    with pytest.raises(LookupError, match="tenant_test.ledger_invoices"):
        tenants.tenant_sales(spark, {"t": Settings(schema="tenant_test", table_names={"erp_sale": "transactions"})})


def test_stock_is_carried_over_empty_months(raw):
    move = lambda product, day, kind, n, **more: dict(product_id=product, movement_date=day, movement_type=kind, quantity=D(n), **more)
    found = inventory.inventory_turnover(raw("erp_stock_movement", [
        move("p", TS(2025, 2, 3), "Sale", "-4"), move("p", TS(2024, 11, 30), "Purchase", "10"), move("p", TS(2024, 11, 30), "Purchase", "10"),
        move("p", TS(2025, 2, 1), "Return", "1"), move("p", TS(2025, 4, 1), "Sale", "-1"), move("q", TS(2025, 3, 1), "Sale", "-2"),
    ]), "2025-03")
    got = [(r[0], r[1], *[float(x) for x in r[2:7]], r[7]) for r in rows(found)]
    assert got == [
        ("p", "2024-11", 0, 10, 0, 10, 0, 0.0), ("p", "2024-12", 10, 0, 0, 10, 0, 0.0), ("p", "2025-01", 10, 0, 0, 10, 0, 0.0),
        ("p", "2025-02", 10, 1, 4, 7, 4, 4 / 8.5), ("p", "2025-03", 7, 0, 0, 7, 0, 0.0), ("q", "2025-03", 0, 0, 2, -2, 2, None),
    ]


def test_supplier_amounts_count_once(raw):
    day = lambda d: dt.date(2025, 1, d)
    buy = lambda id, supplier, number, total, day=TS(2025, 1, 10): dict(id=id, supplier_id=supplier, purchase_order_number=number, total_amount=D(total), order_date=day)
    invoice = dict(document_id="i1", document_type="Invoice", purchase_id="1", amount=D("90.00"), due_date=day(20))
    pay = lambda id, d, n: dict(document_id=id, document_type="Payment", invoice_id="i1", amount=D(n), document_date=day(d))
    got = lambda ref, d: dict(movement_type="Purchase", reference_id=ref, movement_date=TS(2025, 1, d))
    found = suppliers.supplier_performance(
        raw("erp_purchase", [buy("1", "s", "PO-1", "100.00"), buy("2", "s", "PO-2", "5.00", None), buy("3", None, None, "1.00")]),
        raw("erp_purchase_document", [invoice, invoice, pay("p1", 20, "30.00"), pay("p2", 21, "40.00"), pay("p2", 21, "40.00")]),
        raw("erp_stock_movement", [got("PO-1", 9), got("PO-1", 14), got("PO-1", 12), got("PO-2", 12)]),
        raw("ledger_contacts", [dict(contact_id="s", name="Supply Co")]),
    )
    zero = D("0.00")
    assert rows(found) == sorted([
        ("s", "Supply Co", 2, D("105.00"), D("90.00"), D("70.00"), D("20.00"), 1, 1, 2.0),
        (None, None, 1, D("1.00"), zero, zero, zero, 0, 0, None),
    ], key=str)


def test_cohorts_keep_all_revenue(raw):
    sale = lambda c, d, n, **more: dict(customer_id=c, order_date=d, order_total=D(n), **more)
    found = outlook.customer_cohorts(raw("erp_sale", [
        sale("a", TS(2024, 12, 31), "1.00"), sale("a", TS(2025, 2, 1), "2.00"), sale("a", TS(2025, 2, 9), "3.00"),
        sale("b", TS(2024, 12, 1), "4.00"), sale("c", TS(2025, 2, 1), "5.00"), sale(None, TS(2025, 2, 1), "6.00"), sale("b", None, "7.00"),
    ]))
    assert rows(found) == [
        ("2024-12", 0, 2, 2, 1.0, D("5.00")), ("2024-12", 2, 2, 1, 0.5, D("5.00")), ("2025-02", 0, 1, 1, 1.0, D("5.00")),
    ]


def test_tax_is_rounded_per_sale(spark, raw):
    sale = lambda place, net, tax: dict(location=place, order_date=TS(2024, 5, 5), order_total_before_tax=D(net), order_tax=tax)
    sales = raw("erp_sale", [sale("Here", "0.50", D("0.10")), sale("Here", "0.50", None), sale(None, "100.00", D("7.00"))])
    rates = spark.createDataFrame([("Here", D("0.0900"))], "location string, tax_rate decimal(6,4)")
    assert rows(patterns.tax_return(sales, rates)) == sorted([
        ("Here", "2024-05", 2, D("0.0900"), D("1.00"), D("0.10"), D("0.10"), D("0.00")),  # 0.045 twice
        (None, "2024-05", 1, D("0.0725"), D("100.00"), D("7.25"), D("7.00"), D("-0.25")),
    ], key=str)


def test_tax_rates_come_from_a_file(spark, data_dir, scratch):
    with open(f"{scratch}/rates.csv", "w") as f:
        f.write("location,tax_rate\nDurban Store,0.2\n")
    sf = os.path.join(data_dir, "sf0.01")
    rate = lambda df: {r[0]: r[1] for r in df.select("location", F.col("tax_rate").cast("double")).distinct().collect()}
    assert rate(jobs.tax_return(spark, sf, rates_path=f"{scratch}/rates.csv"))["Durban Store"] == 0.2
    assert rate(jobs.tax_return(spark, sf))["Durban Store"] == 0.14


def test_forecast_repeats_the_week_and_is_tried_on_the_past(raw):
    """Equal weeks are forecast without error; later sales change nothing."""
    start = dt.datetime(2024, 11, 1)
    sale = lambda place, d, n: dict(location=place, order_date=d, order_total=D(n))
    days = [start + dt.timedelta(days=i) for i in range(304)]  # up to the end of August
    past = [sale("A", d, d.weekday()) for d in days if d.weekday()] + [sale(None, dt.datetime(2025, 8, 1), "7.00")]
    found = outlook.sales_forecast(raw("erp_sale", past)).collect()
    assert rows(outlook.sales_forecast(raw("erp_sale", [*past, sale("A", dt.datetime(2025, 9, 1), "99.00")]))) == rows(outlook.sales_forecast(raw("erp_sale", past)))
    own = [r for r in found if r.location == "A"]
    assert len(own) == 90 and len(found) == 180
    assert all(abs(r.predicted_sales - r.forecast_date.weekday()) < 1e-9 for r in own)
    assert own[0].backtest_error < 1e-6 and own[0].baseline_error < 1e-6
    other = [r for r in found if r.location is None]
    assert {(round(r.backtest_error, 9), round(r.baseline_error, 9)) for r in other} == {(7.0, 7.0)}
    assert abs(sum(r.predicted_sales for r in other) - 7 * 90 / 56) < 0.3  # twelve weeks and six days
