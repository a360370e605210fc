"""Finance, planning and attribution jobs on small hand-written rows. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storefold.plans import attribution, finance, loads, planning

T = dt.datetime


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or ["*"]).collect()), key=str)


def test_days_to_ship_ignore_the_time_of_day(raw):
    sales = raw("erp_sale", [
        dict(id="a", order_date=T(2025, 1, 1, 23), ship_by=T(2025, 1, 3, 8)), dict(id="b", order_date=None, ship_by=None),
        dict(id="gone", order_date=T(2025, 1, 1), _fivetran_deleted=True),
    ])
    sent = dict(shipment_id="1", sale_id="a", carrier="x", shipped_at=T(2025, 1, 3, 20), delivered_at=T(2025, 1, 4, 1))
    shipments = raw("erp_shipment", [
        sent, sent, dict(shipment_id="2", sale_id="a", carrier="x", shipped_at=T(2025, 1, 4, 0)),
        dict(shipment_id="3", sale_id="b", carrier=None, shipped_at=T(2025, 1, 4)), dict(shipment_id="4", sale_id="gone", carrier="x", shipped_at=T(2025, 1, 4)),
    ])
    assert _rows(finance.fulfilment_metrics(sales, shipments)) == [
        ("x", "2025-01", 2, 1, 2.5, 1.0, 3.0, 1), (None, "2025-01", 1, 0, None, None, None, 0)]


def test_aging_buckets_include_both_bounds(raw):
    day = dt.date(2025, 9, 1)
    invoice = lambda days, total, **more: dict(
        contact_id="c", type="ACCREC", status="AUTHORISED", currency_code="zar", total=D(total), amount_paid=D(0),
        due_date=None if days is None else day - dt.timedelta(days=days)) | more
    invoices = raw("ledger_invoices", [
        invoice(None, 1), invoice(0, 2), invoice(1, 4), invoice(30, 8), invoice(31, 16), invoice(60, 32), invoice(61, 64), invoice(90, 128),
        invoice(91, 256), invoice(400, -6), invoice(5, 7, amount_paid=D(7)), invoice(5, 7, status="PAID"), invoice(5, 7, type="OTHER"),
        invoice(5, 7, _fivetran_deleted=True), invoice(5, 7, type="ACCPAY", contact_id="unknown"),
    ])
    found = _rows(finance.invoice_aging(invoices, raw("ledger_contacts", [dict(contact_id="c", name="C", _fivetran_deleted=True)])))
    assert found == [
        ("payable", "unknown", "ZAR", None, 1, D(0), D(7), D(0), D(0), D(0), D(7)),
        ("receivable", "c", "ZAR", "C", 10, D(3), D(12), D(48), D(192), D(250), D(505))]


def test_profit_counts_each_amount_once(raw):
    sales = raw("erp_sale", [
        dict(id="a", order_date=T(2025, 1, 5), location="X", base_currency="zar ", order_total_before_tax=D(100), cogs_amount=D(60), sales_representative="ANN "),
        dict(id="b", order_date=T(2025, 1, 6), location="X", base_currency="ZAR", order_total_before_tax=D(50), cogs_amount=None),
    ])
    line = dict(id="1", sale_id="a", line_total=D(70))
    shipment = dict(shipment_id="1", sale_id="a", shipping_cost=D(5))
    found = finance.profit_and_loss(
        sales, raw("erp_sale_line", [line, line, dict(id="2", sale_id="a", line_total=D(30)), dict(id="3", sale_id="b", line_total=D(50))]),
        raw("erp_shipment", [shipment, shipment, dict(shipment_id="2", sale_id="a", shipping_cost=D(3)), dict(shipment_id="3", sale_id="b")]),
        raw("sales_reps", [dict(rep_name="Ann", rep_code="A", commission_rate=D("0.1"))]))
    assert _rows(found) == [("2025-01", "X", "ZAR", D(150), D(60), D(40), D(8), D(10), D(22), pytest.approx(22 / 150))]


def test_reorder_looks_at_each_location_alone(raw):
    move = lambda n, place, kind, quantity, day: dict(
        movement_id=str(n), product_id="p", location=place, movement_type=kind, quantity=D(quantity), movement_date=day)
    first, end = T(2025, 6, 9), T(2025, 9, 1)
    moves = raw("erp_stock_movement", [
        move(1, "x", "Sale", -84, first), move(1, "x", "Sale", -84, first), move(2, "x", "Purchase", 90, T(2025, 1, 1)),
        move(3, "x", "Sale", -50, end), move(4, "y", "Purchase", 1000, first), move(5, "y", "Sale", -1, first - dt.timedelta(seconds=1)),
        move(6, "z", "Sale", -4, first), move(7, "z", "Purchase", 100, first),
    ])
    assert _rows(planning.reorder_plan(raw("erp_product", [dict(id="p")]), moves)) == [
        ("p", "x", D(84), D(6), D(21), 15), ("p", "z", D(4), D(96), D(1), 0)]


def test_sales_page_filters_every_visual(raw):
    sale = lambda n, day, place, rep, amount, customer: dict(
        id=str(n), order_number=f"SO-{n}", order_date=day, location=place, sales_representative=rep, order_total=D(amount), customer_id=customer)
    sales = raw("erp_sale", [
        sale(1, T(2025, 1, 1), "X", "Ann ", 10, "a"), sale(2, T(2025, 1, 31, 23), "X", "ann", 20, None),
        sale(3, T(2025, 2, 1), "X", "Ann", 40, "a"), sale(4, T(2025, 1, 5), "Y", "Ann", 80, "a"), sale(5, T(2025, 1, 5), "X", "Bob", 160, "a"),
    ])
    names = raw("erp_customer", [dict(id="a", name="A")])
    page = dict(since=dt.date(2025, 1, 1), until=dt.date(2025, 1, 31), locations=("X",), reps=("ANN",))
    assert _rows(planning.sales_dashboard(sales, names, **page)) == [
        ("location", "X", D(30), 2, 1, 15.0), ("month", "2025-01", D(30), 2, 1, 15.0), ("rep", "Ann ", D(10), 1, 1, 10.0),
        ("rep", "ann", D(20), 1, 0, 20.0), ("top_customer", "A", D(10), 1, 1, 10.0), ("total", "All", D(30), 2, 1, 15.0)]
    assert _rows(planning.sales_dashboard(sales, names, **page | {"locations": ("nowhere",)})) == [("total", "All", D(0), 0, 0, 0.0)]


def test_attribution_shares_out_each_purchase(spark):
    at = lambda days, **more: T(2025, 3, 31) - dt.timedelta(days=days, **more)
    nan = float("nan")
    events = [
        (1, at(0), 1, "purchase", 70.0), (1, at(0), 1, "purchase", 70.0),  # repeated: one purchase
        (2, at(30), 1, "view", None), (3, at(30, microseconds=1), 1, "signup", None), (4, at(7), 1, "click", None), (5, at(7), 1, "view", None),
        (6, at(-1), 1, "click", None), (7, at(0), 2, "purchase", nan), (8, at(0), None, "purchase", 5.0), (9, at(1), None, "view", None),
        (10, None, 1, "purchase", 3.0), (11, at(0), 3, "purchase", 2.0), (12, at(0), 3, "signup", None),
    ]
    rows = spark.createDataFrame(events, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double")
    found = {(r.model, r.touch_type): (r.conversions, r.attributed_value) for r in attribution.purchase_attribution(rows).collect()}
    old, week = 0.5 ** (30 / 7), 0.5
    decay = old + 2 * week
    for model, click, view in (("last_touch", 1 / 2, 1 / 2), ("linear", 1 / 3, 2 / 3), ("time_decay", week / decay, (week + old) / decay)):
        assert found.pop((model, "click")) == pytest.approx((click, 70 * click))
        assert found.pop((model, "view")) == pytest.approx((view, 70 * view))
        assert found.pop((model, "signup")) == pytest.approx((1, 2))
        assert found.pop((model, None)) == pytest.approx((3, 8))
    assert not found


def test_every_raw_sales_row_has_one_outcome(raw):
    old, new = T(2025, 1, 1), T(2025, 1, 2)
    order = lambda n, updated, amount, **more: dict(id=n, updated_at=updated, _fivetran_synced=new, total_price=D(amount)) | more
    orders = raw("shop_orders", [
        order(1, old, 1, _fivetran_deleted=True), order(1, old, 1, _fivetran_deleted=True), order(1, new, 2), order(2, new, 4, cancelled_at=new),
        order(3, new, 8, cancelled_at=new, _fivetran_deleted=True)])
    invoices = raw("ledger_invoices", [dict(invoice_id="1", type="ACCPAY", total=D(16)), dict(invoice_id="2", type="ACCREC", total=D(32))])
    found = loads.load_outcomes(invoices, raw("erp_sale", [dict(id="a")]), orders)
    assert _rows(found) == [
        ("erp_sale", "loaded", 1, D(0)), ("ledger_invoices", "loaded", 1, D(32)), ("ledger_invoices", "not_sales", 1, D(16)),
        ("shop_orders", "cancelled", 1, D(4)), ("shop_orders", "deleted", 1, D(8)), ("shop_orders", "loaded", 1, D(2)),
        ("shop_orders", "repeated", 1, D(1)), ("shop_orders", "superseded", 1, D(1))]
    done = found.sparkSession.createDataFrame(
        [("erp", D(0)), ("ledger", D(32)), ("shop", D(3))], "source_system string, total_amount decimal(18,2)")
    with pytest.raises(ValueError, match="^shop:"):
        loads.check_loaded(found, done)
