"""Customer view, churn, erasure, relationships and the refreshed mart on small rows. All people and values are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storefold.operators.relationships import discover_relationships
from storefold.plans import customers, privacy
from storefold.sources.daily import DailyTable

T = dt.datetime
DAY = T(2025, 1, 5)


def test_purchases_count_once_across_systems(spark, raw):
    crosswalk = spark.createDataFrame(
        [("m", "a", [1, 2], ["c"]), ("lone", None, [], ["d"])], "master_id string, erp_id string, shop_ids array<bigint>, ledger_ids array<string>")
    sales = raw("erp_sale", [
        dict(id="1", customer_id="a", order_number="SO-1", order_total=D(10), order_date=DAY), dict(id="2", customer_id=None, order_number="SO-2", order_total=None)])
    order = lambda n, customer, **more: dict(id=n, name=f"#{n}", customer_id=customer, total_price=D(5), created_at=T(2025, 1, 1), updated_at=DAY) | more
    orders = raw("shop_orders", [order(1, 1), order(2, 2), order(3, 2, cancelled_at=DAY)])
    invoice = lambda n, contact, reference, total, **more: dict(
        invoice_id=n, contact_id=contact, reference=reference, type="ACCREC", status="AUTHORISED", total=D(total), amount_paid=D(1), date=dt.date(2025, 2, 1)) | more
    invoices = raw("ledger_invoices", [
        invoice("1", "c", " SO-1", 10), invoice("2", "c", "#3", 5, status="PAID"), invoice("3", "c", "", 20), invoice("4", "gone", None, 40), invoice("5", "c", None, 7, type="ACCPAY")])
    found = {r.master_id: tuple(r)[1:] for r in customers.single_customer_view(crosswalk, sales, orders, invoices).collect()}
    assert found == {
        "m": (1, 2, 1, D(40), dt.date(2025, 1, 1), dt.date(2025, 2, 1), D(28)),
        "lone": (0, 0, 0, D(0), None, None, D(0)),
        None: (1, 0, 1, D(40), dt.date(2025, 2, 1), dt.date(2025, 2, 1), D(39))}


def test_churn_scores_ignore_the_future_and_beat_one_share_for_all(raw):
    as_of = dt.date(2025, 9, 1)
    rng = random.Random(5)
    sales = []
    for c in range(300):
        # a third buys every month, a third did so until some day, a third seldom buys
        gap, end = [(30, 0), (30, rng.randrange(100, 700)), (200, 0)][c % 3]
        day = as_of - dt.timedelta(days=800 - rng.randrange(gap))
        while day < as_of - dt.timedelta(days=end):
            sales.append(dict(id=str(len(sales)), customer_id=f"c{c}", order_date=T.combine(day, dt.time(9))))
            day += dt.timedelta(days=rng.randrange(gap // 2, gap * 3 // 2))
    later = [dict(id="x", customer_id="new", order_date=T(2025, 9, 1)), dict(id="y", customer_id="c1", order_date=T(2025, 9, 2))]
    scores = lambda rows: sorted(map(tuple, customers.customer_churn_scores(raw("erp_sale", rows), as_of).collect()))
    found = scores(sales)
    assert found == scores(sales + later)
    assert len(found) == 300 and all(0 <= r[2] <= 1 for r in found)
    assert found[0][3] < 0.7 * found[0][4]
    assert scores(later) == []


def test_erasure_reaches_every_table(raw):
    tables = {
        "ledger_contacts": raw("ledger_contacts", [
            dict(contact_id="1", name="Ann", email_address=" Ann@x.example", contact_status="GDPRREQUEST"), dict(contact_id="2", name="No mail", contact_status="GDPRREQUEST"),
            dict(contact_id="3", name="Ann again", email_address="ann@X.example", contact_status="ACTIVE", _fivetran_deleted=True), dict(contact_id="4", name="Bob", email_address="")]),
        "erp_customer": raw("erp_customer", [dict(id="a", name="Ann", email="ANN@x.example "), dict(id="b", name="Bob", email=None)]),
        "shop_customers": raw("shop_customers", [dict(id=1, first_name="Ann", email="ann@x.example"), dict(id=2, email="")]),
        "customer_address": raw("customer_address", [dict(id="1", customer_id="a", city="X", country="ZA"), dict(id="2", customer_id="b", city="X"), dict(id="3")]),
        "shop_orders": raw("shop_orders", [
            dict(id=1, customer_id=1, email="other@x.example", note="ring twice"), dict(id=2, email="ann@x.example"), dict(id=2, email="ann@x.example"),
            dict(id=3, customer_id=2, email="bob@x.example", note="keep")]),
    }
    marked = privacy.mark_concerned(tables)
    assert sorted(map(tuple, privacy.erasure_counts(marked).collect())) == [
        ("customer_address", 1, 1), ("erp_customer", 1, 2), ("ledger_contacts", 3, 5), ("shop_customers", 1, 2), ("shop_orders", 3, 4)]
    copies = {name: privacy.erased(rows, name) for name, rows in marked.items()}
    for name, copy in copies.items():
        assert copy.columns == tables[name].columns and copy.count() == tables[name].count()
        assert "ann" not in str(copy.collect()).lower()
    assert copies["shop_orders"].where("note is not null or email is not null").select("id", "note", "email").collect() == [(3, "keep", "bob@x.example")]
    assert copies["customer_address"].where("id = '1'").select("customer_id", "city", "country").first() == ("a", None, "ZA")


def _by_hand(tables):
    """Relationships found by comparing sets of values."""
    columns, out = {}, []
    for name, df in tables.items():
        rows = list({tuple(r) for r in df.collect()})
        for i, (column, kind) in enumerate(df.dtypes):
            if kind in ("string", "bigint"):
                held = [r[i] for r in rows if r[i] is not None]
                columns[name, column] = kind, {v for v in held if v != ""}, len(held) == len(set(held))
    for a, (kind, values, _) in columns.items():
        for b, (other, others, unique) in columns.items():
            if a != b and kind == other and values & others:
                out.append((*a, *b, len(values), len(values & others), len(values & others) / len(values), unique))
    return sorted(out)


def test_relationships_equal_a_comparison_of_sets(spark):
    rng = random.Random(3)
    long = "long text " * 20
    words = [None, "", "1", "2", "a", "A", "a ", long, long + "!"]
    make = lambda n, schema, *columns: spark.createDataFrame([tuple(rng.choice(c) for c in columns) for _ in range(n)], schema)
    tables = {
        "one": make(12, "id bigint, `odd name` string, n int", [None, 1, 2, 3, 4], words, [1, 2]),
        "two": make(3, "id bigint, a string, b string", range(3, 90), words, words),
        "copies": spark.createDataFrame([(7, "a"), (7, "a"), (8, None), (9, None)], "id bigint, a string"),
        "swapped": spark.createDataFrame([("a", None), (None, "a")], "a string, b string"),
        "empty": spark.createDataFrame([], "id bigint, a string"),
    }
    found = sorted(map(tuple, discover_relationships(tables).collect()))
    assert found == _by_hand(tables) and len(found) > 10


def test_only_days_with_changes_are_rebuilt(spark, scratch):
    built = []

    def build(rows):
        built.append(sorted({str(r.day) for r in rows.collect()}))
        return rows.groupBy(F.col("day").alias("date")).agg(F.sum("amount").alias("total"))

    table = DailyTable(spark, f"{scratch}/mart", build, day="date", key=["id"], row_day="day")
    one, two, three = (dt.date(2025, 1, d) for d in (1, 2, 3))
    rows = lambda *r: spark.createDataFrame(r, "id string, day date, amount bigint")
    held = lambda: {r.date: r.total for r in table.read().collect()}
    assert table.update(rows(("a", one, 1), ("b", two, 2), ("c", None, None), ("d", three, 4))) == (4, 4)
    later = rows(("a", one, 1), ("b", three, 2), ("c", None, 5), ("e", None, 1))
    # b moved, c changed, d is gone, e is new
    assert table.update(later) == (4, 3)
    assert built[-1] == ["2025-01-03", "None"]
    assert held() == {one: 1, three: 2, None: 6}
    assert table.update(later) == (0, 0)
    # a run that fails while it builds leaves no trace
    table.build = lambda rows: 1 / 0
    with pytest.raises(ZeroDivisionError):
        table.update(rows())
    table.build = build
    assert held() == {one: 1, three: 2, None: 6}
    assert table.update(rows(("a", one, 3))) == (4, 3)
    assert held() == {one: 3}
