"""Stored customer histories and reconciliation rules on a handful of made-up rows."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storefold import jobs
from storefold.plans import patterns
from storefold.sources.snapshots import SnapshotHistory

DAY = [dt.date(2024, m, 1) for m in range(1, 6)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def history(spark, scratch):
    return SnapshotHistory(spark, f"{scratch}/tiers", "id", ["tier"], "id string, tier string")


def test_a_change_closes_one_version_and_opens_one(spark, history):
    take = lambda day, *state: history.update(spark.createDataFrame(list(state), "id string, tier string"), day)
    assert rows(history.read()) == []
    take(DAY[0], ("a", "low"), ("b", None))
    take(DAY[1], ("a", "high"), ("b", None), ("c", "low"))
    take(DAY[2], ("a", "high"), ("b", "low"))  # c is missing and stays open
    expected = sorted([
        ("a", "low", DAY[0], DAY[1], False), ("a", "high", DAY[1], None, True),
        ("b", None, DAY[0], DAY[2], False), ("b", "low", DAY[2], None, True), ("c", "low", DAY[1], None, True),
    ], key=str)
    assert rows(history.read()) == expected
    take(DAY[2], ("a", "high"), ("b", "low"))  # the latest run once more
    assert rows(history.read()) == expected
    with pytest.raises(ValueError, match="cannot follow"):
        take(DAY[1], ("a", "low"))


def test_customer_tiers_equal_a_replay_of_all_runs(spark, data_dir, scratch):
    """Scheduled runs, one call each, give the same history as one call, and as plain Python."""
    sf = os.path.join(data_dir, "sf0.001")
    runs = jobs.TIER_RUNS[10:16]
    for day in (*runs, runs[-1]):
        last = jobs.customer_tier_history(spark, sf, (day,), f"{scratch}/history")
    found = rows(last)
    assert rows(jobs.customer_tier_history(spark, sf, runs)) == found

    live = "coalesce(_fivetran_deleted, false) = false"
    customers = spark.read.parquet(f"{sf}/erp_customer.parquet").where(live).select("id", F.to_date("created_date")).collect()
    sales = {}
    for r in spark.read.parquet(f"{sf}/erp_sale.parquet").where(live).where("order_date is not null").collect():
        sales.setdefault(r.customer_id, []).append((r.order_date.date(), r.order_total))
    expected = []
    for customer, created in customers:
        versions = []
        for day in runs:
            if created is None or created >= day:
                continue
            own = [(d, v) for d, v in sales.get(customer, []) if d < day]
            value, age = sum(v for _, v in own if v is not None), min([(day - d).days for d, _ in own], default=10_000)
            tier = next((t for low, t in ((10_000, "VIP"), (5_000, "High Value"), (1_000, "Medium Value")) if value >= low), "Low Value")
            status = next((t for high, t in ((30, "Active"), (90, "At Risk"), (180, "Dormant")) if age <= high), "Lost")
            if not versions or versions[-1][:2] != (tier, status):
                versions.append((tier, status, day))
        for (tier, status, day), after in zip(versions, [*versions[1:], None]):
            expected.append((customer, tier, status, day, after and after[2], after is None))
    assert found == sorted(expected, key=str)


def test_invoices_without_an_order_stay_single(raw):
    invoice = lambda ref, total, **more: dict(reference=ref, total=D(total), type="ACCREC", **more)
    found = patterns.reconcile_orders(
        raw("erp_sale", [dict(order_number="SO-1", order_total=D("9.00")), dict(order_number=" ", order_total=D("2.00"))]),
        raw("shop_orders", [dict(id=1, name="#1", total_price=D("5.00"))]),
        raw("ledger_invoices", [
            invoice(" SO-1", "4.00"), invoice("SO-1", "5.00"), invoice("gone", "1.00"), invoice("gone", "1.50"),
            invoice("  ", "2.00"), invoice(None, "3.00"), invoice("#1", "7.00", _fivetran_deleted=True),
        ]),
    )
    only = [(r, None, D(t), None, "invoice_only") for r, t in (("gone", "1.00"), ("gone", "1.50"), ("  ", "2.00"), (None, "3.00"))]
    assert rows(found) == sorted([
        ("erp", "SO-1", D("9.00"), D("9.00"), D("0.00"), "matched"), ("erp", " ", D("2.00"), None, None, "not_invoiced"),
        ("shop", "#1", D("5.00"), None, None, "not_invoiced"), *[("ledger_only", *r) for r in only],
    ], key=str)


def test_a_day_without_deviation_is_no_known_anomaly(raw):
    sale = dict(order_date=dt.datetime(2025, 8, 31, 9), order_total=D("10.00"))
    found = {r.metric: (r.value, r.z_score, r.is_anomaly) for r in patterns.daily_anomalies(raw("erp_sale", [sale])).collect()}
    assert found == {"n_sales": (1.0, None, None), "revenue": (10.0, None, None)}
