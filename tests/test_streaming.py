import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storefold.plans.staging import current_shop_orders
from storefold.streaming import changelog

ORDER_SCHEMA = pa.schema([
    ("id", pa.int64()), ("order_number", pa.int64()), ("customer_id", pa.int64()),
    ("created_at", pa.timestamp("us")), ("updated_at", pa.timestamp("us")),
    ("cancelled_at", pa.timestamp("us")), ("financial_status", pa.string()),
    ("fulfillment_status", pa.string()), ("total_price", pa.decimal128(18, 2)),
    ("subtotal_price", pa.decimal128(18, 2)), ("total_tax", pa.decimal128(18, 2)),
    ("total_shipping_price_set", pa.decimal128(18, 2)), ("currency", pa.string()),
    ("_fivetran_synced", pa.timestamp("us")), ("_fivetran_deleted", pa.bool_()),
])


def _order(i, upd, price, status="paid", cancelled=None, deleted=None, synced=None, cur="zar"):
    from decimal import Decimal
    t = dt.datetime(2025, 1, 1)
    return {
        "id": i, "order_number": 1000 + i, "customer_id": None, "created_at": t + dt.timedelta(days=i),
        "updated_at": t + dt.timedelta(days=i, hours=upd), "cancelled_at": cancelled,
        "financial_status": status, "fulfillment_status": None, "total_price": Decimal(price),
        "subtotal_price": Decimal(price), "total_tax": Decimal("0.00"), "total_shipping_price_set": None,
        "currency": cur, "_fivetran_synced": synced or (t + dt.timedelta(days=30, hours=upd)),
        "_fivetran_deleted": deleted,
    }


def _write_batches(folder, batches):
    for n, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, ORDER_SCHEMA), f"{folder}/part-{n:03d}.parquet")


# Change-log batches: a late older version (batch 3) must not win, a repeat delivery
# adds nothing, a cancellation and a deletion remove orders from revenue.
BATCHES = [
    [_order(1, 1, "10.00"), _order(2, 1, "20.00")],
    [_order(1, 3, "15.00"), _order(3, 1, "30.00", cur="ZAR")],
    [_order(1, 2, "99.00"), _order(2, 1, "20.00"), _order(3, 2, "30.00", cancelled=dt.datetime(2025, 2, 1))],
    [_order(4, 1, "40.00"), _order(4, 2, "40.00", deleted=True)],
]


def test_shop_order_upsert_restart_and_late_versions(spark, scratch):
    src = f"{scratch}/src"
    import os
    os.makedirs(src)
    _write_batches(src, BATCHES[:2])
    target, ck = f"{scratch}/orders", f"{scratch}/ck"
    changelog.shop_order_upsert(spark, src, target, ck, max_files_per_trigger=1)
    _write_batches(src, [])
    for n, rows in enumerate(BATCHES[2:], start=2):
        pq.write_table(pa.Table.from_pylist(rows, ORDER_SCHEMA), f"{src}/part-{n:03d}.parquet")
    # restart from the saved progress with the rest of the log
    got = changelog.shop_order_upsert(spark, src, target, ck, max_files_per_trigger=1)
    expected = current_shop_orders(spark.read.parquet(src)).select(*changelog.UPSERT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.id: float(r.total_price) for r in got.collect()}[1] == 15.0


def test_shop_daily_revenue_matches_batch_result(spark, scratch):
    import os
    src = f"{scratch}/src"
    os.makedirs(src)
    _write_batches(src, BATCHES)
    got = changelog.shop_daily_revenue(spark, src, f"{scratch}/state", f"{scratch}/ck", max_files_per_trigger=1)
    cur = current_shop_orders(spark.read.parquet(src)).where(
        ~F.coalesce(F.col("_fivetran_deleted"), F.lit(False))
    ).where(F.col("cancelled_at").isNull())
    exp = cur.groupBy(F.to_date("created_at").alias("order_day"), F.upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_price").alias("revenue"))
    norm = lambda df: sorted((r.order_day, r.currency, r.n_orders, float(r.revenue)) for r in df.collect())
    assert norm(got) == norm(exp)


def test_shop_daily_revenue_versions_across_whole_writes(spark, scratch, monkeypatch):
    import os
    monkeypatch.setattr(changelog, "WHOLE_EVERY", 2)
    src = f"{scratch}/src"
    os.makedirs(src)
    run = lambda: {(r.order_day.day, r.currency): (r.n_orders, float(r.revenue)) for r in changelog.shop_daily_revenue(
        spark, src, f"{scratch}/state", f"{scratch}/ck", max_files_per_trigger=1).collect()}
    found = []
    for n, rows in enumerate([*BATCHES, [_order(2, 5, "25.00")], [_order(1, 2, "99.00"), _order(4, 3, "41.00")]]):
        pq.write_table(pa.Table.from_pylist(rows, ORDER_SCHEMA), f"{src}/part-{n:03d}.parquet")
        found.append(run())
    assert found == [
        {(2, "ZAR"): (1, 10.0), (3, "ZAR"): (1, 20.0)},
        {(2, "ZAR"): (1, 15.0), (3, "ZAR"): (1, 20.0), (4, "ZAR"): (1, 30.0)},
        {(2, "ZAR"): (1, 15.0), (3, "ZAR"): (1, 20.0)},
        {(2, "ZAR"): (1, 15.0), (3, "ZAR"): (1, 20.0)},
        {(2, "ZAR"): (1, 15.0), (3, "ZAR"): (1, 25.0)},
        {(2, "ZAR"): (1, 15.0), (3, "ZAR"): (1, 25.0), (5, "ZAR"): (1, 41.0)},
    ]


def test_shop_daily_revenue_takes_little_longer_for_many_orders(spark, scratch):
    import os
    import time

    def seconds(name, n):
        src = f"{scratch}/{name}"
        os.makedirs(src)
        table = pa.Table.from_pylist([_order(i % 300, 1, "10.00") for i in range(n)], ORDER_SCHEMA)
        pq.write_table(table.set_column(0, "id", pa.array(range(n), pa.int64())), f"{src}/part-000.parquet")
        start = time.monotonic()
        got = changelog.shop_daily_revenue(spark, src, f"{src}-state", f"{src}-ck")
        assert got.agg(F.sum("n_orders")).first()[0] == n
        return time.monotonic() - start

    few = min(seconds("few", 300), seconds("few-again", 300))  # the first run also starts the session
    assert seconds("many", 60_000) < 5 * few


def test_sale_line_landing_drops_redelivered_lines(spark, scratch):
    import os
    from decimal import Decimal
    src = f"{scratch}/lines"
    os.makedirs(src)
    schema = pa.schema([("id", pa.string()), ("sale_id", pa.string()), ("product_id", pa.string()),
                        ("quantity", pa.decimal128(18, 4)), ("line_total", pa.decimal128(18, 2)),
                        ("_fivetran_synced", pa.timestamp("us"))])
    t = dt.datetime(2025, 1, 1)
    line = lambda i: {"id": f"L{i}", "sale_id": "S1", "product_id": None, "quantity": Decimal("1.0000"),
                      "line_total": Decimal("5.00"), "_fivetran_synced": t}
    for n, ids in enumerate([[1, 2], [2, 3], [1, 3, 4]]):
        pq.write_table(pa.Table.from_pylist([line(i) for i in ids], schema), f"{src}/p{n}.parquet")
    got = changelog.sale_line_landing(spark, src, f"{scratch}/landing", f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(r.id for r in got.collect()) == ["L1", "L2", "L3", "L4"]
    assert all(r.landed for r in got.collect())


def test_stream_jobs_on_an_empty_log(spark, scratch):
    import os
    src = f"{scratch}/empty"
    os.makedirs(src)
    pq.write_table(pa.Table.from_pylist([], ORDER_SCHEMA), f"{src}/part-000.parquet")
    up = changelog.shop_order_upsert(spark, src, f"{scratch}/o", f"{scratch}/ck1")
    assert up.count() == 0 and up.columns == changelog.UPSERT_COLUMNS
    rev = changelog.shop_daily_revenue(spark, src, f"{scratch}/s", f"{scratch}/ck2")
    assert rev.count() == 0 and rev.columns == ["order_day", "currency", "n_orders", "revenue"]
