"""Approximate, sampled and identity jobs checked against exact brute-force results."""

import os

from pyspark.sql import functions as F

from storefold import jobs
from storefold.functions.columns import email_key, is_live, phone_key


def test_approx_distinct_customers_within_bounds(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    tx = jobs.sales_transactions(spark, sf).where(F.col("transaction_date").isNotNull())
    exact = {(r.transaction_date, r.source_system): r.n for r in tx.groupBy("transaction_date", "source_system")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r.transaction_date, r.source_system): r.approx_customers
           for r in jobs.approx_daily_distinct_customers(spark, sf).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 100 else 0.06 * n), (k, got[k], n)


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    sales = spark.read.parquet(f"{sf}/erp_sale.parquet").where(
        is_live() & F.col("order_total").isNotNull() & F.col("order_date").isNotNull()
    ).select(F.date_format("order_date", "yyyy-MM").alias("ym"), "order_total")
    values = {}
    for r in sales.collect():
        values.setdefault(r.ym, []).append(r.order_total)
    for r in jobs.approx_order_value_quantiles(spark, sf).collect():
        vs = sorted(values[r.year_month])
        n = len(vs)
        assert r.n_sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= max(1.0, 0.01 * n), (r.year_month, q)


def test_approx_top_products_matches_exact_ranking(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{sf}/erp_sale_line.parquet").where(F.col("product_id").isNotNull())
    exact = sorted(((r.u, r.product_id) for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()),
                   reverse=True)
    got = {r.product_id: r.approx_units for r in jobs.approx_top_products(spark, sf).collect()}
    assert len(got) == 20
    total = sum(u for u, _ in exact)
    twentieth = exact[19][0]
    for u, pid in exact:
        if u > twentieth + total / 100:
            assert pid in got
    exact_map = {pid: u for u, pid in exact}
    assert all(abs(got[p] - exact_map[p]) <= total / 100 for p in got)


def test_sample_is_reproducible_and_sized(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    a = {r.id for r in jobs.sample_sales_for_audit(spark, sf, seed=7).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = {r.id for r in jobs.sample_sales_for_audit(spark, sf, seed=7).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    live = spark.read.parquet(f"{sf}/erp_sale.parquet").where(is_live()).count()
    mean, sd = live * 0.01, (live * 0.01 * 0.99) ** 0.5
    assert abs(len(a) - mean) <= 4 * sd
    c = {r.id for r in jobs.sample_sales_for_audit(spark, sf, seed=8).collect()}
    assert c != a


def test_identity_clusters_match_brute_force(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    recs = []
    for table, prefix, idc, em in (("erp_customer", "erp_", "id", "email"), ("shop_customers", "shop_", "id", "email"),
                                   ("ledger_contacts", "ledger_", "contact_id", "email_address")):
        df = spark.read.parquet(f"{sf}/{table}.parquet").where(is_live())
        recs += [(prefix + str(r.i), r.e, r.p) for r in df.select(
            F.col(idc).cast("string").alias("i"), email_key(em).alias("e"), phone_key("phone").alias("p")).collect()]
    parent = {r: r for r, _, _ in recs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for rid, e, p in recs:
        for key in (("e", e), ("p", p)):
            if key[1] is None:
                continue
            if key in first:
                a, b = find(first[key]), find(rid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[key] = rid
    groups = {}
    for rid, _, _ in recs:
        groups.setdefault(find(rid), []).append(rid)
    expected = {rid: (min(g), len(g)) for g in groups.values() for rid in g}
    got = {r.record_id: (r.identity_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, sf).collect()}
    assert got == expected


def test_crosswalk_links_each_record_once(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    cw = jobs.customer_match_crosswalk(spark, sf)
    rows = cw.collect()
    shop = [i for r in rows for i in r.shop_ids]
    ledger = [i for r in rows for i in r.ledger_ids]
    live_shop = spark.read.parquet(f"{sf}/shop_customers.parquet").where(is_live()).count()
    live_ledger = spark.read.parquet(f"{sf}/ledger_contacts.parquet").where(is_live()).count()
    assert len(shop) == len(set(shop)) == live_shop
    assert len(ledger) == len(set(ledger)) == live_ledger
    assert {r.match_rule for r in rows} <= {"email", "name", "phone", "none"}
    assert all(r.shop_ids == sorted(r.shop_ids) for r in rows)


def test_union_by_pattern_counts_every_shop_table(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    got = {r._source_relation: r.n_rows for r in jobs.union_by_pattern(spark, sf).collect()}
    assert sorted(got) == ["shop_customers", "shop_order_lines", "shop_orders", "shop_variants"]
    for t, n in got.items():
        assert n == spark.read.parquet(f"{sf}/{t}.parquet").count()


def test_late_row_monitor_matches_batch_count(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    got = {(r.table_name, r.sync_day): (r.late_rows, r.max_delay_hours)
           for r in jobs.stream_late_row_monitor(spark, sf).collect()}
    exp = {}
    for t, biz in (("erp_sale", "order_date"), ("erp_stock_movement", "movement_date"), ("shop_orders", "updated_at")):
        df = spark.read.parquet(f"{sf}/{t}.parquet")
        for r in df.select(biz, "_fivetran_synced").collect():
            if r[0] is None:
                continue
            hours = (r[1] - r[0]).total_seconds() / 3600
            if hours > 48:
                k = (t, r[1].date())
                n, m = exp.get(k, (0, 0))
                exp[k] = (n + 1, max(m, int(hours // 1)))
    assert got == exp


def test_order_status_history_matches_python_replay(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{sf}/shop_orders.parquet").select(
        "id", "updated_at", "_fivetran_synced", "financial_status", "fulfillment_status", "cancelled_at").collect()
    versions = {}
    for r in rows:
        k = (r.id, r.updated_at)
        if k not in versions or r._fivetran_synced > versions[k]._fivetran_synced:
            versions[k] = r
    by_id = {}
    for (i, _), r in sorted(versions.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        by_id.setdefault(i, []).append(r)
    expected = set()
    for i, vs in by_id.items():
        opened = []
        for v in vs:
            tracked = (v.financial_status, v.fulfillment_status, v.cancelled_at)
            if not opened or opened[-1][0] != tracked:
                opened.append((tracked, v.updated_at))
        for n, (tracked, start) in enumerate(opened):
            end = opened[n + 1][1] if n + 1 < len(opened) else None
            expected.add((i, *tracked, start, end, end is None))
    got = {tuple(r) for r in jobs.order_status_history(spark, sf).collect()}
    assert got == expected


def test_crosswalk_matches_python_cascade(spark, data_dir):
    import re
    import unicodedata

    sf = os.path.join(data_dir, "sf0.01")

    def e_key(v):
        k = v.strip(" ").lower() if v is not None else None
        return k or None

    def n_key(v):
        if v is None:
            return None
        k = re.sub(r"\s+", " ", unicodedata.normalize("NFC", v).lower()).strip(" ")
        return k or None

    def p_key(v):
        if v is None:
            return None
        d = re.sub(r"[^0-9]", "", v)
        d = "0" + d[2:] if d.startswith("27") else d
        return d or None

    def live(table):
        return spark.read.parquet(f"{sf}/{table}.parquet").where(is_live()).collect()

    erp = live("erp_customer")
    maps = {"email": {}, "name": {}, "phone": {}}
    for r in erp:
        for rule, k in (("email", e_key(r.email)), ("name", n_key(r.name)), ("phone", p_key(r.phone))):
            if k is not None and (k not in maps[rule] or r.id < maps[rule][k]):
                maps[rule][k] = r.id
    masters = {r.id: {"erp_id": r.id, "shop": [], "ledger": [], "rank": 0} for r in erp}
    alone = []
    rank = {"email": 1, "name": 2, "phone": 3}
    records = [("shop", str(r.id), r.id, r.email, " ".join(p for p in (r.first_name, r.last_name) if p is not None), r.phone)
               for r in live("shop_customers")]
    records += [("ledger", r.contact_id, r.contact_id, r.email_address, r.name, r.phone) for r in live("ledger_contacts")]
    for system, sid, raw_id, email, name, phone in records:
        hit = None
        for rule, k in (("email", e_key(email)), ("name", n_key(name)), ("phone", p_key(phone))):
            if k is not None and k in maps[rule]:
                hit = (rule, maps[rule][k])
                break
        if hit is None:
            alone.append((sid, None, [raw_id] if system == "shop" else [], [raw_id] if system == "ledger" else [], "none"))
        else:
            m = masters[hit[1]]
            m[system].append(raw_id)
            m["rank"] = max(m["rank"], rank[hit[0]])
    names = {0: "none", 1: "email", 2: "name", 3: "phone"}
    expected = {(k, v["erp_id"], tuple(sorted(v["shop"])), tuple(sorted(v["ledger"])), names[v["rank"]])
                for k, v in masters.items()}
    expected |= {(a, b, tuple(c), tuple(d), e) for a, b, c, d, e in alone}
    got = {(r.master_id, r.erp_id, tuple(r.shop_ids), tuple(r.ledger_ids), r.match_rule)
           for r in jobs.customer_match_crosswalk(spark, sf).collect()}
    assert got == expected
