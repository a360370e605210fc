"""Jobs over the shared table sets: reference SQL, invariants and odd rows."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

import oracle
from storefold import jobs
from storefold.plans import (
    attribution,
    audits,
    finance,
    identity,
    inventory,
    loads,
    marts,
    measures,
    outlook,
    patterns,
    planning,
    quality,
    reports,
    shaping,
    staging,
    suppliers,
    unify,
)

PLAN_MODULES = [staging, unify, marts, reports, audits, inventory, quality, measures, shaping, patterns, identity, outlook, suppliers,
                attribution, finance, loads, planning]


def _reference_sql():
    """Every job that has reference SQL beside its code, as ``<JOB NAME>_SQL``."""
    out = {}
    for name in _all_jobs():
        for module in PLAN_MODULES:
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql:
                out[name] = sql
    return out


def _all_jobs():
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def test_reference_sql_covers_most_jobs():
    assert len(_reference_sql()) >= 80


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, table_set):
    """Every job with reference SQL returns exactly its rows; the odd set holds NULLs and repeats."""
    sf = os.path.join(data_dir, table_set)
    if not os.path.isdir(sf):
        sf = os.path.join(os.path.dirname(data_dir.rstrip("/")), table_set)
    con = oracle.duck(sf)
    mismatches, non_empty = {}, 0
    for name, sql in sorted(_reference_sql().items()):
        cols, got = oracle.spark_rows(getattr(jobs, name)(spark, sf))
        want = oracle.duck_rows(con, sql, cols)
        non_empty += bool(got)
        d = oracle.diff(got, want)
        if d:
            mismatches[name] = d
    assert mismatches == {}
    assert non_empty >= 70


def test_daily_fact_keeps_transaction_totals(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    tx = jobs.sales_transactions(spark, sf).agg(F.count(F.lit(1)), F.sum("total_amount"), F.sum("tax_amount")).first()
    fact = jobs.daily_sales_fact(spark, sf).agg(
        F.sum("total_transactions"), F.sum("net_revenue"), F.sum("total_tax")).first()
    assert tuple(tx) == tuple(fact)


def test_results_survive_repartitioning(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    before = sorted(map(tuple, jobs.customer_rfm(spark, sf).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(map(tuple, jobs.customer_rfm(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_every_job_runs_on_odd_rows(spark, data_dir):
    """Every job runs on the small table set with NULLs, repeats and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set next to the scale factors")
    failures = {}
    for name, fn in _all_jobs().items():
        try:
            fn(spark, odd).write.format("noop").mode("overwrite").save()
        except Exception as exc:
            failures[name] = f"{type(exc).__name__}: {str(exc)[:200]}"
    assert failures == {}


def test_stream_jobs_equal_their_batch_definition(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    upsert = jobs.shop_order_upsert(spark, sf)
    cur = staging.current_shop_orders(spark.read.parquet(f"{sf}/shop_orders.parquet"))
    assert upsert.count() == cur.count() == cur.select("id").distinct().count()
    landed = jobs.stream_sale_line_landing(spark, sf)
    assert landed.count() == spark.read.parquet(f"{sf}/erp_sale_line.parquet").select("id").distinct().count()


def test_landing_counts_add_up_and_reload_is_stable(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: (r.rows_loaded, r.rows_rejected)
             for r in jobs.landing_extract(spark, sf, landing_root=scratch).collect()}
    for table, (loaded, rejected) in first.items():
        raw = spark.read.parquet(f"{sf}/{table}.parquet").count()
        assert loaded + rejected == raw
        assert spark.read.parquet(f"{scratch}/{table}").count() == loaded
    again = {r.table_name: (r.rows_loaded, r.rows_rejected)
             for r in jobs.landing_extract(spark, sf, landing_root=scratch).collect()}
    assert again == first
    stamped = spark.read.parquet(f"{scratch}/erp_customer").select("extracted_at").distinct().count()
    assert stamped == 1


def test_publish_and_export_count_what_was_written(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    pub = {r.table_name: r.row_count for r in jobs.publish_bi_tables(spark, sf, target_root=scratch).collect()}
    assert pub["clean_sales_fact"] == jobs.clean_sales_fact(spark, sf).count()
    manifest = {r.TableName: (r.RowCount, r.Status) for r in
                jobs.bi_export(spark, sf, target_root=f"{scratch}/bi").collect()}
    assert manifest["DimProduct"] == (jobs.clean_product_dim(spark, sf).count(), "Success")
    exported = spark.read.parquet(f"{scratch}/bi/FactSales")
    assert dict(exported.dtypes)["order_total"] == "decimal(19,4)"


def test_incremental_merge_runs_end_in_source_state(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    first = jobs.sale_incremental_merge(spark, sf)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    second = jobs.sale_incremental_merge(spark, sf, target=path)
    src = spark.read.parquet(f"{sf}/erp_sale.parquet").select(*first.columns)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, src.collect()))


def test_landing_equality_catches_planted_differences(spark, data_dir, scratch):
    from storefold.plans import quality

    sf = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{sf}/erp_customer.parquet")
    jobs.landing_extract(spark, sf, landing_root=scratch)
    landing = spark.read.parquet(f"{scratch}/erp_customer")
    assert quality.check_landing_equality(landing, raw).count() == 0
    ids = [r.id for r in landing.select("id").orderBy("id").limit(2).collect()]
    # planted defects: one row missing from the copy, one value changed
    broken = landing.where(F.col("id") != ids[0]).withColumn(
        "name", F.when(F.col("id") == ids[1], F.lit("changed")).otherwise(F.col("name")))
    got = sorted((r.tag, r.id) for r in quality.check_landing_equality(broken, raw).collect())
    assert got == [("a_minus_b", ids[1]), ("b_minus_a", ids[0]), ("b_minus_a", ids[1])]


def test_command_line_runner(data_dir, scratch):
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{scratch}/daily_revenue"
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run(
        [sys.executable, "-m", "storefold", "daily_revenue", os.path.join(data_dir, "sf0.001"), out],
        check=True, env=env, capture_output=True, timeout=600,
    )
    import pyarrow.parquet as pq

    table = pq.read_table(out)
    assert table.num_rows > 0 and "cumulative_revenue" in table.column_names
