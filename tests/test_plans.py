"""Physical-plan guarantees of the jobs that build lazily (writing jobs are excluded)."""

import os

from test_models import _all_jobs

from storefold import jobs
from storefold.plans import warehouse

# Jobs that run writes, streams or iterations when called.
EAGER = {
    "landing_extract", "publish_bi_tables", "bi_export", "shop_order_upsert", "stream_shop_daily_revenue",
    "stream_sale_line_landing", "stream_late_row_monitor", "customer_identity_clusters",
    "sale_incremental_merge", "order_status_history", "daily_sales_fact", "check_landing_equality",
    "warehouse_build", "customer_tier_history", "daily_sales_refresh", "personal_data_erasure", "load_reconciliation",
    "discover_relationships",
}
# Jobs that cross-join one-row aggregates (totals, bounds) with their rows; mart_tests reads business_summary.
ONE_ROW_CROSS_JOINS = {"business_summary", "check_fewer_rows_than", "customer_rfm", "mart_tests", "customer_churn_scores"}
# Jobs that compare names in Unicode normal form, for which Spark has no function.
NORMALISED_NAMES = {"customer_match_crosswalk", "single_customer_view"}


def test_no_python_rows_udfs_or_cartesian_products(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    problems = {}
    for name, fn in sorted(_all_jobs().items()):
        if name in EAGER:
            continue
        plan = fn(spark, sf)._jdf.queryExecution().executedPlan().toString()
        found = [op for op in ("BatchEvalPython", "CartesianProduct") if op in plan]
        if "BroadcastNestedLoopJoin" in plan and name not in ONE_ROW_CROSS_JOINS:
            found.append("BroadcastNestedLoopJoin")
        if "ArrowEvalPython" in plan and name not in NORMALISED_NAMES:
            found.append("ArrowEvalPython")
        if found:
            problems[name] = found
    assert problems == {}


def test_only_the_summary_brings_a_cross_join_to_the_mart_rules(spark, data_dir):
    rules = [r for r in warehouse.MART_RULES if r.model != "business_summary"]
    plan = jobs.mart_tests(spark, os.path.join(data_dir, "sf0.001"), rules=rules)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
