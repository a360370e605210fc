"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw replica tables under ``source_dir`` (one Parquet dataset per
table), runs one model and returns its result as a lazy DataFrame. Jobs that must
write state (landing copies, published tables, merge targets, stream sinks) write
under the session's shared checkpoint folder, see ``storefold.session``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.functions.columns import ts_lit
from storefold.operators import history, relationships, transforms
from storefold.operators.rules import Rule, run_rules
from storefold.plans import (
    approx,
    attribution,
    audits,
    calendar,
    customers,
    finance,
    identity,
    inventory,
    loads,
    marts,
    measures,
    outlook,
    patterns,
    planning,
    privacy,
    quality,
    reports,
    shaping,
    staging,
    suppliers,
    unify,
    warehouse,
)
from storefold.plans import history as history_plans
from storefold.session import new_work_dir, stored
from storefold.settings import DEFAULTS, Settings
from storefold.sources.catalog import store_table
from storefold.sources.daily import DailyTable
from storefold.sources.landing import LANDING_TABLES, extract_load
from storefold.sources.raw import REFERENCE_TABLES, SOURCE_TABLES, RawTables, list_tables, table_path
from storefold.sources.seeds import seed_load, shipped_seed
from storefold.sources.sinks import bi_export as sinks_bi_export
from storefold.sources.sinks import materialize, publish_tables
from storefold.sources.snapshots import SnapshotHistory
from storefold.streaming import changelog


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _transactions(t: RawTables, settings: Settings = DEFAULTS) -> DataFrame:
    return unify.sales_transactions(t.ledger_invoices, t.erp_sale, t.shop_orders, settings.systems)


def _unified_customers(t: RawTables, settings: Settings = DEFAULTS) -> DataFrame:
    return unify.unified_customers(t.shop_customers, t.erp_customer, t.ledger_contacts, settings.systems)


def _unified_products(t: RawTables, settings: Settings = DEFAULTS) -> DataFrame:
    return unify.unified_products(t.erp_product, t.erp_stock_movement, t.shop_variants, settings.systems)


# ---------------------------------------------------------------- staging


def stg_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_erp_customers(_raw(spark, source_dir).erp_customer)


def stg_erp_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_erp_products(_raw(spark, source_dir).erp_product)


def stg_erp_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_erp_sales(_raw(spark, source_dir).erp_sale)


def stg_erp_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_erp_sale_lines(_raw(spark, source_dir).erp_sale_line)


def stg_shop_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_shop_customers(_raw(spark, source_dir).shop_customers)


def stg_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_shop_orders(_raw(spark, source_dir).shop_orders)


def stg_shop_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_shop_order_lines(_raw(spark, source_dir).shop_order_lines)


def stg_shop_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_shop_products(_raw(spark, source_dir).shop_variants)


def stg_ledger_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_ledger_contacts(_raw(spark, source_dir).ledger_contacts)


def stg_ledger_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_ledger_invoices(_raw(spark, source_dir).ledger_invoices)


# ---------------------------------------------------------------- unification


def sales_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _transactions(_raw(spark, source_dir))


def unified_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unified_customers(_raw(spark, source_dir))


def unified_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unified_products(_raw(spark, source_dir))


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return unify.customer_orders(t.erp_customer, t.erp_sale)


# ---------------------------------------------------------------- marts


def daily_sales_fact(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the daily sales mart, write it clustered by sale_date and read it back."""
    fact = marts.daily_sales_fact(_transactions(_raw(spark, source_dir)))
    target = target or new_work_dir(spark, "daily_sales_fact")
    return materialize(fact, target, cluster_by=["sale_date"])


def customer_analytics(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    t = _raw(spark, source_dir)
    return marts.customer_analytics(unify.customer_orders(t.erp_customer, t.erp_sale), settings.as_of)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_revenue(_raw(spark, source_dir).erp_sale)


def dim_customers(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return marts.dim_customers(_unified_customers(t, settings), _transactions(t, settings), settings.as_of)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_products(_unified_products(_raw(spark, source_dir)))


def dim_sales_rep(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return marts.dim_sales_rep(t.sales_reps, t.erp_sale, settings.as_of)


def dim_date(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Working calendar over all years with an order, a due or a ship-by date."""
    raw = RawTables(spark, source_dir)
    return calendar.working_calendar(
        calendar.date_span(
            raw.erp_sale.select("order_date"),
            raw.erp_sale.select("ship_by"),
            raw.shop_orders.select("created_at"),
            raw.ledger_invoices.select("date"),
            raw.ledger_invoices.select("due_date"),
        )
    )


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.fct_sales(_raw(spark, source_dir).erp_sale)


def fct_sales_simple(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.fct_sales_simple(_raw(spark, source_dir).erp_sale)


def dim_customers_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_customers_v2(_raw(spark, source_dir).erp_customer)


def dim_products_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_products_v2(_raw(spark, source_dir).erp_product)


def clean_sales_fact(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return marts.clean_sales_fact(_raw(spark, source_dir).erp_sale, settings.as_of)


def clean_customer_dim(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return marts.clean_customer_dim(_raw(spark, source_dir).erp_customer, settings.as_of)


def clean_product_dim(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return marts.clean_product_dim(_raw(spark, source_dir).erp_product, settings.as_of)


# ---------------------------------------------------------------- reports


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_overview(_unified_customers(_raw(spark, source_dir)))


def sales_performance(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return reports.sales_performance(_transactions(_raw(spark, source_dir), settings), settings.since)


def inventory_status(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return reports.inventory_status(_unified_products(_raw(spark, source_dir), settings), settings)


def business_summary(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return reports.business_summary(
        _transactions(t, settings), _unified_customers(t, settings), _unified_products(t, settings), settings
    )


# ---------------------------------------------------------------- audits


def audit_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return audits.audit_sales_customers(t.erp_sale, t.erp_customer)


def audit_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_order_lines(_raw(spark, source_dir).erp_sale_line)


def audit_customer_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_customer_completeness(_raw(spark, source_dir).erp_customer)


def audit_product_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return audits.audit_product_stock(t.erp_product, t.erp_stock_movement)


def audit_stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_stock_movements(_raw(spark, source_dir).erp_stock_movement)


def audit_key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return audits.audit_key_metrics(t.erp_sale, t.erp_customer, t.erp_product)


def audit_table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return audits.audit_table_freshness({n: t.table(n) for n in SOURCE_TABLES})


def audit_address_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return audits.audit_address_coverage(t.erp_customer, t.customer_address)


def purchase_to_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return audits.purchase_to_pay(t.erp_purchase, t.erp_purchase_document)


def distance_rollup(spark: SparkSession, source_dir: str, unit: str = "mi") -> DataFrame:
    return audits.shipment_distances(_raw(spark, source_dir).erp_shipment, unit)


def audit_bills_to_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_bills_to_pay(_raw(spark, source_dir).ledger_invoices)


# ---------------------------------------------------------------- inventory


def stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.stock_on_hand(_raw(spark, source_dir).erp_stock_movement)


def product_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return inventory.product_stock(t.erp_product, t.erp_stock_movement)


def reconcile_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return inventory.reconcile_inventory(t.erp_product, t.erp_stock_movement, t.shop_variants)


def inventory_turnover(spark: SparkSession, source_dir: str, last_month: str = "2025-08") -> DataFrame:
    return inventory.inventory_turnover(_raw(spark, source_dir).erp_stock_movement, last_month)


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return suppliers.supplier_performance(t.erp_purchase, t.erp_purchase_document, t.erp_stock_movement, t.ledger_contacts)


# ---------------------------------------------------------------- data tests


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return quality.quality_report(
        t.erp_customer, t.erp_product, t.erp_sale, t.erp_sale_line,
        t.shop_orders, t.shop_order_lines, t.ledger_invoices,
    )


def mart_tests(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
               rules: Sequence[Rule] = warehouse.MART_RULES) -> DataFrame:
    """Run ``rules`` over the finished models; only the models that they name are computed."""
    models = warehouse.build_models(_raw(spark, source_dir), settings)
    return run_rules(rules, models.__getitem__)


def source_freshness(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return quality.source_freshness(
        {n: t.table(n) for n in SOURCE_TABLES}, settings.as_of,
        settings.freshness_warn_hours, settings.freshness_error_hours,
    )


def check_unique_sale_line_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_sale_line_ids(_raw(spark, source_dir).erp_sale_line)


def check_accepted_range_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_accepted_range_quantity(_raw(spark, source_dir).erp_sale_line)


def check_at_least_one_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_at_least_one_email(_raw(spark, source_dir).erp_customer)


def check_cardinality_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_cardinality_sale_lines(_raw(spark, source_dir).erp_sale_line)


def check_equal_rowcount_shop_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_equal_rowcount_shop_lines(_raw(spark, source_dir).shop_order_lines)


def check_sale_totals_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sale_totals_expression(_raw(spark, source_dir).erp_sale)


def check_fewer_rows_than(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_fewer_rows_than(_raw(spark, source_dir).shop_orders)


def check_exclusive_ranges_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history = history_plans.order_status_history(_raw(spark, source_dir).shop_orders)
    return quality.check_exclusive_ranges_history(history)


def check_not_accepted_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_accepted_currency(_raw(spark, source_dir).erp_sale)


def check_not_empty_string(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return quality.check_not_empty_string(t.erp_customer, t.shop_customers)


def check_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return quality.check_not_null_proportion(t.erp_customer, t.shop_customers, t.ledger_contacts)


def check_recency(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return quality.check_recency(t.erp_sale, t.shop_orders, t.ledger_invoices, settings.as_of)


def check_relationships_where(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return quality.check_relationships_where(t.erp_sale_line, t.erp_sale, settings.as_of)


def check_sequential_order_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sequential_order_numbers(_raw(spark, source_dir).shop_orders)


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_combination(_raw(spark, source_dir).erp_sale_line)


def check_not_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_constant(_raw(spark, source_dir).erp_sale)


def check_landing_equality(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Reload the landing copies, then compare the erp_customer copy with its source."""
    t = _raw(spark, source_dir)
    root = new_work_dir(spark, "landing")
    extract_load({"erp_customer": t.erp_customer}, root, settings.as_of)
    landing_copy = spark.read.parquet(f"{root}/erp_customer")
    return quality.check_landing_equality(landing_copy, t.erp_customer)


# ---------------------------------------------------------------- loads and sinks


def landing_extract(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
                    landing_root: str | None = None) -> DataFrame:
    t = _raw(spark, source_dir)
    root = landing_root or new_work_dir(spark, "landing")
    return extract_load({n: t.table(n) for n in LANDING_TABLES}, root, settings.as_of)


def _reporting_tables(t: RawTables, settings: Settings) -> dict[str, DataFrame]:
    return {
        "clean_sales_fact": marts.clean_sales_fact(t.erp_sale, settings.as_of),
        "clean_customer_dim": marts.clean_customer_dim(t.erp_customer, settings.as_of),
        "clean_product_dim": marts.clean_product_dim(t.erp_product, settings.as_of),
    }


def publish_bi_tables(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
                      target_root: str | None = None) -> DataFrame:
    root = target_root or new_work_dir(spark, "reporting")
    return publish_tables(
        _reporting_tables(_raw(spark, source_dir), settings),
        root,
        partition_by={"clean_sales_fact": ["order_year", "order_month"]},
    )


# Export names of the reporting tables.
BI_EXPORT_NAMES = {
    "clean_sales_fact": "FactSales",
    "clean_customer_dim": "DimCustomer",
    "clean_product_dim": "DimProduct",
}


def bi_export(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
              target_root: str | None = None) -> DataFrame:
    root = target_root or new_work_dir(spark, "bi_export")
    tables = _reporting_tables(_raw(spark, source_dir), settings)
    return sinks_bi_export({BI_EXPORT_NAMES[k]: v for k, v in tables.items()}, root)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every raw sales row; stops with an error if the loaded ones differ from the transactions."""
    t = _raw(spark, source_dir)
    outcomes = stored(loads.load_outcomes(t.ledger_invoices, t.erp_sale, t.shop_orders), "load_outcomes")
    loads.check_loaded(outcomes, _transactions(t))
    return outcomes


#: When the daily sales mart is refreshed.
REFRESH_TIMES = tuple(dt.datetime(y, m, 1) for y, m in ((2025, 7), (2025, 8), (2025, 9), (2026, 1)))


def daily_sales_refresh(spark: SparkSession, source_dir: str, run_times: tuple[dt.datetime, ...] = REFRESH_TIMES,
                        target: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Refresh the stored daily sales mart at each of ``run_times``, from the raw rows loaded before it.

    One row per run: what changed, how many days were rebuilt, and what the mart holds afterwards. ``target`` keeps
    the mart between scheduled runs; without it a new one begins.
    """
    t = _raw(spark, source_dir)
    mart = DailyTable(spark, target or new_work_dir(spark, "daily_sales"), marts.daily_sales_fact, day="sale_date",
                      key=["source_system", "transaction_id"], row_day="transaction_date")
    report = []
    for time in sorted(run_times):
        seen = [r.where(F.col("_fivetran_synced") < ts_lit(time)) for r in (t.ledger_invoices, t.erp_sale, t.shop_orders)]
        changed, days = mart.update(unify.sales_transactions(*seen, settings.systems))
        held = mart.read().agg(F.coalesce(F.sum("total_transactions"), F.lit(0)), F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(28,2)"))
        report.append((time, changed, days, *held.first()))
    columns = "run_time timestamp_ntz, changed_transactions bigint, rebuilt_days bigint, stored_transactions bigint, stored_net_revenue decimal(28,2)"
    return spark.createDataFrame(report, columns)


def personal_data_erasure(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Write copies of the customer, address and order tables without the personal data of people who asked for its erasure.

    Returns the rows of each copy, the rows concerned and the values removed.
    """
    t = _raw(spark, source_dir)
    marked = privacy.mark_concerned({name: t.table(name) for name in privacy.PERSONAL_COLUMNS})
    counts = stored(privacy.erasure_counts(marked), "erasure_counts")
    copies = {name: privacy.erased(rows, name) for name, rows in marked.items()}
    return publish_tables(copies, target_root or new_work_dir(spark, "erasure")).join(counts, "table_name")


def warehouse_build(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, schema: str = "storefold") -> DataFrame:
    """Build every model in dependency order and count its rows: ``layer``, ``model``, ``row_count``.

    Marts become tables of the catalog schema ``schema``, replacing those of the last build. Intermediate models are
    stored once for all that build on them. They and the staging and reporting models are temporary views of the session.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    layers = {}

    def keep(layer: str, name: str, rows: DataFrame) -> DataFrame:
        layers[name] = layer
        if layer == "marts":
            return store_table(rows, f"{schema}.{name}")
        if layer == "intermediate":
            rows = stored(rows, name)
        rows.createOrReplaceTempView(name)
        return rows

    models = warehouse.build_models(_raw(spark, source_dir), settings, keep)
    counts = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layers[name]).alias("layer"), F.lit(name).alias("model"), "row_count")
        for name, rows in models.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def sale_incremental_merge(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
                           target: str | None = None) -> DataFrame:
    """One scheduled run: merge new ERP sales into the target and write the next state.

    ``target`` is the folder of the current state (absent or empty on the first run);
    the next state is written to a fresh folder and returned.
    """
    cols = ["id", "customer_id", "order_number", "order_date", "status", "order_total",
            "last_modified_on", "_fivetran_synced", "_fivetran_deleted"]
    source = _raw(spark, source_dir).erp_sale.select(*cols)
    current = spark.read.parquet(target) if target else None
    nxt = history.incremental_merge(
        current, source, ["id"], "last_modified_on", f"{settings.merge_lookback_days} days"
    )
    out = new_work_dir(spark, "sale_merge")
    nxt.write.parquet(out)
    return spark.read.parquet(out)


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the order status history from the change log and write it."""
    hist = history_plans.order_status_history(_raw(spark, source_dir).shop_orders)
    return materialize(hist, new_work_dir(spark, "order_status_history"))


#: The first of every month from January 2023 to September 2025.
TIER_RUNS = tuple(dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(33))


def customer_tier_history(spark: SparkSession, source_dir: str, run_dates: tuple[dt.date, ...] = TIER_RUNS,
                          target: str | None = None) -> DataFrame:
    """Take a snapshot of the customers' tiers on each of ``run_dates`` and return the stored history.

    ``target`` holds the history between scheduled runs; without it a new one begins.
    """
    t = _raw(spark, source_dir)
    history = SnapshotHistory(spark, target or new_work_dir(spark, "customer_tiers"), "customer_id", history_plans.TIERS,
                              "customer_id string, value_segment string, customer_status string")
    periods = stored(history_plans.customer_periods(t.erp_sale, list(run_dates)), "customer_periods")
    for day in sorted(run_dates):
        history.update(history_plans.customer_tiers(t.erp_customer, periods, day), day)
    return history.read()


# ---------------------------------------------------------------- shaping


def union_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return shaping.union_sale_lines(t.erp_sale_line, t.shop_order_lines)


def union_by_pattern(spark: SparkSession, source_dir: str, pattern: str = "shop_%") -> DataFrame:
    rels = transforms.relations_by_pattern(spark, list_tables(spark, source_dir), pattern)
    return shaping.union_by_pattern_summary(transforms.union_relations(rels))


def sale_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.sale_line_dedup(_raw(spark, source_dir).erp_sale_line)


def pivot_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.pivot_channel_revenue(_raw(spark, source_dir).erp_sale)


def sale_line_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.sale_line_surrogate_keys(_raw(spark, source_dir).erp_sale_line)


def unpivot_customer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.unpivot_customer_attributes(_raw(spark, source_dir).erp_customer)


def top_column_values(spark: SparkSession, source_dir: str, max_records: int | None = None) -> DataFrame:
    return shaping.top_column_values(_raw(spark, source_dir).erp_sale, max_records)


def null_safe_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.null_safe_measures(_raw(spark, source_dir).erp_sale)


def order_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.order_value_histogram(_raw(spark, source_dir).shop_orders)


def url_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.url_breakdown(_raw(spark, source_dir).pages)


def nullcheck_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.nullcheck_customers(_raw(spark, source_dir).erp_customer)


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return shaping.conform_customers(t.erp_customer, t.shop_customers, t.ledger_contacts)


def align_product_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return shaping.align_product_schema(_raw(spark, source_dir).erp_product)


# ---------------------------------------------------------------- report measures


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.sales_kpis(_raw(spark, source_dir).erp_sale)


def sales_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.sales_to_date(_raw(spark, source_dir).erp_sale)


def sales_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.sales_month_over_month(_raw(spark, source_dir).erp_sale)


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    t = _raw(spark, source_dir)
    return measures.top_customers(t.erp_sale, t.erp_customer, n)


def sales_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.sales_drilldown(_raw(spark, source_dir).erp_sale)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return measures.product_performance(t.erp_sale_line, t.erp_product, t.erp_sale)


def sales_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.sales_heatmap(_raw(spark, source_dir).erp_sale)


# ---------------------------------------------------------------- profiles and joins


def customer_rfm(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return patterns.customer_rfm(t.erp_customer, t.erp_sale, settings.as_of)


def sales_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.sales_contribution(_raw(spark, source_dir).erp_sale)


def daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.daily_anomalies(_raw(spark, source_dir).erp_sale)


def sales_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return patterns.sales_commission(t.erp_sale_line, t.erp_sale, t.sales_reps)


def sales_with_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return patterns.sales_with_shipping(t.shop_order_lines, t.shop_orders)


def extend_customer_dimension(spark: SparkSession, source_dir: str, extras: DataFrame | None = None) -> DataFrame:
    return patterns.extend_customer_dimension(_raw(spark, source_dir).erp_customer, extras)


def reconcile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return patterns.reconcile_orders(t.erp_sale, t.shop_orders, t.ledger_invoices)


def sales_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return patterns.sales_with_customer(t.erp_sale, t.erp_customer)


def customer_purchase_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return patterns.customer_purchase_history(t.erp_customer, t.erp_sale)


def sales_tax(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return patterns.sales_tax(_raw(spark, source_dir).erp_sale, settings)


def tax_return(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, rates_path: str | None = None) -> DataFrame:
    """``rates_path`` names a CSV file (location, tax_rate) to use in place of the shipped rates."""
    schema = "location string, tax_rate decimal(6,4)"
    rates = seed_load(spark, rates_path, schema) if rates_path else shipped_seed(spark, "location_tax_rates", schema)
    return patterns.tax_return(_raw(spark, source_dir).erp_sale, rates, settings)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.customer_cohorts(_raw(spark, source_dir).erp_sale)


def sales_forecast(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return outlook.sales_forecast(_raw(spark, source_dir).erp_sale, settings.as_of)


def purchase_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.purchase_attribution(_raw(spark, source_dir).table("events"))


# ---------------------------------------------------------------- finance and planning


def fulfilment_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return finance.fulfilment_metrics(t.erp_sale, t.erp_shipment)


def invoice_aging(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return finance.invoice_aging(t.ledger_invoices, t.ledger_contacts, settings.as_of_date)


def profit_and_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return finance.profit_and_loss(t.erp_sale, t.erp_sale_line, t.erp_shipment, t.sales_reps)


def reorder_plan(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = _raw(spark, source_dir)
    return planning.reorder_plan(t.erp_product, t.erp_stock_movement, settings.as_of)


def sales_dashboard(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    """``filters`` are those of the page: ``since``, ``until``, ``locations`` and ``reps``."""
    t = _raw(spark, source_dir)
    return planning.sales_dashboard(t.erp_sale, t.erp_customer, **filters)


# ---------------------------------------------------------------- identity


def customer_match_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return identity.customer_match_crosswalk(t.erp_customer, t.shop_customers, t.ledger_contacts)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return identity.customer_identity_clusters(t.erp_customer, t.shop_customers, t.ledger_contacts)


def single_customer_view(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return customers.single_customer_view(customer_match_crosswalk(spark, source_dir), t.erp_sale, t.shop_orders, t.ledger_invoices)


def customer_churn_scores(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return customers.customer_churn_scores(_raw(spark, source_dir).erp_sale, settings.as_of_date)


def discover_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the columns of all raw tables, found from their values."""
    t = _raw(spark, source_dir)
    return relationships.discover_relationships({name: t.table(name) for name in (*SOURCE_TABLES, *REFERENCE_TABLES)})


def match_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return identity.match_products(t.shop_variants, t.erp_product)


# ---------------------------------------------------------------- approximate and sampled


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(_transactions(_raw(spark, source_dir)))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_raw(spark, source_dir).erp_sale)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(_raw(spark, source_dir).erp_sale_line)


def sample_sales_for_audit(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return approx.sample_sales_for_audit(_raw(spark, source_dir).erp_sale, seed=seed)


# ---------------------------------------------------------------- streaming


def shop_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "shop_order_upsert")
    return changelog.shop_order_upsert(spark, table_path(source_dir, "shop_orders"),
                                       f"{work}/orders", f"{work}/checkpoint")


def stream_shop_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "shop_daily_revenue")
    return changelog.shop_daily_revenue(spark, table_path(source_dir, "shop_orders"),
                                        f"{work}/state", f"{work}/checkpoint")


def stream_sale_line_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "sale_line_landing")
    return changelog.sale_line_landing(spark, table_path(source_dir, "erp_sale_line"),
                                       f"{work}/landing", f"{work}/checkpoint")


def stream_late_row_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "late_row_monitor")
    sources = {n: table_path(source_dir, n) for n in changelog.LATE_ROW_TABLES}
    return changelog.late_row_monitor(spark, sources, f"{work}/result", f"{work}/checkpoint")
