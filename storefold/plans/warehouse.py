"""All models from staging to reporting, built in dependency order from one set of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from storefold.operators.rules import Rule
from storefold.plans import marts, reports, staging, unify
from storefold.settings import DEFAULTS, Settings

#: Takes a model's layer, name and rows, and returns the rows that later models read.
Keep = Callable[[str, str, DataFrame], DataFrame]


def build_models(t, settings: Settings = DEFAULTS, keep: Keep = lambda layer, name, rows: rows) -> dict[str, DataFrame]:
    """Every model once, by name. ``t`` gives the raw tables as attributes.

    ``keep`` may store a model; whatever it returns feeds the models that build on it.
    """
    built: dict[str, DataFrame] = {}

    def add(layer: str, **models: DataFrame) -> None:
        for name, rows in models.items():
            built[name] = keep(layer, name, rows)

    add(
        "staging",
        stg_erp_customers=staging.stg_erp_customers(t.erp_customer),
        stg_erp_products=staging.stg_erp_products(t.erp_product),
        stg_erp_sales=staging.stg_erp_sales(t.erp_sale),
        stg_erp_sale_lines=staging.stg_erp_sale_lines(t.erp_sale_line),
        stg_shop_customers=staging.stg_shop_customers(t.shop_customers),
        stg_shop_orders=staging.stg_shop_orders(t.shop_orders),
        stg_shop_order_lines=staging.stg_shop_order_lines(t.shop_order_lines),
        stg_shop_products=staging.stg_shop_products(t.shop_variants),
        stg_ledger_contacts=staging.stg_ledger_contacts(t.ledger_contacts),
        stg_ledger_invoices=staging.stg_ledger_invoices(t.ledger_invoices),
    )
    add(
        "intermediate",
        sales_transactions=unify.sales_transactions(t.ledger_invoices, t.erp_sale, t.shop_orders, settings.systems),
        unified_customers=unify.unified_customers(t.shop_customers, t.erp_customer, t.ledger_contacts, settings.systems),
        unified_products=unify.unified_products(t.erp_product, t.erp_stock_movement, t.shop_variants, settings.systems),
        customer_orders=unify.customer_orders(t.erp_customer, t.erp_sale),
    )
    sales, customers, products = (built[m] for m in ("sales_transactions", "unified_customers", "unified_products"))
    add(
        "marts",
        customer_analytics=marts.customer_analytics(built["customer_orders"], settings.as_of),
        daily_revenue=marts.daily_revenue(t.erp_sale),
        daily_sales_fact=marts.daily_sales_fact(sales),
        dim_customers=marts.dim_customers(customers, sales, settings.as_of),
        dim_products=marts.dim_products(products),
        dim_sales_rep=marts.dim_sales_rep(t.sales_reps, t.erp_sale, settings.as_of),
        fct_sales=marts.fct_sales(t.erp_sale),
        fct_sales_simple=marts.fct_sales_simple(t.erp_sale),
        dim_customers_v2=marts.dim_customers_v2(t.erp_customer),
        dim_products_v2=marts.dim_products_v2(t.erp_product),
    )
    add(
        "reporting",
        customer_overview=reports.customer_overview(customers),
        sales_performance=reports.sales_performance(sales, settings.since),
        inventory_status=reports.inventory_status(products, settings),
        business_summary=reports.business_summary(sales, customers, products, settings),
    )
    return built


#: Tests that the finished marts and reports must pass.
MART_RULES = (
    Rule("dim_sales_rep", "rep_key", "unique"),
    Rule("dim_sales_rep", "rep_key", "not_null"),
    Rule("dim_sales_rep", "rep_name", "not_null"),
    Rule("dim_sales_rep", "tenure_months", "non_negative"),
    Rule("daily_sales_fact", "sale_date", "not_null"),
    Rule("daily_sales_fact", "source_system", "not_null"),
    Rule("daily_sales_fact", "source_system", "accepted", values=("erp", "shop", "ledger")),
    Rule("dim_customers", "customer_key", "unique"),
    Rule("dim_customers", "customer_key", "not_null"),
    Rule("dim_products", "product_key", "unique"),
    Rule("dim_products", "product_key", "not_null"),
    Rule("customer_overview", "customer_key", "unique"),
    Rule("customer_overview", "customer_key", "not_null"),
    Rule("customer_overview", "lifetime_value", "non_negative"),
    Rule("customer_overview", "total_orders", "non_negative"),
    Rule("sales_performance", "transaction_date", "not_null"),
    Rule("sales_performance", "total_amount", "not_null"),
    Rule("inventory_status", "product_key", "not_null"),
    Rule("business_summary", "total_revenue", "non_negative"),
    Rule("business_summary", "total_transactions", "non_negative"),
)
