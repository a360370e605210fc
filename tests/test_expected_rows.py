"""Measures and joins on a handful of sales, with every result row written out.

All names and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from storefold.plans import marts, measures, patterns

JAN, APR = dt.datetime(2025, 1, 15, 9), dt.datetime(2025, 4, 2, 17)


@pytest.fixture(scope="module")
def sales(raw):
    return raw("erp_sale", [
        dict(id="s1", order_number="N1", customer_id="a", order_date=JAN, order_total=D("10.00"),
             location="Main", sales_representative="ANN "),
        dict(id="s2", order_number="N2", customer_id="a", order_date=APR, order_total=D("5.50"),
             location="Main", sales_representative="Bob"),
        dict(id="s3", order_number="N2", customer_id="b", order_date=APR, order_total=D("15.50")),
        dict(id="s4", order_number="N4", customer_id=None, order_date=APR, order_total=D("99.00"), location="Main"),
        dict(id="s5", order_number="N5", customer_id="c", order_date=JAN, order_total=D("1.00"), location="Main",
             sales_representative="ann", _fivetran_deleted=True),
    ])


@pytest.fixture(scope="module")
def lines(raw):
    return raw("erp_sale_line", [
        dict(id="l1", sale_id="s1", product_id="p1", quantity=D("2"), line_total=D("8.00")),
        dict(id="l1", sale_id="s1", product_id="p1", quantity=D("2"), line_total=D("8.00")),
        dict(id="l2", sale_id="s2", product_id="p1", quantity=D("1"), line_total=D("4.10")),
        dict(id="l3", sale_id="s3", product_id="gone", quantity=D("1"), line_total=D("3.00")),
        dict(id="l4", sale_id="s4", product_id=None, quantity=D("1"), line_total=D("2.00")),
        dict(id="l5", sale_id="s5", product_id="p1", quantity=D("9"), line_total=D("9.00")),
    ])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_top_customers_join_names_and_keep_ties(raw, sales):
    customers = raw("erp_customer", [dict(id="a", name="Ayo"), dict(id="b", name="Bea"), dict(id="c", name="Cy")])
    assert rows(measures.top_customers(sales, customers, n=1)) == [("Ayo", D("15.50"), 1), ("Bea", D("15.50"), 1)]


def test_drilldown_levels(sales):
    assert rows(measures.sales_drilldown(sales)) == sorted([
        ("year", 2025, None, None, None, None, D("130.00"), 3, 2),
        ("quarter", 2025, 1, None, None, None, D("10.00"), 1, 1),
        ("quarter", 2025, 2, None, None, None, D("120.00"), 2, 2),
        ("month", 2025, 1, 1, None, None, D("10.00"), 1, 1),
        ("month", 2025, 2, 4, None, None, D("120.00"), 2, 2),
        ("location", None, None, None, "Main", None, D("114.50"), 3, 1),
        ("location", None, None, None, None, None, D("15.50"), 1, 1),
        ("rep", None, None, None, None, "ANN ", D("10.00"), 1, 1),
        ("rep", None, None, None, None, "Bob", D("5.50"), 1, 1),
        ("rep", None, None, None, None, None, D("114.50"), 2, 1),
    ], key=str)


def test_product_performance_counts_repeated_lines_once(raw, sales, lines):
    products = raw("erp_product", [dict(id="p1", brand="Oak", price_tier_1=D("4.50")), dict(id="p2", brand="Oak")])
    assert rows(measures.product_performance(lines, products, sales)) == sorted([
        ("detail", "Oak", "p1", D("3.0000"), D("12.10"), D("4.50")),
        ("detail", None, None, D("2.0000"), D("5.00"), None),
        ("brand", "Oak", None, D("3.0000"), D("12.10"), None),
        ("brand", None, None, D("2.0000"), D("5.00"), None),
        ("total", None, None, D("5.0000"), D("17.10"), None),
    ], key=str)


def test_commission_and_first_sale_match_reps_by_name(raw, sales, lines):
    reps = raw("sales_reps", [
        dict(rep_code="R1", rep_name="Ann", commission_rate=D("0.05"), start_date=dt.date(2024, 1, 1)),
        dict(rep_code="R2", rep_name="bob", commission_rate=None, start_date=dt.date(2024, 1, 1)),
    ])
    assert rows(patterns.sales_commission(lines, sales, reps)) == [
        ("l1", "s1", "R1", D("8.00"), D("0.0500"), D("0.40")),
        ("l2", "s2", "R2", D("4.10"), D("0.0000"), D("0.00")),
        ("l3", "s3", None, D("3.00"), D("0.0000"), D("0.00")),
        ("l4", "s4", None, D("2.00"), D("0.0000"), D("0.00")),
    ]
    first = {r.rep_code: r.first_sale_date for r in marts.dim_sales_rep(reps, sales).collect()}
    assert first == {"R1": JAN.date(), "R2": APR.date(), "MANUAL_UNKNOWN": None, "MANUAL_ONLINE": None}


def test_sales_keep_their_row_without_a_customer(raw, sales):
    customers = raw("erp_customer", [dict(id="a", name="Ayo", _fivetran_deleted=True)])
    named = patterns.sales_with_customer(sales, customers).select("id", "customer_id", "customer_name")
    assert rows(named) == [("s1", "a", "Ayo"), ("s2", "a", "Ayo"), ("s3", "b", None), ("s4", None, None)]


def test_customer_extras_default_to_the_tax_rule(spark, raw):
    customers = raw("erp_customer", [
        dict(id="a", name="Ayo", tax_rule="Exempt"), dict(id="b", name="Bea"), dict(id="c", name="Cy", tax_rule="Exempt"),
    ])
    extras = spark.createDataFrame([("c", False, "GOLD")], patterns.EXTRAS_SCHEMA)
    assert rows(patterns.extend_customer_dimension(customers, extras)) == [
        ("a", "Ayo", True, "STANDARD"), ("b", "Bea", False, "STANDARD"), ("c", "Cy", False, "GOLD")]
