"""Customer cohorts and a sales forecast: what the sales history says about the months ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.columns import date_lit, is_live, month_boundaries, year_month, zero_if_null
from storefold.plans.marts import fct_sales_simple
from storefold.settings import DEFAULT_AS_OF

DEC28 = "decimal(28,2)"


def customer_cohorts(erp_sale: DataFrame) -> DataFrame:
    """Buyers and revenue of each cohort (customers by the month of their first sale) in every later month.

    Sales are first summed per customer and month, so the window over a customer sees one row for each month.
    """
    month = F.trunc("order_date", "month")
    monthly = fct_sales_simple(erp_sale).where("customer_id is not null").groupBy("customer_id", month.alias("month")).agg(
        F.sum("order_total").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    rows = monthly.withColumn("first", first).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(DEC28).alias("revenue")
    )
    # everyone in a cohort buys in its first month
    size = F.max(F.when(F.col("first") == F.col("month"), F.col("active_customers"))).over(Window.partitionBy("first"))
    return rows.select(
        year_month("first").alias("cohort_month"),
        month_boundaries("first", "month").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention_rate"),
        "revenue",
    )


# Days ahead, days that the recent level is taken from, and days that the weekday pattern is taken from.
HORIZON, LEVEL_DAYS, PATTERN_DAYS = 90, 56, 182


def _mean_by_weekday(daily: Column, origin: dt.date, days: int) -> Column:
    """Mean sales of each weekday (from Monday on) over so many days before ``origin``, days without sales included."""
    window = (F.col("day") >= date_lit(origin - dt.timedelta(days=days))) & (F.col("day") < date_lit(origin))
    return F.array(*[F.sum(F.when(window & (F.weekday("day") == d), daily)) / (days / 7) for d in range(7)])


def _forecast(origin: dt.date) -> Column:
    """Expected sales of each weekday: the recent level, shared out by the longer weekday pattern."""
    zero = lambda a: F.transform(a, lambda x: F.coalesce(x, F.lit(0.0)))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    recent = zero(_mean_by_weekday(F.col("sales"), origin, LEVEL_DAYS))
    pattern = zero(_mean_by_weekday(F.col("sales"), origin, PATTERN_DAYS))
    return F.transform(pattern, lambda x: F.coalesce(F.try_divide(x * total(recent), total(pattern)), F.lit(0.0)))


def sales_forecast(erp_sale: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily sales of each location for the ``HORIZON`` days from ``as_of`` on.

    The same method is tried on the last ``HORIZON`` days from the days before them. ``backtest_error`` is the sum of its
    absolute errors there, and ``baseline_error`` that of plain weekday means over ``LEVEL_DAYS`` days. Everything is
    worked out from one row per location and day. Sales from ``as_of`` on are not read.
    """
    today = as_of.date()
    tried = today - dt.timedelta(days=HORIZON)
    day = F.to_date("order_date")
    daily = erp_sale.where(is_live() & (day < date_lit(today))).groupBy("location", day.alias("day")).agg(
        F.sum(zero_if_null("order_total")).cast("double").alias("sales")
    )
    zero = F.lit(0.0)
    baseline = F.transform(_mean_by_weekday(F.col("sales"), tried, LEVEL_DAYS), lambda x: F.coalesce(x, zero))
    actual = F.map_from_entries(F.collect_list(F.when(F.col("day") >= date_lit(tried), F.struct("day", "sales"))))  # HORIZON days at most
    places = daily.groupBy("location").agg(
        _forecast(today).alias("ahead"), _forecast(tried).alias("past"), baseline.alias("baseline"), actual.alias("actual")
    )
    days = lambda start: F.sequence(date_lit(start), date_lit(start + dt.timedelta(days=HORIZON - 1)))
    expected = lambda by_weekday, d: F.get(by_weekday, F.weekday(d))
    error = lambda by_weekday: F.aggregate(
        days(tried), zero, lambda s, d: s + F.abs(F.coalesce(F.try_element_at("actual", d), zero) - expected(F.col(by_weekday), d))
    )
    rows = places.select("location", "ahead", error("past").alias("backtest_error"), error("baseline").alias("baseline_error"),
                         F.explode(days(today)).alias("forecast_date"))
    return rows.select("location", "forecast_date", expected(F.col("ahead"), F.col("forecast_date")).alias("predicted_sales"),
                       "backtest_error", "baseline_error")


# Reference SQL (DuckDB dialect).
CUSTOMER_COHORTS_SQL = """
WITH s AS (SELECT customer_id, date_trunc('month', order_date) AS m, coalesce(order_total, 0) AS v FROM erp_sale
           WHERE coalesce(_fivetran_deleted, false) = false AND order_date IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first FROM s GROUP BY 1),
n AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention_rate, sum(v) AS revenue
FROM s JOIN f USING (customer_id) JOIN n USING (first) GROUP BY first, m, cohort_size
"""
