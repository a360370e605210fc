"""A working calendar for planning and reporting.

Facts join it by ``date_key``. It answers what a date alone does not: which period it is
reported in, whether people work that day, and how far the month's working days have come,
so that a month can be compared with another at the same point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Public holidays with a fixed date, by month and day.
HOLIDAYS = {
    "01-01": "New Year's Day",
    "03-21": "Human Rights Day",
    "04-27": "Freedom Day",
    "05-01": "Workers' Day",
    "06-16": "Youth Day",
    "08-09": "National Women's Day",
    "09-24": "Heritage Day",
    "12-16": "Day of Reconciliation",
    "12-25": "Christmas Day",
    "12-26": "Day of Goodwill",
}


def easter_sunday(year: Column) -> Column:
    """The date of Easter in the Gregorian calendar (the Meeus/Jones/Butcher rule)."""
    whole = lambda x, n: F.floor(x / n)
    century = whole(year, 100)
    moon = (19 * (year % 19) + century - whole(century, 4) - whole(century - whole(century + 8, 25) + 1, 3) + 15) % 30
    week = (32 + 2 * (century % 4) + 2 * whole(year % 100, 4) - moon - year % 4) % 7
    days = moon + week - 7 * whole(year % 19 + 11 * moon + 22 * week, 451)  # since 22 March
    return F.date_add(F.make_date(year, F.lit(3), F.lit(22)), days.cast("int"))


def holiday_name(day: Column, fixed: dict[str, str] = HOLIDAYS) -> Column:
    """The public holiday on ``day``: one with a fixed date, Good Friday, Family Day, or the Monday after a holiday on a Sunday."""
    names = F.create_map(*(F.lit(x) for item in fixed.items() for x in item))
    easter = easter_sunday(F.year(day))
    moved = F.when(F.weekday(day) == 0, F.concat(names[F.date_format(F.date_sub(day, 1), "MM-dd")], F.lit(" (observed)")))
    return F.coalesce(
        names[F.date_format(day, "MM-dd")],
        F.when(day == F.date_sub(easter, 2), "Good Friday").when(day == F.date_add(easter, 1), "Family Day"),
        moved,
    )


def date_span(*dates: DataFrame) -> DataFrame:
    """One row with the whole years that the dates in one-column tables fall in, as ``first`` and ``last`` day."""
    spans = [d.agg(F.min(d[0]).cast("date").alias("low"), F.max(d[0]).cast("date").alias("high")) for d in dates]
    both = spans[0]
    for more in spans[1:]:
        both = both.unionByName(more)
    return both.agg(
        F.trunc(F.min("low"), "year").alias("first"),
        F.date_sub(F.add_months(F.trunc(F.max("high"), "year"), 12), 1).alias("last"),
    )


def working_calendar(span: DataFrame, fiscal_start: int = 4, holidays: dict[str, str] = HOLIDAYS) -> DataFrame:
    """One row per day of ``span``; none if it is empty.

    Weeks start on Sunday. A fiscal year starts in the month ``fiscal_start`` and is named by the year it starts in.
    ``working_day`` numbers the month's days that are neither weekend nor holiday; on a free day it
    is that of the last working day before, 0 at the start of a month.
    """
    day = F.col("day")
    fiscal = F.add_months(day, 1 - fiscal_start)  # moves the fiscal year onto the calendar year
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    days = days.withColumn("holiday", holiday_name(day, holidays)).withColumn(
        "is_working_day", F.weekday(day).between(0, 4) & F.col("holiday").isNull()
    )
    month = Window.partitionBy(F.trunc(day, "month"))
    works = F.count_if("is_working_day")
    return days.select(
        F.date_format(day, "yyyyMMdd").alias("date_key"),
        day,
        F.date_sub(day, F.dayofweek(day) - 1).alias("week_start"),
        F.trunc(day, "month").alias("month_start"),
        F.concat(F.lit("FY"), F.year(fiscal), F.lit(" Q"), F.quarter(fiscal)).alias("fiscal_period"),
        "holiday",
        "is_working_day",
        works.over(month.orderBy("day")).cast("int").alias("working_day"),
        works.over(month).cast("int").alias("working_days_in_month"),
    )
