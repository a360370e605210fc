"""The working calendar on dates checked by hand."""

import datetime as dt

from storefold.plans.calendar import date_span, working_calendar

D = dt.date


def test_calendar_days(spark):
    orders = spark.createDataFrame([(D(2024, 5, 3),), (None,)], "d date")
    due = spark.createDataFrame([(D(2025, 1, 2),)], "d date")
    rows = {r.day: r for r in working_calendar(date_span(orders, due)).collect()}
    assert len(rows) == 366 + 365 and min(rows) == D(2024, 1, 1) and max(rows) == D(2025, 12, 31)
    assert rows[D(2024, 3, 31)].fiscal_period == "FY2023 Q4"
    assert rows[D(2024, 4, 1)].fiscal_period == "FY2024 Q1"
    sunday = rows[D(2024, 9, 22)]
    assert (sunday.week_start, sunday.is_working_day, sunday.date_key) == (D(2024, 9, 22), False, "20240922")
    heritage = rows[D(2024, 9, 24)]  # a Tuesday
    assert (heritage.holiday, heritage.is_working_day, heritage.week_start) == ("Heritage Day", False, D(2024, 9, 22))
    assert (heritage.working_day, rows[D(2024, 9, 25)].working_day, heritage.working_days_in_month) == (16, 17, 20)
    assert rows[D(2024, 9, 1)].working_day == 0


def test_moving_holidays(spark):
    """Easter dates as printed in calendars; 16 June 2024 was a Sunday."""
    span = spark.createDataFrame([(D(2022, 1, 1), D(2025, 12, 31))], "first date, last date")
    holiday = {r.day: r.holiday for r in working_calendar(span).collect() if r.holiday}
    assert [d for d, h in sorted(holiday.items()) if h == "Good Friday"] == [D(2022, 4, 15), D(2023, 4, 7), D(2024, 3, 29), D(2025, 4, 18)]
    assert holiday[D(2024, 4, 1)] == "Family Day"
    assert holiday[D(2024, 6, 17)] == "Youth Day (observed)"
    assert holiday[D(2022, 12, 26)] == "Day of Goodwill"  # itself a holiday, after Christmas on a Sunday


def test_no_dates_no_calendar(spark):
    assert working_calendar(date_span(spark.createDataFrame([], "d date"))).count() == 0
