import datetime as dt

from storefold.functions.columns import (
    email_key,
    is_kept_by_audit,
    is_live,
    month_boundaries,
    phone_key,
    slugify,
    sunday_week,
    surrogate_key,
)
from storefold.functions.urls import url_host, url_parameter, url_path


def test_sunday_week_boundaries(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2024, 12, 30), dt.date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(sunday_week("d").alias("w")).collect()]
    assert got == [1, 2, 53, 54]


def test_month_boundaries_count_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1))], "a date, b date")
    assert df.select(month_boundaries("a", "b").alias("m")).first().m == 1


def test_surrogate_key_golden_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    got = [r.k for r in df.select(surrogate_key("c1", "c2", "c3").alias("k")).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_live_and_audit_flags(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "_fivetran_deleted boolean")
    assert [r.x for r in df.select(is_live().alias("x")).collect()] == [False, True, True]
    assert [r.x for r in df.select(is_kept_by_audit().alias("x")).collect()] == [False, True, False]


def test_matching_keys(spark):
    # made-up contact details for the test
    df = spark.createDataFrame(
        [("  Ann@Example.COM ", "+27 82 555 0101"), ("", "082-555-0101"), (None, "  ")],
        "email string, phone string",
    )
    got = df.select(email_key("email").alias("e"), phone_key("phone").alias("p")).collect()
    assert [(r.e, r.p) for r in got] == [
        ("ann@example.com", "0825550101"), (None, "0825550101"), (None, None)]


def test_slugify():
    assert slugify("blue's") == "blues"
    assert slugify("Retail Store") == "retail_store"


def test_url_parts(spark):
    rows = [
        ("https://shop.example.com/a/b?utm_source=news&x=1#top",),
        ("shop.example.com",),
        ("android-app://com.example.app/path",),
        ("http://h.example/p?uid=7&utm_source=",),
    ]
    df = spark.createDataFrame(rows, "url string")
    got = df.select(url_host("url").alias("h"), url_path("url").alias("p"),
                    url_parameter("url", "utm_source").alias("q")).collect()
    assert [(r.h, r.p, r.q) for r in got] == [
        ("shop.example.com", "a/b", "news"),
        ("shop.example.com", "", None),
        ("com.example.app", "path", None),
        ("h.example", "p", None),
    ]
