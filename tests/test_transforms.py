import datetime as dt

from pyspark.sql import functions as F

from storefold.operators import transforms as T


def test_union_relations_superset_and_first_type(spark):
    a = spark.createDataFrame([(1, "x", "5")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 7), (3, "blue", None)], "id int, favorite_color string, FAVORITE_NUMBER int")
    u = T.union_relations({"a": a, "b": b})
    assert u.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(u.dtypes)["favorite_number"] == "string"
    rows = sorted(u.collect(), key=lambda r: r.id)
    assert [(r._source_relation, r.name, r.favorite_number, r.favorite_color) for r in rows] == [
        ("a", "x", "5", None), ("b", None, "7", "red"), ("b", None, None, "blue")]


def test_deduplicate_keeps_winner_with_nulls(spark):
    df = spark.createDataFrame([(1, None, 2), (1, "old", 1), (2, "b", 1)], "user_id int, event string, version int")
    got = T.deduplicate(df, ["user_id"], [F.col("version").desc()]).orderBy("user_id").collect()
    assert [(r.user_id, r.event, r.version) for r in got] == [(1, None, 2), (2, "b", 1)]


def test_pivot_empty_cells_are_zero(spark):
    df = spark.createDataFrame([("S", "red", 1), ("M", "blue's", 2)], "size string, color string, n int")
    got = T.pivot(df, ["size"], "color", ["red", "blue's"], "n").orderBy("size").collect()
    assert [tuple(r) for r in got] == [("M", 0, 2), ("S", 1, 0)]


def test_unpivot_keeps_nulls_and_text_booleans(spark):
    df = spark.createDataFrame([(1, "a", None, True)], "id int, status string, segment string, flag boolean")
    got = sorted(T.unpivot(df, ["id"]).collect(), key=lambda r: r.field_name)
    assert [(r.field_name, r.value) for r in got] == [("flag", "true"), ("segment", None), ("status", "a")]


def test_date_spine_excludes_end(spark):
    days = T.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(days) == 9 and days[-1].date_day == dt.date(2018, 1, 9)
    months = T.date_spine(spark, "month", dt.date(2020, 1, 1), dt.date(2020, 4, 1)).collect()
    assert [r.date_month for r in months] == [dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)]


def test_generate_series(spark):
    assert [r.generated_number for r in T.generate_series(spark, 10).collect()] == list(range(1, 11))


def test_null_safe_measures(spark):
    df = spark.createDataFrame([(None, None, 6, 0), (None, 2, None, 3)], "a int, b int, n int, d int")
    got = df.select(
        T.safe_add("a", "b").alias("s"), T.safe_subtract("a", "a", "b").alias("m"),
        T.safe_divide("n", "d").alias("q")).collect()
    assert [(r.s, r.m, r.q) for r in got] == [(0, 0, None), (2, -2, None)]


def test_bucket_histogram_edges(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,), (None,)], "amount double")
    got = {r.bucket: r.n_rows for r in T.bucket_histogram(df, "amount", 200000, 600000, 4).collect()}
    assert got == {0: 1, 3: 1, 5: 1, None: 1}


def test_haversine_golden(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = df.select(
        T.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "km").alias("km"),
        T.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "mi").alias("mi")).first()
    assert round(r.km) == 430 and round(r.mi) == 267


def test_nullcheck_and_star_and_align(spark):
    df = spark.createDataFrame([("", " ", 1)], "a string, b string, n int")
    assert tuple(T.nullcheck_table(df).first()) == (None, " ", 1)
    assert T.star(df, exclude=["A"], prefix="p_").columns == ["p_b", "p_n"]
    aligned = T.align_schema(df, [("n", "bigint", None), ("season", "string", "ALL")])
    assert tuple(aligned.first()) == (1, "ALL") and aligned.dtypes == [("n", "bigint"), ("season", "string")]


def test_column_values_rank_and_limit(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("c",)], "v string")
    got = [(r.value, r.n_rows, r.rank) for r in T.column_values(df, "v").orderBy("rank").collect()]
    assert got == [("b", 2, 1), (None, 2, 2), ("a", 1, 3), ("c", 1, 4)]
    assert T.column_values(df, "v", max_records=2).count() == 2


def test_seed_load_and_latest_sync(spark, scratch):
    from storefold.plans.audits import latest_sync
    from storefold.sources.seeds import seed_load

    with open(f"{scratch}/rates.csv", "w") as fh:
        fh.write("location,tax_rate\nCape Town,0.1500\nDurban,\n")
    rates = seed_load(spark, f"{scratch}/rates.csv", "location string, tax_rate decimal(6,4)")
    assert [(r.location, r.tax_rate is None) for r in rates.collect()] == [("Cape Town", False), ("Durban", True)]
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2),), (dt.datetime(2025, 1, 3),)], "_fivetran_synced timestamp_ntz")
    assert latest_sync(df).first().latest_sync == dt.datetime(2025, 1, 3)


def test_sales_tax_rate_table_overrides_default(spark, data_dir):
    import os
    from decimal import Decimal

    from storefold.plans.patterns import sales_tax

    sales = spark.read.parquet(os.path.join(data_dir, "sf0.001", "erp_sale.parquet"))
    rates = spark.createDataFrame([("Durban Store", Decimal("0.1500"))], "location string, tax_rate decimal(6,4)")
    got = {r.location: r.tax_rate for r in sales_tax(sales, rates=rates).select("location", "tax_rate").distinct().collect()}
    assert got["Durban Store"] == Decimal("0.1500")
    assert all(v == Decimal("0.0725") for k, v in got.items() if k != "Durban Store")


def test_distance_rollup_per_key(spark):
    rows = [("a", 48.864716, 2.349014, 52.379189, 4.899431), ("a", 0.0, 0.0, 0.0, 0.0), ("b", 0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "k string, la1 double, lo1 double, la2 double, lo2 double")
    got = {r.k: (r.n_rows, round(r.total_distance_km)) for r in
           T.distance_rollup(df, "la1", "lo1", "la2", "lo2", ["k"], "km").collect()}
    assert got == {"a": (2, 430), "b": (1, 111)}


def test_pivot_comparison_and_distinct(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 2, 5), ("k", 3, 7)], "g string, x int, v int")
    got = T.pivot(df, ["g"], "x", [2], "v", cmp=">=").first()
    # a name starting with a digit is slugified with a leading underscore
    assert got["_2"] == 12
    d = T.pivot(df, ["g"], "x", [9], "v", cmp="<", distinct=True).first()
    assert d["_9"] == 12
