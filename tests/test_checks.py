import datetime as dt

from pyspark.sql import functions as F

from storefold.operators import checks as C


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "id int")
    assert [(r.id, r.n_rows) for r in C.check_unique(df, "id").collect()] == [(1, 2)]
    assert C.check_not_null(df, "id").count() == 2


def test_accepted_values_and_range(spark):
    df = spark.createDataFrame([("a", 5), ("z", -1), (None, None), ("b", 10001)], "v string, q int")
    assert [r.v for r in C.check_accepted_values(df, "v", ["a", "b"]).collect()] == ["z"]
    assert sorted(r.q for r in C.check_accepted_range(df, "q", 0, 10000).collect()) == [-1, 10001]
    assert C.check_accepted_range(df, "q", 5, None, inclusive=False).count() == 2
    assert [r.v for r in C.check_not_accepted_values(df, "v", ["z"]).collect()] == ["z"]


def test_relationships_with_filters(spark):
    child = spark.createDataFrame([(1, 1), (2, 4), (3, 4), (4, None)], "id int, parent int")
    parent = spark.createDataFrame([(1, True), (4, False)], "id int, ok boolean")
    assert C.check_relationships(child, "parent", parent, "id").count() == 0
    bad = C.check_relationships_where(child, "parent", parent, "id", to_condition=F.col("ok"))
    assert sorted(r.id for r in bad.collect()) == [2, 3]
    assert C.check_relationships_where(child, "parent", parent, "id", F.col("id") < 2, F.col("ok")).count() == 0


def test_at_least_one_grouped_and_empty(spark):
    df = spark.createDataFrame([("A", None), ("A", None), ("B", "x"), (None, None)], "g string, e string")
    got = sorted((r.g or "", r.n_rows) for r in C.check_at_least_one(df, "e", ["g"]).collect())
    assert got == [("", 1), ("A", 2)]
    empty = df.limit(0)
    assert [(r.g, r.n_rows) for r in C.check_at_least_one(empty, "e", ["g"]).collect()] == [(None, 0)]


def test_not_constant_and_not_empty(spark):
    df = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "x"), ("B", "y"), ("C", None)], "g string, s string")
    assert [(r.g, r.s) for r in C.check_not_constant(df, "s", ["g"]).collect()] == [("A", "x")]
    blanks = spark.createDataFrame([("  ",), ("",), ("a",), (None,)], "s string")
    assert C.check_not_empty_string(blanks, "s").count() == 2
    assert C.check_not_empty_string(blanks, "s", trim=False).count() == 1


def test_not_null_proportion(spark):
    df = spark.createDataFrame([(i if i < 5 else None, i if i < 9 else None) for i in range(10)], "p5 int, p9 int")
    assert C.check_not_null_proportion(df, "p5", 0.5, 0.5).count() == 0
    assert [r.share for r in C.check_not_null_proportion(df, "p9", 0.95).collect()] == [0.9]
    assert C.check_not_null_proportion(df.limit(0), "p9", 0.95).count() == 0


def test_cardinality_rowcount_fewer_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    card = {(r.side, r.value, r.n) for r in C.check_cardinality_equality(a, "k", b, "k").collect()}
    assert card == {("left_only", 1, 2), ("right_only", 1, 1), ("right_only", 3, 1)}
    rc = {(r.k, r.a, r.b, r.diff) for r in C.check_equal_rowcount(a, b, ["k"]).collect()}
    assert rc == {(1, 2, 1, 1), (3, 0, 1, 1)}
    f = C.check_fewer_rows_than(a, b).first()
    assert (f.a, f.b, f.failures) == (3, 3, 1)
    assert C.check_fewer_rows_than(a.limit(0), b).first().failures == 0
    eq = {(r.tag, r.k) for r in C.check_equality(a, b).collect()}
    assert eq == {("b_minus_a", 3)}


def test_expression_and_unique_combination(spark):
    df = spark.createDataFrame([(3, 1, 2), (4, 1, 2), (None, 1, 2)], "t int, a int, b int")
    assert [r.t for r in C.check_expression(df, "t = a + b").collect()] == [4]
    combos = spark.createDataFrame([("m", None), ("m", None), ("m", "p")], "month string, product string")
    assert [(r.month, r.product, r.n_rows) for r in C.check_unique_combination(combos, ["month", "product"]).collect()] == [("m", None, 2)]


def test_recency(spark):
    as_of = dt.datetime(2025, 9, 1)
    df = spark.createDataFrame([("a", dt.datetime(2025, 8, 30)), ("b", dt.datetime(2025, 8, 31, 12))], "g string, t timestamp_ntz")
    assert [r.g for r in C.check_recency(df, "t", as_of, by=["g"]).collect()] == ["a"]
    assert C.check_recency(df.limit(0), "t", as_of).count() == 0


def test_sequential_values_grouped_and_global(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 8), (2, 1), (2, 3)], "g int, v int")
    bad = C.check_sequential_values(df, "v", 2, by=["g"]).collect()
    assert [(r.g, r.v) for r in bad] == [(1, 8)]
    glob = C.check_sequential_values(df, "v", 2, order_by=["g", "v"]).collect()
    assert sorted((r.g, r.v) for r in glob) == [(1, 8), (2, 1)]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, h),) for h in (0, 1, 3)], "t timestamp_ntz")
    assert C.check_sequential_values(ts, "t", 1, datepart="HOUR").count() == 1


def test_exclusive_ranges(spark):
    rows = [(1, 1, 3), (1, 3, 5), (1, 5, None), (2, 1, 4), (2, 3, 6), (3, 1, 2), (3, 4, None), (4, 2, 2)]
    df = spark.createDataFrame(rows, "id int, lo int, hi int")
    got = {(r.id, r.lo, r.reason) for r in C.check_exclusive_ranges(df, "lo", "hi", ["id"], "not_allowed").collect()}
    assert got == {(2, 1, "overlap"), (3, 1, "gap"), (4, 2, "bounds")}
    zero_ok = C.check_exclusive_ranges(df.where("id = 4"), "lo", "hi", ["id"], zero_length_allowed=True)
    assert zero_ok.count() == 0


def test_source_freshness(spark):
    t = spark.createDataFrame([(dt.datetime(2025, 8, 31, 23),)], "_fivetran_synced timestamp_ntz")
    old = spark.createDataFrame([(dt.datetime(2025, 8, 30, 12),)], "_fivetran_synced timestamp_ntz")
    got = {r.table_name: (r.age_hours, r.status) for r in C.source_freshness(
        {"t": t, "old": old, "empty": t.limit(0)}, dt.datetime(2025, 9, 1)).collect()}
    assert got == {"t": (1, "pass"), "old": (36, "warn"), "empty": (None, "error")}


def test_recency_ignoring_time(spark):
    as_of = dt.datetime(2025, 9, 1, 18)
    df = spark.createDataFrame([(dt.datetime(2025, 8, 31, 1),)], "t timestamp_ntz")
    assert C.check_recency(df, "t", as_of).count() == 1
    assert C.check_recency(df, "t", as_of, ignore_time=True).count() == 0
