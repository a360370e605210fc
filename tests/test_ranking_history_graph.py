import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storefold.operators import ranking
from storefold.operators.graph import connected_components
from storefold.operators.history import change_log_history, incremental_merge, snapshot_scd2
from storefold.operators.checks import check_exclusive_ranges


def test_global_row_number_and_lag_match_single_window(spark):
    rng = random.Random(7)
    # many rows share the leading sort value, as a hot key would
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randint(0, 99)) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, v int")
    order = ["a", "b"]
    w = Window.orderBy(*order)
    exp = {(r.a, r.b): (r.rn, r.prev) for r in df.select("a", "b", F.row_number().over(w).alias("rn"),
                                                          F.lag("v").over(w).alias("prev")).collect()}
    rn = {(r.a, r.b): r.row_number for r in ranking.global_row_number(df, order, num_ranges=7).collect()}
    lag = {(r.a, r.b): r.prev for r in ranking.global_lag(df, order, "v", "prev", num_ranges=7).collect()}
    assert rn == {k: v[0] for k, v in exp.items()}
    assert lag == {k: v[1] for k, v in exp.items()}


def test_equal_count_groups_match_ntile(spark):
    for n_rows in (7, 23, 100):
        df = spark.range(n_rows).withColumn("x", (F.col("id") * 37) % 11)
        exp = {r.id: r.t for r in df.select("id", F.ntile(10).over(Window.orderBy(F.col("x").desc(), "id")).alias("t")).collect()}
        got = {r.id: r.t for r in ranking.equal_count_groups(df, [F.col("x").desc(), F.col("id")], 10, "t", 3).collect()}
        assert got == exp


def _ts(d):
    return dt.datetime(2024, 1, d)


def test_incremental_merge_sequence_with_late_row(spark):
    schema = "id string, v int, cur timestamp_ntz"
    first = spark.createDataFrame([("a", 1, _ts(1)), ("b", 1, _ts(5))], schema)
    t1 = incremental_merge(None, first, ["id"], "cur", "3 days")
    # a late row (cursor behind the target max but inside the look-back) and an update
    src = spark.createDataFrame([("a", 1, _ts(1)), ("b", 2, _ts(6)), ("c", 1, _ts(3)), ("d", 1, _ts(1))], schema)
    t2 = incremental_merge(t1, src, ["id"], "cur", "3 days")
    got = {r.id: r.v for r in t2.collect()}
    assert got == {"a": 1, "b": 2, "c": 1}
    again = incremental_merge(t2, src, ["id"], "cur", "3 days")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, t2.collect()))
    empty_target = incremental_merge(t1.limit(0), src, ["id"], "cur", "3 days")
    assert empty_target.count() == 4


def test_snapshot_scd2_closes_and_opens(spark):
    schema = "id int, status string"
    s1 = spark.createDataFrame([(1, "a"), (2, None)], schema)
    h1 = snapshot_scd2(None, s1, ["id"], ["status"], F.lit(_ts(1)).cast("timestamp_ntz"))
    s2 = spark.createDataFrame([(1, "b"), (2, None), (3, "c")], schema)
    h2 = snapshot_scd2(h1, s2, ["id"], ["status"], F.lit(_ts(2)).cast("timestamp_ntz"))
    rows = sorted((r.id, r.status, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in h2.collect())
    assert rows == [(1, "a", 1, 2), (1, "b", 2, None), (2, None, 1, None), (3, "c", 2, None)]
    h3 = snapshot_scd2(h2, s2, ["id"], ["status"], F.lit(_ts(3)).cast("timestamp_ntz"))
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))


def test_change_log_history_is_gapless(spark):
    rows = [(1, "p", _ts(1)), (1, "p", _ts(2)), (1, None, _ts(4)), (1, "p", _ts(3)), (2, "x", _ts(1))]
    df = spark.createDataFrame(rows, "id int, s string, updated_at timestamp_ntz")
    h = change_log_history(df, ["id"], "updated_at", ["s"])
    got = sorted((r.id, r.valid_from.day, r.s, r.valid_to.day if r.valid_to else None, r.is_current) for r in h.collect())
    assert got == [(1, 1, "p", 4, False), (1, 4, None, None, True), (2, 1, "x", None, True)]
    assert check_exclusive_ranges(h, "valid_from", "valid_to", ["id"], "not_allowed").count() == 0


def test_connected_components_brute_force(spark):
    rng = random.Random(3)
    recs = [f"r{i:02d}" for i in range(40)]
    edges = [(r, f"k{rng.randint(0, 30)}") for r in recs for _ in range(rng.randint(0, 2))]
    # a long chain, so labels need several rounds to travel
    edges += [(f"c{i:02d}", f"chain{i}") for i in range(12)] + [(f"c{i + 1:02d}", f"chain{i}") for i in range(11)]
    recs += [f"c{i:02d}" for i in range(12)]
    parent = {r: r for r in recs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for r, k in edges:
        by_key.setdefault(k, []).append(r)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for r in recs:
        comp.setdefault(find(r), []).append(r)
    expected = {r: min(members) for members in comp.values() for r in members}
    got = connected_components(
        spark.createDataFrame([(r,) for r in recs], "record_id string"),
        spark.createDataFrame(edges, "record_id string, key string"),
    )
    assert {r.record_id: r.component_id for r in got.collect()} == expected
