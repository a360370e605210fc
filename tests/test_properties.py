"""Property tests: the range-partitioned ranking equals single-window results."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from storefold.operators import ranking


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=60),
    ranges=st.integers(min_value=1, max_value=9),
    groups=st.integers(min_value=1, max_value=12),
)
def test_ranking_helpers_match_windows(spark, values, ranges, groups):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    order = [F.col("v").desc(), F.col("i")]
    w = Window.orderBy(*order)
    exp = {r.i: (r.rn, r.prev, r.t) for r in df.select(
        "i", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("prev"),
        F.ntile(groups).over(w).alias("t")).collect()}
    rn = {r.i: r.row_number for r in ranking.global_row_number(df, order, num_ranges=ranges).collect()}
    lag = {r.i: r.prev for r in ranking.global_lag(df, order, "v", "prev", num_ranges=ranges).collect()}
    tiles = {r.i: r.t for r in ranking.equal_count_groups(df, order, groups, "t", num_ranges=ranges).collect()}
    assert rn == {i: e[0] for i, e in exp.items()}
    assert lag == {i: e[1] for i, e in exp.items()}
    assert tiles == {i: e[2] for i, e in exp.items()}
