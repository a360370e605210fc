"""Multi-touch attribution: which earlier contacts earned the purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOUCH_TYPES = ("view", "click", "signup")
DAY = 86_400_000_000  # microseconds


def purchase_attribution(events: DataFrame, window_days: int = 30, half_life_days: float = 7.0,
                         touch_types: tuple[str, ...] = TOUCH_TYPES) -> DataFrame:
    """Purchases and their value shared out over the user's touches of the last ``window_days``, under three models.

    ``last_touch`` credits the latest touch (ties share), ``linear`` all touches equally, ``time_decay`` each by
    0.5 to the power of its age in half-lives. A purchase without touches credits the touch type NULL.

    Events are first added up per user and moment. Time is cut into blocks as long as the window; a touch joins its own
    block and the next, so a window lies within one. There, running sums over the moments in order are read twice for
    each purchase, at the start of its window and at its end. No purchase is paired with its touches one by one, and a
    user with very many events is spread over their blocks.
    """
    span = int(window_days * DAY)
    is_purchase = F.col("event_type") == "purchase"
    value = F.coalesce(F.nanvl("value", F.lit(0.0)), F.lit(0.0))
    moments = events.distinct().where(F.col("event_type").isin("purchase", *touch_types)).groupBy(
        "user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at")
    ).agg(
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, value).otherwise(0.0)).alias("value"),
        F.array(*[F.count_if(F.col("event_type") == t) for t in touch_types]).alias("touches"),
    )
    block = F.floor(F.col("at") / span)
    none = F.array(*[F.lit(0).cast("bigint") for _ in touch_types])

    def entry(block: Column, at: Column, order: int, touches: Column) -> Column:
        return F.struct(block.alias("block"), at.alias("moment"), F.lit(order).alias("order"), touches.alias("touches"))

    # at one moment: the start of a window, then the touches, then the end of a window
    touched = F.exists("touches", lambda n: n > 0) & F.col("user_id").isNotNull() & F.col("at").isNotNull()
    bought = F.col("purchases") > 0
    entries = F.concat(
        F.when(touched, F.array(entry(block, F.col("at"), 1, F.col("touches")), entry(block + 1, F.col("at"), 1, F.col("touches"))))
        .otherwise(F.array()),
        F.when(bought, F.array(entry(block, F.col("at") - span, 0, none), entry(block, F.col("at"), 2, none))).otherwise(F.array()),
    )
    swept = moments.select("user_id", "at", "purchases", "value", F.inline(entries))

    running = Window.partitionBy("user_id", "block").orderBy("moment", "order").rowsBetween(Window.unboundedPreceding, 0)
    # ages count from the start of the block, which keeps the powers small
    weight = F.pow(F.lit(2.0), (F.col("moment") - F.col("block") * span) / (DAY * half_life_days))
    count = lambda i: F.col("touches")[i]
    sums = swept.select(
        "user_id", "block", "at", "purchases", "value", "order",
        F.array(*[F.sum(count(i)).over(running) for i in range(len(touch_types))]).alias("counts"),
        F.array(*[F.sum(count(i) * weight).over(running) for i in range(len(touch_types))]).alias("weights"),
        F.last(F.when(F.col("order") == 1, F.col("touches")), ignorenulls=True).over(running).alias("latest"),
    ).where("order <> 1")
    read = lambda c, order: F.max(F.when(F.col("order") == order, F.col(c)))
    windows = sums.groupBy("user_id", "block", "at").agg(
        F.max("purchases").alias("purchases"), F.max("value").alias("value"), read("latest", 2).alias("latest"),
        *[read(c, order).alias(f"{c}_{order}") for c in ("counts", "weights") for order in (0, 2)],
    )
    counts = F.zip_with("counts_2", "counts_0", lambda end, start: end - start)
    weights = F.zip_with("weights_2", "weights_0", lambda end, start: end - start)
    found = windows.withColumn("counts", counts).withColumn(
        "weights", F.zip_with("counts", weights, lambda n, w: F.when(n > 0, w).otherwise(0.0))
    )
    total = lambda a: F.aggregate(F.col(a), F.lit(0.0), lambda s, x: s + x)
    share = lambda a, i: F.when(total("counts") > 0, F.col(a)[i] / total(a))
    credits = [
        F.struct(F.lit(model).alias("model"), F.lit(t).alias("touch_type"), share(a, i).alias("share"))
        for model, a in (("last_touch", "latest"), ("linear", "counts"), ("time_decay", "weights"))
        for i, t in enumerate(touch_types)
    ] + [
        F.struct(F.lit(model).alias("model"), F.lit(None).cast("string").alias("touch_type"),
                 F.when(F.coalesce(total("counts"), F.lit(0.0)) == 0, 1.0).alias("share"))
        for model in ("last_touch", "linear", "time_decay")
    ]
    return found.select("purchases", "value", F.inline(F.array(*credits))).where("share > 0").groupBy("model", "touch_type").agg(
        F.sum(F.col("share") * F.col("purchases")).alias("conversions"),
        F.sum(F.col("share") * F.col("value")).alias("attributed_value"),
    )


# Reference SQL (DuckDB dialect): pairs each purchase with its touches.
PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM events),
p AS (SELECT row_number() OVER () AS n, user_id, ts, CASE WHEN isnan(value) THEN 0 ELSE coalesce(value, 0) END AS value
      FROM e WHERE event_type = 'purchase'),
t AS (SELECT p.n, p.value, e.event_type AS touch_type, epoch_us(p.ts) - epoch_us(e.ts) AS age
      FROM p LEFT JOIN e ON e.user_id = p.user_id AND e.event_type IN ('view', 'click', 'signup')
                        AND e.ts <= p.ts AND e.ts >= p.ts - INTERVAL 30 DAY),
w AS (SELECT *, CASE WHEN age IS NULL OR age = min(age) OVER (PARTITION BY n) THEN 1.0 ELSE 0.0 END AS last_touch,
             1.0 AS linear, CASE WHEN age IS NULL THEN 1.0 ELSE pow(0.5, age / 604800000000.0) END AS time_decay FROM t),
u AS (SELECT n, value, touch_type, 'last_touch' AS model, last_touch AS w FROM w
      UNION ALL SELECT n, value, touch_type, 'linear', linear FROM w
      UNION ALL SELECT n, value, touch_type, 'time_decay', time_decay FROM w),
s AS (SELECT *, CAST(w AS DOUBLE) / sum(CAST(w AS DOUBLE)) OVER (PARTITION BY model, n) AS share FROM u)
SELECT model, touch_type, sum(share) AS conversions, sum(share * value) AS attributed_value
FROM s WHERE share > 0 GROUP BY 1, 2
"""
