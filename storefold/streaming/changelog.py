"""Streaming jobs over the replicated change logs.

Each job reads a replica table as a file stream, processes it in micro-batches and
keeps its result in a sink that survives restarts: the stream's checkpoint records
which input files were consumed, and every sink write is idempotent per batch id
(versioned tables skip a batch already committed; the file sink has its own log).
``run_available`` drains what is available and stops, which is how a scheduled job
(or a test) runs them; the same queries run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefold.functions.columns import is_live
from storefold.sources.versioned import VersionedTable

# Order of versions in the shop change log: latest update, then latest delivery.
VERSION_ORDER = ["updated_at", "_fivetran_synced"]


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or a single file) as a file stream with its own schema."""
    schema = spark.read.parquet(path).schema
    # A single-file table is addressed through a one-file glob, since a stream
    # source must list a folder.
    src = path if not path.endswith(".parquet") else path[:-1] + "[t]"
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(src)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer with an available-now trigger and wait for it to drain."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _or_empty(df: DataFrame | None, schema, spark: SparkSession | None = None) -> DataFrame:
    """The sink table, or an empty table of the same schema when no batch has run yet."""
    if df is not None:
        return df
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame([], schema)


def _latest(df: DataFrame, key: str = "id") -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str = "id") -> DataFrame:
    """Next state of a current-version table after upserting a batch of versions.

    Rows of keys absent from the batch are carried over untouched; for keys in the
    batch the newest version wins, so a late, older version never replaces a newer
    one and replaying a batch changes nothing.
    """
    fresh = _latest(batch, key)
    if target is None:
        return fresh
    target = target.select(*batch.columns)
    keys = fresh.select(key)
    untouched = target.join(keys, key, "left_anti")
    touched = _latest(target.join(keys, key, "left_semi").unionByName(fresh), key)
    return untouched.unionByName(touched)


UPSERT_COLUMNS = [
    "id", "order_number", "customer_id", "created_at", "updated_at", "cancelled_at",
    "financial_status", "fulfillment_status", "total_price", "subtotal_price", "total_tax",
    "total_shipping_price_set", "currency", "_fivetran_synced", "_fivetran_deleted",
]


def shop_order_upsert(
    spark: SparkSession, source: str, target_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a current-state orders table by upserting the order change log by id."""
    table = VersionedTable(spark, target_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        prev = table.read(table.latest(before=batch_id))
        table.commit(merge_latest(prev, batch.select(*UPSERT_COLUMNS)), batch_id)

    stream = read_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return _or_empty(table.read(), stream.select(*UPSERT_COLUMNS).schema)


DAILY_SCHEMA = "order_day date, currency string, n_orders bigint, revenue decimal(28,2)"
# What is kept of an order version; versions are compared field by field.
VERSION_FIELDS = ["updated_at", "synced", "order_day", "currency", "counted", "total_price"]
# Every so many batches all current versions are written together, which bounds the files that a batch reads.
WHOLE_EVERY = 100


def shop_daily_revenue(
    spark: SparkSession, source: str, work_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily revenue of current, live, uncancelled shop orders, kept up to date per batch.

    Each batch writes only the orders whose current version it changed, with the version
    before. Their revenue is withdrawn for the old version and added for the new one, so no
    version is counted twice and late, older versions contribute nothing. The per-day
    result is small (days x currencies) and is rewritten as a new version per batch.
    A batch reads only what earlier batches wrote, so repeating it gives the same rows.
    """
    daily = VersionedTable(spark, f"{work_root}/daily_revenue")
    orders = VersionedTable(spark, f"{work_root}/order_versions")
    versions = read_stream(spark, source, max_files_per_trigger).select(
        "id",
        "updated_at",
        F.col("_fivetran_synced").alias("synced"),
        F.to_date("created_at").alias("order_day"),
        F.upper("currency").alias("currency"),
        (is_live() & F.col("cancelled_at").isNull()).alias("counted"),
        F.col("total_price").cast("decimal(18,2)").alias("total_price"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if daily.is_committed(batch_id):
            return
        whole = batch_id % WHOLE_EVERY == 0
        prev = daily.read(daily.latest(before=batch_id))
        found = batch.select("id", F.struct(*VERSION_FIELDS).alias("version"), F.lit(True).alias("fresh"))
        known = orders.read_between((batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY, batch_id)
        if known is not None:
            if not whole:
                ids = batch.select(F.col("id").alias("_id"))
                known = known.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
            found = found.unionByName(known.select("id", "version", F.lit(False).alias("fresh")))
        elif prev is not None:
            raise RuntimeError(f"{orders.root} lacks the orders counted so far; start again with new folders")
        changed = found.groupBy("id").agg(
            F.max("version").alias("version"),
            F.max(F.when(~F.col("fresh"), F.col("version"))).alias("previous"),
        )
        if not whole:
            changed = changed.where(~F.col("version").eqNullSafe(F.col("previous")))
        orders.commit(changed, batch_id)
        changed = orders.read(batch_id)
        rows = _revenue(changed, "version", 1).unionByName(_revenue(changed, "previous", -1))
        if prev is not None:
            rows = rows.unionByName(prev)
        nxt = (
            rows.groupBy("order_day", "currency")
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
            .where(F.col("n_orders") != 0)
        )
        daily.commit(nxt, batch_id)

    run_available(versions.writeStream.outputMode("append").foreachBatch(apply), checkpoint)
    return _or_empty(daily.read(), DAILY_SCHEMA, spark)


def _revenue(orders: DataFrame, version: str, sign: int) -> DataFrame:
    """What one version of each order adds to its day (``sign`` 1) or takes from it (-1)."""
    return orders.where(f"{version}.counted").select(
        f"{version}.order_day",
        f"{version}.currency",
        F.lit(sign).cast("bigint").alias("n_orders"),
        (F.col(f"{version}.total_price") * sign).cast("decimal(28,2)").alias("revenue"),
    )


LANDING_COLUMNS = ["id", "sale_id", "product_id", "quantity", "line_total", "_fivetran_synced"]


def sale_line_landing(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append sale lines to a landing table once per line id across all batches.

    ``dropDuplicates`` keeps the seen ids in the state store, so a copy re-delivered
    in a later batch is dropped; the file sink's log makes appends exactly-once.
    """
    stream = read_stream(spark, source, max_files_per_trigger)
    landed = stream.select(*LANDING_COLUMNS).dropDuplicates(["id"]).withColumn("landed", F.lit(True))
    run_available(landed.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target)


# Business time of each monitored table.
LATE_ROW_TABLES = {
    "erp_sale": "order_date",
    "erp_stock_movement": "movement_date",
    "shop_orders": "updated_at",
}


def late_row_monitor(
    spark: SparkSession, sources: dict[str, str], target_root: str, checkpoint: str,
    late_hours: int = 48, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows synced more than ``late_hours`` after their business time, per table and day."""
    streams = None
    for table, path in sources.items():
        biz = LATE_ROW_TABLES[table]
        s = read_stream(spark, path, max_files_per_trigger).select(
            F.lit(table).alias("table_name"),
            F.col(biz).cast("timestamp_ntz").alias("_biz"),
            F.col("_fivetran_synced").alias("_synced"),
        )
        streams = s if streams is None else streams.unionByName(s)
    delay = F.timestamp_diff("MICROSECOND", F.col("_biz"), F.col("_synced"))
    late = streams.where(delay > late_hours * 3_600_000_000).select(
        "table_name",
        F.to_date("_synced").alias("sync_day"),
        F.floor(delay / F.lit(3_600_000_000)).cast("bigint").alias("_hours"),
    )
    agg = late.groupBy("table_name", "sync_day").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_hours").alias("max_delay_hours")
    )
    table = VersionedTable(spark, target_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not table.is_committed(batch_id):
            table.commit(batch, batch_id)

    run_available(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return _or_empty(table.read(), agg.schema)
