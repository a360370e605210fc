"""Split a table into shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each row's hash. It starts as one bucket;
a bucket above the byte limit is split on one more bit, and only that one, until every
bucket fits. The directory is worked out on byte sums per hash prefix, never on the rows
themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.tables import read_table, written

#: Hash bits of a row: the first come from its key, so that a row keeps its place when
#: the table is sharded again; the rest tell copies of one key apart.
KEY_BITS, COPY_BITS = 40, 20
BITS = KEY_BITS + COPY_BITS
#: Directory levels worked out from one table of byte sums.
STEP = 12


def assign_shards(rows: DataFrame, key: list[str], n_bytes: Column, max_bytes: int) -> DataFrame:
    """``rows`` with the columns ``n_bytes``, ``depth`` and ``shard`` added or replaced.

    ``n_bytes`` is the size of a row; null counts as 0. The rows of a shard sum to at
    most ``max_bytes``. A single row above the limit gets a shard of its own.
    ``depth`` is the number of hash bits that tell the shard from others, ``shard`` an
    ``s`` followed by these bits. Null keys hash like any value, repeated rows
    are told apart, and an empty table has no shards.
    """
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64(*key), 64 - KEY_BITS), COPY_BITS)
    copy = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - COPY_BITS)
    size = F.coalesce(n_bytes.cast("long"), F.lit(0).cast("long"))
    # stored once, because a copy's number would change if it were computed again
    open_ = written(
        rows.drop("depth", "shard").withColumns({"n_bytes": size, "_hash": content.bitwiseOR(copy)}), "row-hashes"
    )
    done = [open_.where(F.col("n_bytes") > max_bytes).withColumn("depth", F.lit(BITS))]
    open_ = open_.where(F.col("n_bytes") <= max_bytes)
    for known in range(0, BITS, STEP):
        deepest = known + STEP
        prefixed = open_.withColumn("_prefix", F.shiftrightunsigned("_hash", BITS - deepest))
        level = written(_split_level(prefixed, known, deepest, max_bytes), "directory")
        placed = prefixed.join(level, "_prefix").drop("_prefix")
        done.append(placed.where("depth is not null"))
        if level.where("depth is null").isEmpty():
            break
        open_ = placed.where("depth is null").drop("depth")
    else:
        done.append(placed.where("depth is null").withColumn("depth", F.lit(BITS)))
    bits = F.expr(f"substring(lpad(bin(_hash), {BITS}, '0'), 1, depth)")
    return reduce(DataFrame.unionByName, done).withColumn("shard", F.concat(F.lit("s"), bits)).drop("_hash")


def _split_level(prefixed: DataFrame, known: int, deepest: int, max_bytes: int) -> DataFrame:
    """For each prefix of ``deepest`` bits the fewest bits whose bucket fits; null if none does."""
    sums = prefixed.groupBy("_prefix").agg(F.sum("n_bytes").alias("n_bytes"))
    above = sums.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(deepest)))).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(_prefix, {deepest} - depth)")
    )
    buckets = above.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("total"))
    fits = F.when(F.col("total") <= max_bytes, F.col("depth"))
    return above.join(buckets, ["depth", "bucket"]).groupBy("_prefix").agg(F.min(fits).alias("depth"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as one folder for each shard, each written by one task."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each of ``documents``, at most 64 MB of text in each."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.octet_length("text").alias("n_bytes")
    )
    return assign_shards(docs, ["row_key"], F.col("n_bytes"), 64_000_000).drop("row_key")
