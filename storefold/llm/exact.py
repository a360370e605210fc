"""Exact deduplication of texts against a persistent index of digests.

The index is a table with one row per distinct text, bucketed and sorted by the text's
SHA-256 digest. New documents are reduced to one row per digest, matched with the index
by a sort-merge anti-join that moves no index row, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.tables import read_table, written


def text_sha256() -> Column:
    """The digest of the column ``text``; null counts as empty."""
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


#: Distinct texts that a bucket of a new index is laid out for, and buckets at most.
BUCKET_TEXTS, MAX_BUCKETS = 1_000_000, 10_000


class DigestIndex:
    """Digests of all texts seen so far, in the table ``name`` of the session's catalog."""

    def __init__(self, spark: SparkSession, name: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        if not spark.catalog.tableExists(name):
            empty = spark.createDataFrame([], f"text_sha256 string, keep_id {id_type}, group_size bigint, batch string")
            self._append(empty)

    def _append(self, rows: DataFrame) -> None:
        (
            rows.repartition(self.buckets, "text_sha256")  # one file for each bucket
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .saveAsTable(self.name)
        )

    def drop(self) -> None:
        """Remove the index. Results of ``add`` stay readable."""
        self.spark.sql(f"DROP TABLE {self.name}")

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Append the texts of ``docs`` that are new; one row per input row says what became of it.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Of
        equal texts in one call the row with the largest ``doc_id`` stays; a text that the
        index already holds keeps its earlier ``keep_id`` and none of its new rows stay.
        ``group_size`` counts the rows of the call that first brought the text. Null texts
        count as empty, rows without ``doc_id`` stay only if all their copies lack one,
        and rows that repeat a kept ``doc_id`` and text are all marked as kept. An empty table gives
        an empty result. Columns other than ``doc_id`` and ``text`` are ignored.

        ``batch`` names the rows of this call. If the call is repeated under the same name, say because the job
        failed before its result was used, it gives the same answer again.
        """
        batch = batch or uuid.uuid4().hex
        digests = written(docs.select("doc_id", text_sha256().alias("text_sha256")), "digests")
        groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        known = self.spark.table(self.name)
        fresh = written(groups.join(known.select("text_sha256"), "text_sha256", "left_anti"), "new-texts")
        earlier = written(known.join(groups.select("text_sha256"), "text_sha256", "left_semi"), "known-texts")
        self._append(fresh.select("text_sha256", "keep_id", "group_size", F.lit(batch).alias("batch")))
        is_new = F.col("batch") == batch
        decided = fresh.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", is_new).drop("batch"))
        return digests.join(decided, "text_sha256").select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )


def new_index(spark: SparkSession, docs: DataFrame) -> DigestIndex:
    """An empty index of its own name, laid out for the size of ``docs``."""
    buckets = min(MAX_BUCKETS, max(8, -(-docs.count() // BUCKET_TEXTS)))
    return DigestIndex(
        spark, f"text_digests_{uuid.uuid4().hex}", docs.schema["doc_id"].dataType.simpleString(), buckets
    )


def copies(docs: DataFrame) -> DataFrame:
    """What ``DigestIndex.add`` says of texts that are compared only among themselves."""
    index = new_index(docs.sparkSession, docs)
    decided = index.add(docs)
    index.drop()
    return decided


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` with identical texts, and the row of each that stays."""
    return copies(read_table(spark, sf_dir, "documents"))
