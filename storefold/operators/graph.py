"""Connected components of a record-key graph, as iterative DataFrame joins.

Records that share any key belong to one component. Each round propagates the
smallest record id known to each key and back (two partially aggregated group-bys),
then jumps every record's label to its label's label, which roughly halves the
remaining distance. Every round is written once as a Parquet table in the shared
work folder and read back, which cuts the lineage (a lost executor recomputes at
most one round) without the double computation of an RDD checkpoint. The loop stops
when a round changes no label; the only value brought to the driver per round is
the number of changed labels, gathered during the round's write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storefold.session import new_work_dir

log = logging.getLogger(__name__)


def _delete(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def connected_components(
    records: DataFrame, edges: DataFrame, work_dir: str | None = None, max_rounds: int = 64
) -> DataFrame:
    """Label every record with the smallest record id of its component.

    ``records``: one column ``record_id`` (string). ``edges``: (``record_id``, ``key``)
    pairs; a record may have many keys and a key many records. Returns
    (``record_id``, ``component_id``). Intermediate rounds live under ``work_dir``
    (default: a fresh folder under the session's checkpoint folder); each round
    replaces the one before it. Raises if the graph does not converge within
    ``max_rounds`` rounds rather than returning a partial answer.
    """
    spark = records.sparkSession
    work = work_dir or new_work_dir(spark, "components")
    edges.select("record_id", "key").where(F.col("key").isNotNull()).distinct().write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    label = records.select("record_id", F.col("record_id").alias("label")).distinct()
    previous = None
    for n in range(1, max_rounds + 1):
        key_min = edges.join(label, "record_id").groupBy("key").agg(F.min("label").alias("kmin"))
        via_keys = edges.join(key_min, "key").groupBy("record_id").agg(F.min("kmin").alias("kmin"))
        stepped = label.join(via_keys, "record_id", "left").select(
            "record_id",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("kmin", "label")).alias("label"),
        )
        # pointer jumping: adopt the label of the record named by my label
        parent = stepped.select(F.col("record_id").alias("_r"), F.col("label").alias("_pl"))
        jumped = stepped.join(parent, stepped["label"] == parent["_r"], "left").select(
            "record_id", "old", F.least("label", F.coalesce("_pl", "label")).alias("label")
        )
        path = f"{work}/round={n}"
        # count changed labels while writing the round, without a second pass
        seen = Observation(f"components_round_{n}")
        jumped.observe(seen, F.count_if(F.col("label") != F.col("old")).alias("changed")).write.parquet(path)
        changed = seen.get["changed"]
        current = spark.read.parquet(path)
        if previous is not None:
            _delete(spark, previous)
        previous = path
        log.info("connected components round %d: %d labels changed", n, changed)
        label = current.select("record_id", "label")
        if changed == 0:
            return label.withColumnRenamed("label", "component_id")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
