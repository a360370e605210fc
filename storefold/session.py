"""Where jobs keep their state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local session without the setting gets a private temporary folder, which is then
    recorded in the session so later calls and ``checkpoint()`` agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write state need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="storefold-")
    log.warning("%s unset on a local session; using %s", CHECKPOINT_CONF, root)
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the work root and read back.

    Every later read sees the same rows, even those whose values would differ if they were
    computed again, and losing an executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
