"""Session helpers: the shared checkpoint folder and reliable lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# where a local session without spark.checkpoint.dir keeps its private folder (settable at run time)
PRIVATE_ROOT_CONF = "spark.snapshift.privateCheckpointRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a private temporary folder (made once per session); on
    a cluster the setting is required, since executors must all see the
    folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get(PRIVATE_ROOT_CONF, None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="snapshift-checkpoints-")
    spark.conf.set(PRIVATE_ROOT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoints at the checkpoint root, once."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def persist(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used for crosswalks and loop states: anything read later is computed once
    and survives the loss of the executors that produced it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
