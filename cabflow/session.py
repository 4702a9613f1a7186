"""Session helpers: where jobs may write their working data.

Jobs that must materialise intermediate data (landing copies, run folders,
stream checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. That folder is read from the session; this module
never invents a machine-local location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, or raise if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/cabflow-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's RDD checkpoint folder at the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    Used for aggregates that several later steps read with different columns:
    Spark cannot share their shuffle output, so without this each step would
    read the raw data again. The reliable checkpoint writes below the shared
    checkpoint folder and survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
