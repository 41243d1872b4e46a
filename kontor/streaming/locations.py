"""Where a job keeps its checkpoints and output tables when none are given."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state.

    ``spark.checkpoint.dir`` when the session names one, else the context's
    checkpoint folder. Without either there is no folder known to be shared.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/kontor/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set under the shared root only when none is set."""
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx
    folder = shared_root(spark) + "/kontor/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
