"""Stored tables: one Parquet table per name under a data location."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that a task sorts or groups at most, so that its memory stays the same for any input.
ROWS_A_TASK = 500_000

def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a local path or any Hadoop URI)."""
    return root.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def scans_in_parallel(df: DataFrame) -> bool:
    """Whether the scan of ``df`` keeps every core busy: no task reads over twice its share of the rows.

    A large file is split over many tasks, but each of its row groups is read
    by one of them, so that few may get any rows. Counting them reads no columns.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return False
    tasks = df.groupBy(F.spark_partition_id().alias("task")).count()
    largest, rows = tasks.agg(F.max("count"), F.sum("count")).first()
    return not rows or largest * cores <= 2 * rows


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-distribute a frame over all cores when its scan yields fewer tasks than cores.

    A topic stored as a few large files can give fewer scan tasks than the
    cluster has cores; decoding JSON is the costly step, so it is worth one
    shuffle of the raw bytes to decode in parallel. Hashing on unique
    ``keys`` places every row deterministically, so a retried task sees the
    same rows. Frames that already have enough partitions are returned as
    they are.
    """
    if scans_in_parallel(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """The session's number of shuffle tasks, or more where each would get over ``ROWS_A_TASK`` of ``rows`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_A_TASK))


@contextmanager
def shuffling(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run jobs that shuffle about ``rows`` rows with as many tasks as these need."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(tasks_for(spark, rows)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The stored transaction topic: one row per message with its envelope, spread for decoding."""
    return spread(read_table(spark, root, "trans_messages"), ("topic", "partition", "offset"))

