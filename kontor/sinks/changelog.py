"""Replay-safe change logs for running reports.

A running report in update mode emits, per micro-batch, every key the batch
touched with its cumulative value. The log keeps those rows with their
``batch_id``, one folder per batch id. Writing a batch replaces its own folder
only, so a replayed batch (``foreachBatch`` is at-least-once) leaves the table
as it was, and earlier batches are never touched. The current report is the
newest logged row of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangeLog:
    """A report log at ``path``: Parquet files under ``batch_id=<n>`` folders."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows under its batch id, replacing an earlier try."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def writer(self):
        """A ``foreachBatch`` callback writing into this log."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, batch_id)

        return write

    def read(self, spark: SparkSession) -> DataFrame:
        """All logged rows with their ``batch_id``."""
        return spark.read.option("basePath", self.path).parquet(self.path)

    @property
    def snapshots(self) -> str:
        return self.path + "_snapshots"

    def latest_snapshot(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """Batch id up to which the log has been folded into a snapshot, if any; at most ``upto``."""
        try:
            folded = spark.read.parquet(self.snapshots)
        except AnalysisException:
            return None
        if upto is not None:
            folded = folded.where(F.col("upto") <= upto)
        return folded.agg(F.max("upto")).first()[0]

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest logged row of every key (null keys are keys too), as of batch ``upto`` if given.

        Reads the latest snapshot and only the batches logged after it, so
        the cost stays bounded by the number of keys plus recent batches.
        Filters on keys reach the stored files.
        """
        folded = self.latest_snapshot(spark, upto)
        log = self.read(spark)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        if folded is not None:
            snap = spark.read.parquet(self.snapshots).where(F.col("upto") == folded).drop("upto")
            log = log.where(F.col("batch_id") > folded).unionByName(snap.withColumn("batch_id", F.lit(folded)))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        newest = F.max_by(F.struct(*values), F.col("batch_id"))
        return log.groupBy(*self.keys).agg(newest.alias("v")).select(
            *self.keys, *[F.col("v." + c).alias(c) for c in values]
        )

    def compact(self, spark: SparkSession) -> int | None:
        """Fold all finished batches into a snapshot of their current values.

        The newest batch may still be written by a running query, so it stays
        out until another one follows. The batch folders stay in place (replays
        still rewrite only their own folder); later reads of ``current`` skip
        the folded batches. Returns the batch id the snapshot covers, None if
        there is nothing to fold.
        """
        batches = self.read(spark).select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()
        if len(batches) < 2:
            return None
        upto = int(batches[1][0])
        if upto != self.latest_snapshot(spark):
            self.current(spark, upto).write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto
