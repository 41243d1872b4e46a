"""Global row numbers without a single-partition window.

Rows are range-partitioned on the sort order, numbered inside each
partition, and shifted by the number of rows in earlier partitions (a small
table of one count per partition). Every task holds one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.streaming.locations import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the given total order (make ``order`` unique for stable ties)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    # Range bounds come from a sample: store each row's partition id once
    # (reliable checkpoint) so that numbering and counting agree.
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    part = Window.partitionBy("_pid")
    local = ranged.withColumn("_local", F.row_number().over(part.orderBy(*order))).withColumn(
        "_cnt", F.count(F.lit(1)).over(part)
    )
    sizes = local.groupBy("_pid").agg(F.max("_cnt").alias("_cnt"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_before")
    return local.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_before") + F.col("_local")).alias(name)
    )
