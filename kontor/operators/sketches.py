"""Bounded-memory summaries: frequent items.

Distinct counts, quantiles and frequent items all use Spark's own sketches
(``approx_count_distinct``, ``percentile_approx``, ``approx_top_k``), which are
built per partition and merged, so no task holds more than one sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, most: int = 200, tracked: int = 10_000) -> DataFrame:
    """Up to ``most`` frequent values of a column, each as ``item`` with its estimated ``count``, in one pass.

    ``total`` is N, the number of non-null values. Estimates differ from the
    true counts by at most 3.5 * N / ``tracked``. ``most`` may not be larger
    than ``tracked``.
    """
    known = df.select(column).where(F.col(column).isNotNull())
    found = known.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select(F.explode("top").alias("top"), "total").select("top.item", "top.count", "total")
