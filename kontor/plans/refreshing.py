"""Bring the loaded dimension tables up to date from a new delivery of their files.

A delivery may hold all rows or only some: rows with a new key are added,
changed rows replace the ones before, and rows that it doesn't mention stay.
Replaced rows go to a history with the time of their replacement. The six tables
change together in one new version; a delivery without news makes none, so it
can be applied again after a failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.plans.loading import accepted, loaded_columns, read_loaded, write_rejected
from kontor.schemas import LOAD_ORDER, LOADED_KEYS
from kontor.sinks.versions import commit_version, committed_versions, new_version, table_folder
from kontor.streaming.locations import ensure_checkpoint_dir

REFRESH_COUNTS = ("inserted", "updated", "unchanged", "not_delivered")


def compared(before: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Each key's row ``old`` before and ``new`` in the delivery, and what happens to it (``change``)."""
    old = before.select(F.struct(*before.columns).alias("old"))
    new = delivered.select(F.struct(*before.columns).alias("new"))
    both = old.join(new, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full_outer")
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "not_delivered")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    return both.withColumn("change", change)


def refresh_dimensions_into(spark: SparkSession, delivery: str, target: str, file_format: str = "parquet") -> DataFrame:
    """Apply the six files under ``delivery`` to the tables loaded under ``target``; return counts per table.

    Files are read, and rows with conflicting keys or unknown parents rejected,
    as when loading; a parent may be delivered or have been there before.
    """
    ensure_checkpoint_dir(spark)
    version, now = new_version(), dt.datetime.now(dt.timezone.utc)
    changes: dict[str, DataFrame] = {}
    after: dict[str, DataFrame] = {}
    counts: dict[str, dict[str, int]] = {}
    for table in LOAD_ORDER:
        delivered = loaded_columns(spark, delivery, table, file_format).distinct()
        kept, rejected = accepted(table, delivered, after)
        write_rejected(rejected, table_folder(target, version, "_rejected"), table)
        changes[table] = compared(read_loaded(spark, target, table), kept, LOADED_KEYS[table]).checkpoint()
        after[table] = changes[table].select(F.coalesce("new", "old").alias("row")).select("row.*")
        counts[table] = {r["change"]: r["count"] for r in changes[table].groupBy("change").count().collect()}
    if any(found.get("inserted") or found.get("updated") for found in counts.values()):
        for table in LOAD_ORDER:
            after[table].write.mode("errorifexists").parquet(table_folder(target, version, table))
            replaced = changes[table].where("change = 'updated'").select("old.*", F.lit(now).alias("replaced_at"))
            replaced.write.mode("errorifexists").parquet(f"{_history(target, table)}/version={version}")
        commit_version(spark, target, version)
    rows = []
    for table in LOAD_ORDER:
        inserted, updated, unchanged, missing = (counts[table].get(c, 0) for c in REFRESH_COUNTS)
        before = updated + unchanged + missing
        rows.append((table, before, inserted, updated, unchanged, missing, before + inserted))
    return spark.createDataFrame(rows, "table_name string, rows_before long, inserted long, updated long, "
                                       "unchanged long, not_delivered long, rows_after long")


def _history(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/_history/{table}"


def replaced_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All rows of a table that refreshes have replaced, with the time of replacement (``replaced_at``)."""
    try:
        kept = spark.read.parquet(_history(target, table))
    except AnalysisException:  # nothing has been replaced yet
        return read_loaded(spark, target, table).withColumn("replaced_at", F.current_timestamp()).limit(0)
    return kept.join(committed_versions(spark, target).select("version"), "version", "left_semi").drop("version")
