"""Load the six dimension files into the project's tables, all or nothing.

Each run reads the sources by column name, renames columns to the loaded
names, collapses exact repeats, and rejects rows whose key has conflicting
versions or whose foreign key has no loaded parent, parents first so that a
rejection cascades to children. The loaded tables and the rejected rows go to
a new version folder; a commit record written last makes that version
current, so readers see all six tables of one run or none of it, and a
re-run replaces the previous load instead of appending to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.schemas import LOAD_COLUMNS, LOAD_ORDER, LOADED_KEYS, LOADED_LINKS
from kontor.sinks.versions import commit_version, new_version, read_current, table_folder
from kontor.sources.files import read_source
from kontor.streaming.locations import new_run



def _renamed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for dst, src in LOAD_COLUMNS[table]])


def accepted(table: str, rows: DataFrame, parents: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split the distinct ``rows`` of a table into those to load and those rejected, with their ``reason``.

    A row is rejected if another one has the same key, or if it names a parent
    that isn't among ``parents``.
    """
    key = LOADED_KEYS[table]
    clash = rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    conflicting = rows.join(clash, key, "left_semi")
    kept = rows.join(clash, key, "left_anti")
    rejected = [conflicting.withColumn("reason", F.lit("conflicting_key"))]
    for child, col, parent, pkey in LOADED_LINKS:
        if child != table:
            continue
        known = parents[parent].select(F.col(pkey).alias(col)).distinct().withColumn("_parent", F.lit(True))
        marked = kept.join(known, col, "left").select(*rows.columns, "_parent")
        is_orphan = F.col(col).isNotNull() & F.col("_parent").isNull()
        rejected.append(marked.where(is_orphan).drop("_parent").withColumn("reason", F.lit(f"orphan_{col}")))
        kept = marked.where(~is_orphan).drop("_parent")
    return kept.select(*rows.columns), reduce(DataFrame.unionByName, rejected)


def write_rejected(rejected: DataFrame, folder: str, table: str) -> None:
    """Keep rejected rows as JSON text beside the reason, for all tables in one layout."""
    row = F.to_json(F.struct(*(c for c in rejected.columns if c != "reason")))
    rejected.select("reason", row.alias("row")).write.mode("errorifexists").parquet(f"{folder}/table_name={table}")


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A loaded table of the current version."""
    return read_current(spark, target, table)


def load_dimensions_into(spark: SparkSession, source: str, target: str, file_format: str = "parquet") -> DataFrame:
    """Load the six tables from ``source`` into a new version under ``target``; return counts per table.

    Tables are written parents first, each with its rejected rows and their
    reason, then the commit record that makes the version current.
    """
    version = new_version()
    loaded: dict[str, DataFrame] = {}
    counts = []
    for table in LOAD_ORDER:
        read = loaded_columns(spark, source, table, file_format)
        distinct = read.distinct()
        kept, rejected = accepted(table, distinct, loaded)
        folder = table_folder(target, version, table)
        kept.write.mode("errorifexists").parquet(folder)
        write_rejected(rejected, table_folder(target, version, "_rejected"), table)
        loaded[table] = spark.read.parquet(folder)
        rows, different, stored = read.count(), distinct.count(), loaded[table].count()
        counts.append((table, rows, rows - different, different - stored, stored))
    result = spark.createDataFrame(counts, "table_name string, rows_read long, duplicate_rows long, "
                                           "rejected_rows long, rows_loaded long")
    commit_version(spark, target, version)
    return result


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the dimension tables stored under ``root`` into a fresh target; return counts per table."""
    return load_dimensions_into(spark, root, new_run(spark, "load_dimensions"))


def _load_statement(table: str) -> str:
    cols = ", ".join(f"{src} AS {dst}" for dst, src in LOAD_COLUMNS[table])
    return f"(SELECT DISTINCT {cols} FROM {table})"


def _loaded_sql() -> dict[str, str]:
    """SQL for the kept rows of every table, parents first."""
    kept: dict[str, str] = {}
    for table in LOAD_ORDER:
        key = LOADED_KEYS[table]
        conds = [f"{key} NOT IN (SELECT {key} FROM {_load_statement(table)} GROUP BY {key} HAVING count(*) > 1)"]
        for child, col, parent, pkey in LOADED_LINKS:
            if child == table:
                conds.append(f"({col} IS NULL OR {col} IN (SELECT {pkey} FROM ({kept[parent]})))")
        kept[table] = f"SELECT * FROM {_load_statement(table)} WHERE " + " AND ".join(conds)
    return kept


LOAD_DIMENSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
    (SELECT count(*) FROM {t}) - (SELECT count(*) FROM {_load_statement(t)}) AS duplicate_rows,
    (SELECT count(*) FROM {_load_statement(t)}) - (SELECT count(*) FROM ({q})) AS rejected_rows,
    (SELECT count(*) FROM ({q})) AS rows_loaded"""
    for t, q in _loaded_sql().items()
)


def loaded_columns(spark: SparkSession, root: str, table: str, file_format: str = "parquet") -> DataFrame:
    """One source file with the loaded column names: no values changed, no rows dropped."""
    return _renamed(read_source(spark, root, table, file_format), table)


def load_district(spark: SparkSession, root: str) -> DataFrame:
    """District file as loaded: A1, A2, A3 named district_id, district_name, region_name."""
    return loaded_columns(spark, root, "district")


def load_account(spark: SparkSession, root: str) -> DataFrame:
    """Account file as loaded: the opening date column is named dt."""
    return loaded_columns(spark, root, "account")


def load_client(spark: SparkSession, root: str) -> DataFrame:
    """Client file as loaded."""
    return loaded_columns(spark, root, "client")


def load_loan(spark: SparkSession, root: str) -> DataFrame:
    """Loan file as loaded."""
    return loaded_columns(spark, root, "loan")


def load_dispo(spark: SparkSession, root: str) -> DataFrame:
    """Disposition file as loaded."""
    return loaded_columns(spark, root, "dispo")


def load_card(spark: SparkSession, root: str) -> DataFrame:
    """Card file as loaded."""
    return loaded_columns(spark, root, "card")


# Each source file with the loaded column names, in SQL.
LOADED_COLUMNS_SQL: dict[str, str] = {
    t: "SELECT " + ", ".join(f"{src} AS {dst}" for dst, src in LOAD_COLUMNS[t]) + f" FROM {t}" for t in LOAD_ORDER
}
