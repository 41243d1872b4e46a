"""Dimension tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(spark: SparkSession, url: str, query: str, driver: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run a column-list query in the database and expose its result (one read partition)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if driver:
        reader = reader.option("driver", driver)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
               partitions: int, driver: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric key column."""
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", partition_column).option("lowerBound", str(lower))
        .option("upperBound", str(upper)).option("numPartitions", str(partitions))
    )
    if driver:
        reader = reader.option("driver", driver)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
