"""Writers for report tables in a catalog and in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_report(df: DataFrame, table: str, file_format: str = "parquet") -> None:
    """Append rows to a catalog table by column name, creating it on first use.

    ``file_format`` is a built-in source (``parquet``) or ``hive`` in a
    Hive-enabled session.
    """
    if df.sparkSession.catalog.tableExists(table):
        df.select(*df.sparkSession.table(table).columns).write.insertInto(table)
    else:
        df.write.format(file_format).mode("append").saveAsTable(table)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, partitions: int | None = None,
                driver: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Insert all rows into an existing database table, in batches per partition."""
    if partitions:
        df = df.coalesce(partitions)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if driver:
        writer = writer.option("driver", driver)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
