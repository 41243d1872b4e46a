"""Source files of the bank: delimited text or Parquet, read by column name.

Delimited files are read with their header and every column as text, then
selected and converted by name to the declared schema, so a file may carry
more columns, in any order, than are loaded, and no leading zero is lost to
type inference. Values that do not convert become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.schemas import SOURCE_SCHEMAS

# Field separator of each delimited source file.
SEPARATORS: dict[str, str] = {
    "district": ";",
    "account": ";",
    "loan": ";",
    "client": ",",
    "dispo": ",",
    "card": ",",
    "trans": ",",
}


def read_delimited(spark: SparkSession, uri: str, sep: str = ",", null_value: str | None = None) -> DataFrame:
    """A delimited text file with a header, every column as text."""
    reader = spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(uri)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and convert them, unconvertible values as null."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, location: str, table: str, file_format: str = "parquet") -> DataFrame:
    """Read source table ``table`` under ``location`` by column name with its declared schema.

    ``file_format`` is ``parquet`` (``<table>.parquet``) or ``csv``
    (``<table>.csv`` with the table's separator).
    """
    base = location.rstrip("/") + "/" + table
    if file_format == "csv":
        raw = read_delimited(spark, base + ".csv", SEPARATORS[table])
    else:
        raw = spark.read.parquet(base + ".parquet")
    return conform(raw, SOURCE_SCHEMAS[table])
