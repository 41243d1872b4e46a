"""Publish transaction file rows as topic messages: a seeded draw with replacement.

Every row of the transaction file, repeated rows counted separately, gets a
position 0..N-1 in a canonical order that does not depend on how the file is
partitioned. Draw ``i`` picks the position given by a seeded 64-bit hash of
``i`` modulo N, so draws are independent and uniform, repeat like the
original producer's random rows, and the same seed always gives the same
messages. The numbering runs over range partitions: each row's position is
its rank inside its partition plus the row count of earlier partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.ranking import global_row_number
from kontor.schemas import MESSAGE_FIELDS
from kontor.sources.tables import read_table
from kontor.streaming.locations import new_run


def number_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``pos`` 0..N-1 in a canonical order of the full rows (ties are identical rows)."""
    order = [F.xxhash64(*df.columns), *[F.col(c) for c in df.columns]]
    numbered = global_row_number(df, order, "pos", partitions)
    return numbered.withColumn("pos", F.col("pos") - 1)


def encode_message(cols: list[str] | tuple[str, ...] = MESSAGE_FIELDS) -> F.Column:
    """One UTF-8 JSON object per row with every field present; missing values are JSON null."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def draw_messages(trans: DataFrame, n: int, seed: int, start: dt.datetime | None = None,
                  spacing_ms: int = 1000) -> DataFrame:
    """Draw ``n`` rows uniformly with replacement and encode each as a message.

    ``published_at`` starts at ``start`` and advances ``spacing_ms`` per draw,
    so it never decreases with ``draw_id``.
    """
    spark = trans.sparkSession
    numbered = number_rows(trans.select(*MESSAGE_FIELDS))
    total = trans.count()
    if total == 0:
        raise ValueError("cannot draw from an empty transaction table")
    start = start or dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    draws = spark.range(n).select(
        F.col("id").alias("draw_id"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("pos"),
    )
    start_us = int(start.timestamp() * 1_000_000)
    joined = draws.join(numbered, "pos")
    return joined.select(
        "draw_id",
        encode_message().alias("value"),
        F.timestamp_micros(F.lit(start_us) + F.col("draw_id") * F.lit(spacing_ms * 1000)).alias("published_at"),
    )


def publish_transactions(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Publish drawn messages to a fresh folder of message files and return them as stored."""
    stored = publish_transactions_to_files(spark, root, n, seed, partitions=1)
    return stored.select(F.col("offset").alias("draw_id"), "value", F.col("timestamp").alias("published_at"))


def publish_transactions_to_files(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                                  partitions: int = 6) -> DataFrame:
    """Publish drawn messages, by default as many as the transaction file has rows, and return the stored envelope rows."""
    trans = read_table(spark, root, "trans")
    folder = new_run(spark, "publish_transactions")
    publish_to_files(draw_messages(trans, n if n is not None else trans.count(), seed), folder, partitions=partitions)
    return spark.read.parquet(folder)


def as_topic_rows(messages: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """Messages in the topic envelope: keyless, spread over ``partitions`` by draw id."""
    part = F.pmod(F.col("draw_id"), F.lit(partitions)).cast("int")
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        F.floor(F.col("draw_id") / F.lit(partitions)).cast("bigint").alias("offset"),
        F.col("published_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_to_files(messages: DataFrame, path: str, topic: str = "transactions", partitions: int = 1) -> None:
    """Append the messages to a folder of topic files, readable by the file topic stream."""
    as_topic_rows(messages, topic, partitions).write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send the messages, keyless, to a Kafka topic."""
    (messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
