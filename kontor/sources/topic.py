"""The transaction topic as a stream: Kafka, or a folder of message files.

Both give the same envelope columns (``value`` bytes, ``timestamp``,
``partition``, ``offset``, ...), so every downstream function is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.schemas import TOPIC_SCHEMA
from kontor.sources.tables import read_table, scans_in_parallel, table_path


def kafka_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic from a configurable start position.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON offset map; it
    applies only when the query starts without a checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_topic_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read message files with the topic's envelope schema as they appear in ``path``.

    ``glob`` restricts the files picked up (for example one table among
    several in the same folder); ``max_files_per_trigger`` bounds a batch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(file_format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stored_topic_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                        spread: bool = True) -> DataFrame:
    """The stored ``trans_messages`` table under ``root`` read as a stream.

    A stored topic file is read by one task per row group; with ``spread``
    each micro-batch of a small topic is hash-distributed on the message
    coordinates over all cores before it is decoded. A topic whose scan
    keeps all cores busy isn't shuffled, since every stream over it would write
    all of its messages to disk. (A Kafka source gets the same effect from
    its ``minPartitions`` option.)
    """
    # Streams list what a path pattern matches, so one file and a folder of part files both work.
    path = table_path(root, "trans_messages")
    stream = file_topic_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=max_files_per_trigger)
    if spread and max_files_per_trigger is None and scans_in_parallel(read_table(spark, root, "trans_messages")):
        spread = False
    if spread:
        stream = stream.repartition(spark.sparkContext.defaultParallelism, "topic", "partition", "offset")
    return stream
