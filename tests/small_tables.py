"""Small stored tables and topic files, made up by each test."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from kontor.schemas import SOURCE_SCHEMAS

MIDNIGHT = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def write_files(spark, folder, tables):
    """Store rows of the bank's files under their names; returns the folder."""
    for table, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def write_topic(folder, name, messages, first_offset=0):
    """Store (seconds after midnight, text) messages as one file of the topic."""
    os.makedirs(folder, exist_ok=True)
    count = len(messages)
    path = os.path.join(folder, name)
    pq.write_table(pa.table({
        "key": pa.array([None] * count, pa.binary()),
        "value": pa.array([text.encode() for _, text in messages], pa.binary()),
        "topic": pa.array(["t"] * count),
        "partition": pa.array([0] * count, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + count), pa.int64()),
        "timestamp": pa.array([MIDNIGHT + dt.timedelta(seconds=s) for s, _ in messages], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * count, pa.int32()),
    }), path)
    os.utime(path, (time.time() + first_offset,) * 2)
    return folder
