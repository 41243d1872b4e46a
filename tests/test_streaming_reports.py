"""The four running reports: batch equals stream, restarts continue, replays change nothing."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kontor.functions.messages import typed_messages
from kontor.sinks.changelog import ChangeLog
from kontor.sources.tables import read_table
from kontor.streaming import reports as rs
from tests.oracle import spark_rows


def split_topic(root: str, folder: str, pieces: int) -> list[str]:
    """Write the stored topic as ``pieces`` files with increasing modification times."""
    table = pq.read_table(os.path.join(root, "trans_messages.parquet"))
    n = table.num_rows
    paths = []
    for i in range(pieces):
        lo, hi = i * n // pieces, (i + 1) * n // pieces
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def same(a, b):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    ra, rb = sorted(spark_rows(a), key=key), sorted(spark_rows(b), key=key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)


def test_replayed_batch_leaves_log_unchanged(spark, scratch_dir):
    log = ChangeLog(os.path.join(scratch_dir, "log"), ["k"])
    b0 = spark.createDataFrame([("a", 1.0), (None, 2.0)], "k string, v double")
    b1 = spark.createDataFrame([("a", 5.0)], "k string, v double")
    log.write_batch(b0, 0)
    log.write_batch(b1, 1)
    before = sorted(map(tuple, log.read(spark).collect()), key=str)
    log.write_batch(b1, 1)
    after = sorted(map(tuple, log.read(spark).collect()), key=str)
    assert before == after
    cur = {r["k"]: r["v"] for r in log.current(spark).collect()}
    assert cur == {"a": 5.0, None: 2.0}
    # Folding leaves out the newest batch, which may be half written; its full version then still counts.
    assert log.compact(spark) == 0
    log.write_batch(spark.createDataFrame([("a", 5.0), ("c", 6.0)], "k string, v double"), 1)
    assert {r["k"]: r["v"] for r in log.current(spark).collect()} == {"a": 5.0, None: 2.0, "c": 6.0}
    log.write_batch(spark.createDataFrame([("b", 7.0)], "k string, v double"), 2)
    cur = {r["k"]: r["v"] for r in log.current(spark).collect()}
    assert cur == {"a": 5.0, None: 2.0, "b": 7.0, "c": 6.0}
    assert log.compact(spark) == 1
    assert {r["k"]: r["v"] for r in log.current(spark).collect()} == cur
    assert {r["k"]: r["v"] for r in log.current(spark, upto=0).collect()} == {"a": 1.0, None: 2.0}


def test_age_gender_sums_continue_and_replay(spark, scratch_dir):
    account = spark.createDataFrame([(1, 5), (2, 6)], "account_id long, district_id long")
    client = spark.createDataFrame([(10, 5, "F", 30, "YOUNG"), (11, 5, "F", 31, "YOUNG"), (12, 6, "M", 40, "ADULT"), (13, 6, "F", 20, "YOUNG")],
                                   "client_id long, district_id long, gender string, age int, age_levels string")
    log = ChangeLog(os.path.join(scratch_dir, "log"), ["age_levels", "gender"])
    batches = [[(1, 4), (2, 10)], [(1, 7), (1, None), (9, 100)]]
    for number in (0, 1, 1):  # the last batch runs again, as after a crash
        rows = spark.createDataFrame(batches[number], "account_id long, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
        rs.add_age_gender(rows, number, log, account, client)
    found = {(r.batch_id, r.age_levels, r.gender): r.avg_transactions for r in log.read(spark).collect()}
    assert found == {(0, "YOUNG", "F"): 18 / 3, (0, "ADULT", "M"): 10.0, (1, "YOUNG", "F"): 32 / 5}


def test_stream_reports_job_on_odd_rows(spark, odd_root):
    from tests.oracle import assert_same, duck

    assert_same(rs.stream_reports(spark, odd_root), duck(odd_root), rs.STREAM_REPORTS_SQL, rel=1e-9)
