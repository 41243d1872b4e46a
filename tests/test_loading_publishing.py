"""Dimension loading, message publishing and the declared report layout."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from kontor.plans import loading, publishing
from kontor.sources.files import read_source
from kontor.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_load_counts_match_sql(spark, root, con, scratch_dir):
    counts = loading.load_dimensions_into(spark, root, scratch_dir + "/warehouse")
    assert_same(counts, con, loading.LOAD_DIMENSIONS_SQL)


def test_load_counts_match_sql_on_odd_rows(spark, odd_root, scratch_dir):
    counts = loading.load_dimensions_into(spark, odd_root, scratch_dir + "/warehouse")
    assert_same(counts, duck(odd_root), loading.LOAD_DIMENSIONS_SQL)


def test_csv_sources_read_by_name(spark, scratch_dir):
    folder = scratch_dir + "/csv"
    os.makedirs(folder)
    # Extra and reordered columns; the separator of the district file is ';'.
    with open(folder + "/district.csv", "w") as fh:
        fh.write("A3;A1;A4;A2\nNorth ;1;100;Alpha\nSouth;2;200;\n")
    got = read_source(spark, folder, "district", "csv").orderBy("A1").collect()
    assert [tuple(r) for r in got] == [(1, "Alpha", "North "), (2, None, "South")]


def test_publish_is_uniform_and_independent_of_partitioning(spark, root, con):
    n = 4000
    msgs = publishing.draw_messages(read_table(spark, root, "trans"), n, seed=5)
    again = publishing.draw_messages(read_table(spark, root, "trans").repartition(7), n, seed=5)
    a = sorted((r["draw_id"], bytes(r["value"])) for r in msgs.collect())
    b = sorted((r["draw_id"], bytes(r["value"])) for r in again.collect())
    assert a == b
    assert [d for d, _ in a] == list(range(n))
    stamps = [r["published_at"] for r in msgs.orderBy("draw_id").collect()]
    assert stamps == sorted(stamps)
    decoded = [json.loads(v) for _, v in a]
    assert all(set(d) == {"trans_id", "account_id", "date", "type", "operation", "amount", "balance",
                          "k_symbol", "bank", "account"} for d in decoded)
    rows = con.execute("SELECT trans_id, account_id, amount FROM trans").fetchall()
    share = sum(1 for r in rows if r[1] == 777) / len(rows)
    drawn = sum(1 for d in decoded if d["account_id"] == 777) / n
    assert abs(drawn - share) <= 4 * math.sqrt(share * (1 - share) / n)
    known = {(r[0], None if r[2] is None else float(r[2])) for r in rows}
    assert all((d["trans_id"], None if d["amount"] is None else float(d["amount"])) in known for d in decoded)


def test_published_messages_decode_back(spark, root, scratch_dir):
    from kontor.functions.messages import typed_messages
    from kontor.sources.topic import file_topic_stream

    msgs = publishing.draw_messages(read_table(spark, root, "trans"), 200, seed=9)
    publishing.publish_to_files(msgs, scratch_dir + "/topic", partitions=3)
    stored = spark.read.parquet(scratch_dir + "/topic")
    typed = typed_messages(stored)
    assert typed.where(F.col("trans_id").isNull()).count() == 0
    assert stored.count() == 200
    assert file_topic_stream(spark, scratch_dir + "/topic").isStreaming


def test_append_report_creates_then_appends_by_name(spark):
    from kontor.sinks.tables import append_report

    name = "kontor_test_report_append"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    a = spark.createDataFrame([(1, 10.0)], "transaction_month int, transaction_amount double")
    append_report(a, name)
    b = spark.createDataFrame([(20.0, 2)], "transaction_amount double, transaction_month int")
    append_report(b, name)
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert rows == [(1, 10.0), (2, 20.0)]
    spark.sql(f"DROP TABLE {name}")
