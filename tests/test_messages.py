"""Decoding and typing of topic messages, and the four reports over them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kontor.functions.messages import decode_messages, typed_messages
from kontor.operators.enrich import fanout_join
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def _messages(spark, texts):
    rows = [(t.encode("utf-8") if t is not None else None, i % 2, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint").withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-02-01 00:00:00"))
    )


def test_decoding_edge_cases(spark):
    texts = [
        '{"trans_id": 1, "account_id": 41403269.0, "date": 930105, "operation": NaN, "amount": 700.0}',
        '{"trans_id": "2", "amount": "1 200,50", "operation": "café", "bank": " HM"}',
        "not json",
        '{"trans_id": 3, "account_id": 4, "date": 97040',
        '{"trans_id": 4, "Amount": 5.0}',
        '{"trans_id": 5, "amount": 1.50E+2, "operation": "NaN"}',
        "",
        "[1, 2]",
    ]
    rows = decode_messages(_messages(spark, texts)).orderBy("offset").collect()
    assert rows[0]["account_id"] == "41403269.0"
    assert rows[0]["date"] == "930105"
    assert rows[0]["operation"] is None
    assert rows[0]["amount"] == "700.0"
    assert rows[1]["trans_id"] == "2" and rows[1]["operation"] == "café" and rows[1]["bank"] == " HM"
    for i in (2, 3, 6, 7):
        assert all(rows[i][f] is None for f in ("trans_id", "account_id", "amount")), i
    assert rows[4]["trans_id"] == "4" and rows[4]["amount"] is None
    assert rows[5]["amount"] == "1.50E+2" and rows[5]["operation"] == "NaN"


def test_typing_edge_cases(spark):
    texts = [
        '{"trans_id": 7.0, "account_id": "+12", "date": "000229", "amount": "12.345"}',
        '{"trans_id": "99999999999999999999", "date": 105, "amount": "abc"}',
        '{"trans_id": 8, "date": "981332", "amount": -0.005}',
        '{"trans_id": 9, "date": "010229", "balance": "1e3"}',
    ]
    rows = typed_messages(_messages(spark, texts)).orderBy("offset").collect()
    assert rows[0]["trans_id"] is None and rows[0]["account_id"] == 12
    assert str(rows[0]["transaction_date"]) == "2000-02-29" and rows[0]["transaction_month"] == 2
    assert str(rows[0]["amount"]) == "12.35"
    assert rows[1]["trans_id"] is None and rows[1]["transaction_date"] is None and rows[1]["amount"] is None
    assert rows[2]["transaction_date"] is None and str(rows[2]["amount"]) == "-0.01"
    assert rows[3]["transaction_date"] is None and str(rows[3]["balance"]) == "1000.00"


def test_century_is_a_parameter(spark):
    rows = typed_messages(_messages(spark, ['{"date": "930105"}']), base_year=1950).collect()
    assert rows[0]["transaction_year"] == 1993


def test_salted_account_join_equals_plain_join(spark, root):
    from kontor.operators.enrich import account_districts, join_account
    from kontor.sources.tables import read_table

    t = typed_messages(read_table(spark, root, "trans_messages"), columns=("account_id", "amount"))
    acc = account_districts(read_table(spark, root, "account"))
    plain = sorted(map(tuple, join_account(t, acc).select("partition", "offset", "district_id").collect()))
    salted = sorted(map(tuple, join_account(t, acc, salts=7, salt_from=("partition", "offset"))
                        .select("partition", "offset", "district_id").collect()))
    assert plain == salted and plain


def test_columns_are_worked_out_before_rows_are_copied_for_their_matches(spark, capsys):
    big = spark.createDataFrame([(1, "a"), (2, "b")], "key long, text string").select("key", F.upper("text").alias("text"))
    small = spark.createDataFrame([(1, 5), (1, 6)], "key long, x long")
    pairs = fanout_join(big, small, "key")
    assert sorted(map(tuple, pairs.collect())) == [(1, "A", 5), (1, "A", 6)]
    pairs.explain()
    plan = capsys.readouterr().out
    assert plan.index("BroadcastHashJoin") < plan.index("REPARTITION_BY_NUM") < plan.index("upper(")
