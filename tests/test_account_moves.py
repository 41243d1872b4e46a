"""District totals while accounts move: moves before, with and after their messages, restarts and batches run twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kontor.sources.topic import file_topic_stream
from kontor.streaming import moves
from tests.small_tables import MIDNIGHT, write_topic


def message(minute, account, amount="1.10"):
    return minute * 60, f'{{"account_id":{account},"amount":{amount}}}'


# Account 3 has no known district, account 4 is unknown.
ACCOUNTS = [(1, 7), (1, 5), (1, None), (2, 6), (3, None)]
MESSAGES = [[message(0, 1), message(10, 1), message(10, 1), message(20, 1, "null")],
            [message(5, 2), message(30, 2), message(5, 3), message(5, 4), (5, "not json")],
            [message(9, 1), message(25, 2)]]
MOVES = [[(1, 8, 10), (4, 8, 0)], [(2, 8, 20), (1, 9, 15)], [(1, 8, 10), (2, 5, 30), (3, 5, 0)]]


def expected(messages, reported):
    found = {}
    for second, text in messages:
        for account, first in ((1, 5), (2, 6)):
            if f'"account_id":{account},' in text:
                past = [(minute, district) for a, district, minute in reported if a == account and minute * 60 <= second]
                district = max(past)[1] if past else first
                count, amount = found.get(district, (0, Decimal(0)))
                found[district] = count + 1, amount + (0 if "null" in text else Decimal("1.10"))
    return found


@pytest.mark.parametrize("order", [["messages", "moves"], ["moves", "messages"]])
def test_order_does_not_matter(spark, scratch_dir, order):
    account = spark.createDataFrame(ACCOUNTS, "account_id long, district_id long")
    topic, reported, tables = (f"{scratch_dir}/{name}" for name in ("topic", "reported", "tables"))
    write_topic(topic, "none.parquet", [])
    spark.createDataFrame([], moves.MOVE_SCHEMA).write.parquet(reported)
    seen, told = [], []
    # Three turns with one kind of news each, or both at once; each starts the job again from its checkpoint.
    for turn in [[order[0]], [order[1]], order]:
        if "messages" in turn:
            new = MESSAGES[0] + MESSAGES[1] if not seen else MESSAGES[2]
            write_topic(topic, f"{len(seen)}.parquet", new, 100 + len(seen))
            seen += new
        if "moves" in turn:
            new = MOVES[0] + MOVES[1] if not told else MOVES[2]
            told += new
            spark.createDataFrame([(a, d, MIDNIGHT + dt.timedelta(minutes=m)) for a, d, m in new], moves.MOVE_SCHEMA).coalesce(
                1).write.mode("append").parquet(reported)
        moves.start_district_totals(file_topic_stream(spark, topic), spark.readStream.schema(moves.MOVE_SCHEMA).parquet(reported),
                                    account, tables, scratch_dir + "/checkpoint").awaitTermination()
        found = {r.district_id: (r.messages, r.amount) for r in moves.district_totals(spark, tables).collect()}
        assert found == expected(seen, told)
    assert len(found) > 2
