"""The burst watch over a topic that arrives in parts, with late and repeated messages and a restart."""

from __future__ import annotations

import datetime as dt

from kontor.sources import tables
from kontor.sources.topic import file_topic_stream
from kontor.streaming import bursts
from tests.oracle import assert_same, duck
from tests.small_tables import MIDNIGHT, write_topic


def message(minute, account, trans):
    return minute * 60, f'{{"trans_id":{trans},"account_id":{account}}}'


FIRST = [message(5, 1, 1), message(15, 1, 2), message(15, 1, 2), message(59, 1, 3), message(60, 2, 9)]
LATE = [message(30, 1, 4), message(69, 1, 1), message(20, 2, 9), (70, "not json"), (70, '{"account_id":1}')]


def expected(messages, least=3):
    """Counted window by window."""
    found = {}
    for start in range(-50, 130, 10):
        for account in (1, 2):
            inside = [t for s, t in messages if start * 60 <= s < start * 60 + 3600 and f'"account_id":{account}}}' in t and "trans" in t]
            if len(set(inside)) >= least:
                found[account, MIDNIGHT + dt.timedelta(minutes=start)] = (len(set(inside)), len(inside))
    return found


def test_windows_are_raised_and_corrected(spark, scratch_dir):
    topic, tables = scratch_dir + "/topic", scratch_dir + "/tables"
    for name, messages in (("a", FIRST), ("b", LATE)):
        write_topic(topic, name + ".parquet", messages, 0 if name == "a" else 100)
        # Each turn starts the watch again from its checkpoint.
        bursts.start_burst_watch(file_topic_stream(spark, topic), tables, scratch_dir + "/checkpoint", least=3).awaitTermination()
        found = {(r.account_id, r.window_start.astimezone(dt.timezone.utc)): (r.transactions, r.messages)
                 for r in bursts.burst_log(tables).current(spark).collect()}
        assert found == expected(FIRST if name == "a" else FIRST + LATE)
        assert found
    # Running the last batch again, as after a crash, changes nothing.
    from kontor.functions.messages import typed_messages

    batch = typed_messages(spark.read.parquet(topic + "/b.parquet"), keep=("timestamp",), columns=("account_id", "trans_id"))
    bursts.count_batch(batch, 1, tables, 3)
    assert {(r.transactions, r.messages) for r in bursts.burst_log(tables).current(spark).collect()} == set(found.values())


def test_stored_topic_matches_sql(spark, root):
    assert_same(bursts.stream_activity_bursts(spark, root), duck(root), bursts.ACTIVITY_BURSTS_SQL)


def test_only_crowded_slots_are_counted_by_window(spark):
    def at(minute):
        return MIDNIGHT + dt.timedelta(minutes=minute)

    # Account 1 has three transactions within an hour, with a slot that is too far off; account 2 never has.
    seen = spark.createDataFrame(
        [(1, at(0), 1, 1), (1, at(20), 2, 5), (1, at(50), 3, 1), (1, at(110), 4, 1), (2, at(0), 5, 9), (2, at(60), 6, 9)],
        "account_id long, slot timestamp, trans_id long, messages long")
    found = {(r.account_id, r.slot.astimezone(dt.timezone.utc)) for r in bursts.busy_slots(seen, 3).collect()}
    assert found == {(1, at(0)), (1, at(20)), (1, at(50))}


def test_shuffles_get_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with tables.shuffling(spark, 1_001):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "101"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
