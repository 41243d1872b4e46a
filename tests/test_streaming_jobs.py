"""Streaming jobs: final tables equal the same results stated in SQL, across batches and restarts."""

from __future__ import annotations

import os

import pytest
from kontor.plans.quality import QUARANTINE_MESSAGES_SQL
from kontor.sinks.changelog import ChangeLog
from kontor.sources.topic import file_topic_stream
from kontor.streaming import jobs
from tests.oracle import assert_same, duck
from tests.small_tables import write_topic
from tests.test_streaming_reports import split_topic


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def _pieces(root, scratch_dir, n):
    topic, staging = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    return topic, split_topic(root, staging, n)


def test_dedup_monthly_across_batches_and_restart(spark, root, con, scratch_dir):
    topic, paths = _pieces(root, scratch_dir, 6)
    run = os.path.join(scratch_dir, "run")
    # Later pieces are published first, so earlier-stamped deliveries arrive late.
    for group in (paths[3:], paths[:3]):
        for p in group:
            os.link(p, os.path.join(topic, os.path.basename(p)))
        src = file_topic_stream(spark, topic, max_files_per_trigger=1)
        got = jobs.run_dedup_monthly(spark, src, run)
    assert_same(got, con, jobs.DEDUP_MONTHLY_TREND_SQL)


def test_redelivered_messages_are_not_logged_again(spark, scratch_dir):
    topic = scratch_dir + "/topic"
    first = [(5, '{"trans_id":1,"amount":1}'), (6, '{"trans_id":2}'), (7, '{"trans_id":1,"amount":2}')]
    write_topic(topic, "a.parquet", first)
    jobs.run_dedup(file_topic_stream(spark, topic), scratch_dir + "/run")
    for name, messages, logged in (
            ("b", first, 2),  # everything again, with later offsets
            ("c", [(4, '{"trans_id":2,"amount":3}'), (9, '{"trans_id":3}')], 4)):  # an earlier delivery and a new id
        write_topic(topic, name + ".parquet", messages, 100 * ord(name))
        log = jobs.run_dedup(file_topic_stream(spark, topic), scratch_dir + "/run")
        assert log.read(spark).count() == logged
    assert {r.trans_id: r.amount for r in log.current(spark).collect()} == {1: 1, 2: 3, 3: None}


def test_file_sink_lands_each_message_once_across_restart(spark, root, con, scratch_dir):
    topic, paths = _pieces(root, scratch_dir, 4)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    for group in (paths[:2], paths[2:]):
        for p in group:
            os.link(p, os.path.join(topic, os.path.basename(p)))
        src = file_topic_stream(spark, topic, max_files_per_trigger=1)
        jobs._finish(jobs.append_files(jobs.landed_messages(src), table, ck, partition_by=("publish_date",)))
    # Running again with nothing new adds nothing.
    jobs._finish(jobs.append_files(jobs.landed_messages(file_topic_stream(spark, topic)), table, ck,
                                   partition_by=("publish_date",)))
    landed = spark.read.parquet(table).select(*jobs.LANDED_COLUMNS)
    assert_same(landed, con, jobs.LANDED_MESSAGES_SQL)


def test_windowed_volume_across_batches(spark, root, con, scratch_dir):
    topic, paths = _pieces(root, scratch_dir, 3)
    for p in reversed(paths):
        os.link(p, os.path.join(topic, os.path.basename(p)))
    log = ChangeLog(os.path.join(scratch_dir, "log"), ["window_start", "window_end", "account_id"])
    src = file_topic_stream(spark, topic, max_files_per_trigger=1)
    jobs._finish(jobs.update_log(jobs.window_account_counts(jobs.typed_messages(src)), log,
                                 os.path.join(scratch_dir, "ck")))
    assert_same(jobs.windows_from_accounts(log.current(spark)), con, jobs.WINDOWED_VOLUME_SQL)


@pytest.mark.parametrize("name,frame,keys,view,sql", [
    ("account_balance", lambda t: jobs.latest_balances(t), ["account_id"], lambda d: d, jobs.ACCOUNT_BALANCE_SQL),
    ("first_deliveries", lambda t: jobs.first_deliveries(t), ["trans_id"], lambda d: d, jobs.FIRST_DELIVERIES_SQL),
    ("daily_active", lambda t: jobs.day_account_counts(t), ["publish_day", "account_id"], jobs.days_from_accounts,
     jobs.DAILY_ACTIVE_ACCOUNTS_SQL),
])
def test_keyed_streams_ignore_arrival_order_and_restarts(spark, root, con, scratch_dir, name, frame, keys, view, sql):
    topic, paths = _pieces(root, scratch_dir, 4)
    log = ChangeLog(os.path.join(scratch_dir, "log"), keys)
    ck = os.path.join(scratch_dir, "ck")
    # The newest pieces arrive first; a restart picks up the older ones.
    for group in (paths[2:], paths[:2]):
        for p in group:
            os.link(p, os.path.join(topic, os.path.basename(p)))
        src = file_topic_stream(spark, topic, max_files_per_trigger=1)
        jobs._finish(jobs.update_log(frame(jobs.typed_messages(src)), log, ck))
    assert_same(view(log.current(spark)), con, sql)
