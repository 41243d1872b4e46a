"""Accounts with many different transactions within an hour, watched on the topic.

Every message belongs to a ten-minute slot of its publish time, and a window of
an hour has six slots. A micro-batch first adds its messages to a table of the
ids seen in each slot, then counts again the windows that it has touched, from
the stored slots around them alone. A window's row is raised when it has enough
different transactions and corrected whenever more messages arrive, however
late. Both tables are logs by batch id, so a batch that is run again after a
restart replaces what its first run has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.functions.messages import typed_messages
from kontor.plans.messages import TYPED_MESSAGES_SQL
from kontor.sinks.changelog import ChangeLog
from kontor.sources.tables import shuffling
from kontor.sources.topic import stored_topic_stream
from kontor.streaming.locations import new_run

SLOT = "INTERVAL 10 MINUTES"
BEFORE = "INTERVAL 50 MINUTES"  # how much earlier than a slot its first window starts
WINDOW = "INTERVAL 60 MINUTES"


def seen_log(tables: str) -> ChangeLog:
    """Messages so far of every transaction in every slot."""
    return ChangeLog(f"{tables.rstrip('/')}/seen", ["account_id", "slot", "trans_id"])


def burst_log(tables: str) -> ChangeLog:
    """The windows with many different transactions."""
    return ChangeLog(f"{tables.rstrip('/')}/bursts", ["account_id", "window_start"])


def windows_of(seen: DataFrame) -> DataFrame:
    """Each row of a slot once for every window that the slot is in."""
    return seen.withColumn("window_start", F.explode(F.sequence(F.col("slot") - F.expr(BEFORE), F.col("slot"), F.expr(SLOT))))


def busy_slots(seen: DataFrame, least: int) -> DataFrame:
    """The slots that can be in a window with ``least`` transactions, by the transactions less than an hour around."""
    slots = seen.groupBy("account_id", "slot").agg(F.count(F.lit(1)).alias("transactions"))
    around = Window.partitionBy("account_id").orderBy(F.unix_seconds("slot")).rangeBetween(-50 * 60, 50 * 60)
    return slots.withColumn("near", F.sum("transactions").over(around)).where(F.col("near") >= least).select(
        "account_id", "slot")


def count_batch(batch: DataFrame, batch_id: int, tables: str, least: int) -> None:
    """Add typed messages to the stored slots and write the windows they change."""
    spark, seen = batch.sparkSession, seen_log(tables)
    rows = batch.where("account_id IS NOT NULL AND trans_id IS NOT NULL").select(
        "account_id", F.window("timestamp", "10 minutes").start.alias("slot"), "trans_id").persist()
    try:
        first, last, messages = rows.agg(F.min("slot"), F.max("slot"), F.count(F.lit(1))).first()
        around = F.col("slot").between(F.lit(first) - F.expr(BEFORE), F.lit(last) + F.expr(BEFORE))
        stored = seen.read(spark).where(F.col("batch_id") < batch_id).where(around).count() if batch_id else 0
        with shuffling(spark, messages + stored):
            total = new = rows.groupBy(*seen.keys).agg(F.count(F.lit(1)).alias("messages"))
            if batch_id:
                earlier = seen.current(spark, batch_id - 1).where(around).join(rows, seen.keys, "left_semi")
                total = new.unionByName(earlier).groupBy(*seen.keys).agg(F.sum("messages").alias("messages"))
            seen.write_batch(total, batch_id)
            now = seen.current(spark, batch_id).where(around)
            busy = busy_slots(now, least).persist()
            try:
                crowded = now.join(busy, ["account_id", "slot"], "left_semi").persist()
                try:
                    changed = windows_of(busy.join(rows, ["account_id", "slot"], "left_semi")).select(
                        "account_id", "window_start").distinct()
                    with shuffling(spark, 6 * crowded.count()):
                        burst_log(tables).write_batch(counted(crowded, changed, least), batch_id)
                finally:
                    crowded.unpersist()
            finally:
                busy.unpersist()
    finally:
        rows.unpersist()


def counted(seen: DataFrame, windows: DataFrame, least: int) -> DataFrame:
    """Different transactions and messages of those ``windows`` that have at least ``least`` transactions."""
    rows = windows_of(seen).join(windows, ["account_id", "window_start"], "left_semi")
    # A transaction may be in several slots of a window. Counting it by itself first also spreads a busy account.
    once = rows.groupBy("account_id", "window_start", "trans_id").agg(F.sum("messages").alias("messages"))
    return once.groupBy("account_id", "window_start").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("messages").alias("messages")).where(
        F.col("transactions") >= least).select(
        "account_id", "window_start", (F.col("window_start") + F.expr(WINDOW)).alias("window_end"), "transactions", "messages")


def start_burst_watch(source: DataFrame, tables: str, checkpoint: str, least: int = 5,
                      trigger: str | None = None) -> StreamingQuery:
    """Watch the topic ``source``; without a ``trigger`` interval, only what it holds now.

    Results are in ``burst_log(tables).current(spark)``. Starting again with the
    same ``tables`` and ``checkpoint`` continues where the watch stopped.
    """
    typed = typed_messages(source, keep=("timestamp",), columns=("account_id", "trans_id"))
    writer = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: count_batch(batch, batch_id, tables, least))
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def stream_activity_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Windows of an hour in which an account made at least five different transactions, over the stored topic."""
    run = new_run(spark, "stream_activity_bursts")
    start_burst_watch(stored_topic_stream(spark, root), run, run + "/checkpoint").awaitTermination()
    return burst_log(run).current(spark)


ACTIVITY_BURSTS_SQL = f"""
WITH slots AS (
  SELECT account_id, trans_id, time_bucket(INTERVAL 10 MINUTE, "timestamp") - INTERVAL 10 MINUTE * k AS window_start
  FROM ({TYPED_MESSAGES_SQL}), range(6) r(k) WHERE account_id IS NOT NULL AND trans_id IS NOT NULL)
SELECT account_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
       count(DISTINCT trans_id) AS transactions, count(*) AS messages
FROM slots GROUP BY account_id, window_start HAVING count(DISTINCT trans_id) >= 5
"""
