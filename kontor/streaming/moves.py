"""Live totals per branch district while accounts move.

A message counts in the district its account belonged to when it was published.
Moves come as a stream of their own, often long after the messages they concern.
One query reads both streams. Each micro-batch places its messages by the moves
known so far; for each account with a new move it also takes back what earlier
messages gave to the district they were placed in, and gives it to the right one.
All tables are logs by batch id, so a batch that is run again after a restart
replaces what its first run has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.functions.messages import typed_messages
from kontor.sinks.changelog import ChangeLog

# An account, the district it moves to, and the first moment it belongs there.
MOVE_SCHEMA = "account_id long, district_id long, moved_at timestamp"
SUM = "decimal(28,2)"


def volume_log(tables: str) -> ChangeLog:
    """Messages of each account at each moment, as every batch brought them."""
    return ChangeLog(f"{tables.rstrip('/')}/volumes", ["account_id", "timestamp"])


def move_log(tables: str) -> ChangeLog:
    """The moves reported in each batch."""
    return ChangeLog(f"{tables.rstrip('/')}/moves", ["account_id", "moved_at"])


def total_log(tables: str) -> ChangeLog:
    """The running totals per district."""
    return ChangeLog(f"{tables.rstrip('/')}/totals", ["district_id"])


def first_districts(account: DataFrame) -> DataFrame:
    """Every account's first district: the smallest known one among its rows."""
    return account.groupBy("account_id").agg(F.min("district_id").alias("district_id")).where(
        "account_id IS NOT NULL AND district_id IS NOT NULL")


def stays(first: DataFrame, moves: DataFrame) -> DataFrame:
    """Where each account was and when: rows with ``since`` (null: always) and ``until`` (null: still there).

    Of several moves of one account at the same moment, the one to the largest
    district_id counts, in whatever order they were reported.
    """
    known = moves.join(first, "account_id", "left_semi").groupBy("account_id", F.col("moved_at").alias("since")).agg(
        F.max("district_id").alias("district_id"))
    places = first.withColumn("since", F.lit(None).cast("timestamp")).unionByName(known)
    order = Window.partitionBy("account_id").orderBy(F.col("since").asc_nulls_first())
    return places.withColumn("until", F.lead("since").over(order))


def placed(volumes: DataFrame, places: DataFrame, sign: int = 1) -> DataFrame:
    """Messages and amount per district, counted ``sign`` times; unknown accounts drop out."""
    at = F.col("timestamp")
    inside = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
    return volumes.join(places.withColumnRenamed("account_id", "placed_id"),
                        (F.col("account_id") == F.col("placed_id")) & inside).groupBy("district_id").agg(
        (sign * F.sum("messages")).alias("messages"), (sign * F.sum("amount")).cast(SUM).alias("amount"))


def count_batch(batch: DataFrame, batch_id: int, tables: str, account: DataFrame) -> None:
    """Add messages and moves to the stored totals."""
    spark = batch.sparkSession
    volumes, moves, totals = volume_log(tables), move_log(tables), total_log(tables)
    message = F.col("moved_at").isNull()
    volumes.write_batch(batch.where(message & F.col("account_id").isNotNull()).groupBy("account_id", "timestamp").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM).alias("amount")), batch_id)
    moves.write_batch(batch.where(~message & F.col("district_id").isNotNull()).select(
        "account_id", "district_id", "moved_at").distinct(), batch_id)

    first = first_districts(account)
    reported = moves.read(spark).where(F.col("batch_id") <= batch_id)
    now = stays(first, reported)
    stored = volumes.read(spark)
    changes = [placed(stored.where(F.col("batch_id") == batch_id), now)]
    if batch_id:
        new = reported.where(F.col("batch_id") == batch_id)
        since = new.agg(F.min("moved_at")).first()[0]
        if since is not None:
            # Only messages after the earliest new move can be in another district now.
            earlier = stored.where((F.col("batch_id") < batch_id) & (F.col("timestamp") >= F.lit(since))).join(
                new.select("account_id").distinct(), "account_id", "left_semi")
            before = stays(first, reported.where(F.col("batch_id") < batch_id))
            changes += [placed(earlier, before, -1), placed(earlier, now)]
        changes.append(totals.current(spark, batch_id - 1))
    rows = changes[0]
    for more in changes[1:]:
        rows = rows.unionByName(more)
    totals.write_batch(rows.groupBy("district_id").agg(
        F.sum("messages").alias("messages"), F.sum("amount").cast(SUM).alias("amount")), batch_id)


def start_district_totals(messages: DataFrame, moves: DataFrame, account: DataFrame, tables: str, checkpoint: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Keep totals from the topic ``messages`` and the stream ``moves``; without a ``trigger``, from what they hold now.

    ``account`` gives the first districts and has to stay as it is while moves
    are reported. Starting again with the same ``tables`` and ``checkpoint``
    continues where the job stopped.
    """
    typed = typed_messages(messages, keep=("timestamp",), columns=("account_id", "amount"))
    known = moves.where("account_id IS NOT NULL AND moved_at IS NOT NULL")
    both = typed.unionByName(known, allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: count_batch(batch, batch_id, tables, account))
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def district_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The current totals of every district with messages."""
    return total_log(tables).current(spark).where("messages > 0")
