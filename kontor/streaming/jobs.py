"""Streaming jobs over the transaction topic beyond the four reports.

Append-only outputs (landed messages, enriched messages, alerts, validation
results) use Spark's file sink, whose commit log makes every row land exactly
once across restarts. Keyed, changing outputs (latest balances, de-duplicated
transactions, windowed volumes) keep their state in the checkpointed state
store and append each batch's changed keys to a replay-safe change log whose
current view is the table. Nothing here needs a watermark: a late or
re-delivered message always updates its key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.dates import utc_day
from kontor.functions.messages import typed_messages
from kontor.operators.enrich import account_districts, join_account, join_district
from kontor.plans.messages import TYPED_MESSAGES_SQL
from kontor.plans.quality import DEDUP_COLUMNS, DEDUP_TRANSACTIONS_SQL, judged, read_judged
from kontor.sinks.changelog import ChangeLog
from kontor.sources.tables import read_table
from kontor.sources.topic import stored_topic_stream
from kontor.streaming.locations import new_run

LANDED_COLUMNS = (
    "partition", "offset", "timestamp", "trans_id", "account_id", "transaction_date", "type", "operation",
    "amount", "balance", "k_symbol", "bank", "account", "raw_value",
)


def append_files(frame: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                 available_now: bool = True, trigger: str | None = None):
    """Start an append-only file sink; its commit log makes each row land once."""
    w = frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start(path)


def update_log(frame: DataFrame, log: ChangeLog, checkpoint: str, available_now: bool = True,
               trigger: str | None = None):
    """Start an update-mode query that appends each batch's changed keys to ``log``."""
    w = frame.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.writer())
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stream_topic_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored topic as a stream and land the raw envelope rows, exactly once."""
    run = new_run(spark, "stream_topic_envelope")
    source = stored_topic_stream(spark, root, spread=False)
    _finish(append_files(source, run + "/table", run + "/checkpoint"))
    return spark.read.parquet(run + "/table")


def landed_messages(source: DataFrame) -> DataFrame:
    """Typed messages with their raw text and UTC publish date."""
    t = typed_messages(source, with_raw=True)
    return t.select(*LANDED_COLUMNS, utc_day(F.col("timestamp")).alias("publish_date"))


def stream_land_messages(spark: SparkSession, root: str) -> DataFrame:
    """Land every topic message, typed, in a table partitioned by publish date, exactly once."""
    run = new_run(spark, "stream_land_messages")
    q = append_files(landed_messages(stored_topic_stream(spark, root)), run + "/table", run + "/checkpoint",
                     partition_by=("publish_date",))
    _finish(q)
    return spark.read.parquet(run + "/table").select(*LANDED_COLUMNS)


def enriched_with_district(source: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    """Messages with their account's district and region names (inner matches)."""
    t = typed_messages(source, keep=("partition", "offset"), columns=("trans_id", "account_id", "amount"))
    located = join_account(t, account_districts(account))
    return join_district(located, district).select(
        "partition", "offset", "trans_id", "account_id", "amount", "district_id", "district_name", "region_name"
    )


def stream_enrich_district(spark: SparkSession, root: str) -> DataFrame:
    """Enrich messages with district and region names as they arrive; each row written once."""
    run = new_run(spark, "stream_enrich_district")
    frame = enriched_with_district(stored_topic_stream(spark, root), read_table(spark, root, "account"),
                                   read_table(spark, root, "district"))
    _finish(append_files(frame, run + "/table", run + "/checkpoint"))
    return spark.read.parquet(run + "/table")


def large_message_alerts(source: DataFrame, account: DataFrame, threshold: str = "1000000.00") -> DataFrame:
    """An alert per message (and district of its account) whose amount reaches ``threshold``."""
    t = typed_messages(source, columns=("trans_id", "account_id", "amount")).where(
        F.col("amount") >= F.lit(threshold).cast("decimal(18,2)"))
    return t.join(account_districts(account), "account_id", "left").select(
        "partition", "offset", "timestamp", "trans_id", "account_id", "amount", "district_id"
    )


def stream_large_transaction_alerts(spark: SparkSession, root: str, threshold: str = "1000000.00") -> DataFrame:
    """Append an alert row for each large message; exactly once across restarts."""
    run = new_run(spark, "stream_large_transaction_alerts")
    frame = large_message_alerts(stored_topic_stream(spark, root), read_table(spark, root, "account"), threshold)
    _finish(append_files(frame, run + "/table", run + "/checkpoint"))
    return spark.read.parquet(run + "/table")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route failing messages to a quarantine table and passing ones, typed, to a clean table.

    One query judges each message once and files it under its outcome, so none
    can land in both tables or in neither, even if accounts change meanwhile.
    """
    run = new_run(spark, "stream_quarantine")
    rows = judged(stored_topic_stream(spark, root), read_table(spark, root, "account"))
    _finish(append_files(rows, run + "/table", run + "/checkpoint", partition_by=("outcome",)))
    return read_judged(spark, run + "/table", rows, "quarantine")


def first_deliveries(typed: DataFrame) -> DataFrame:
    """Running earliest message per trans_id (by timestamp, partition, offset)."""
    first = F.min(F.struct("timestamp", "partition", "offset", *DEDUP_COLUMNS))
    agg = typed.where(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(first.alias("m"))
    return agg.select("trans_id", *[F.col("m." + c).alias(c) for c in DEDUP_COLUMNS], F.col("m.timestamp"))


def log_changes(batch: DataFrame, batch_id: int, log: ChangeLog) -> None:
    """Store the rows of a batch whose id is new or whose earliest delivery has changed.

    A message that is delivered again touches its id in the stream's state, but
    brings nothing new, so the log doesn't repeat it.
    """
    if batch_id:
        known = log.current(batch.sparkSession, batch_id - 1)
        same = [batch[c].eqNullSafe(known[c]) for c in batch.columns if c not in log.keys]
        batch = batch.join(known, reduce(and_, same, batch["trans_id"] == known["trans_id"]), "left_anti")
    log.write_batch(batch, batch_id)


def start_dedup(source: DataFrame, run: str, write: Callable[[DataFrame, int], None], available_now: bool = True,
                trigger: str | None = None):
    """Keep the earliest delivery of every trans_id in checkpointed state and pass on what each batch touches."""
    typed = typed_messages(source, columns=("trans_id", *DEDUP_COLUMNS))
    w = (first_deliveries(typed).writeStream.outputMode("update").option("checkpointLocation", run + "/checkpoint")
         .foreachBatch(write))
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def run_dedup(source: DataFrame, run: str, available_now: bool = True, trigger: str | None = None) -> ChangeLog:
    """De-duplicate the topic ``source`` into a table of one row per trans_id, with state and table under ``run``."""
    log = ChangeLog(run + "/dedup", ["trans_id"])
    _finish(start_dedup(source, run, lambda batch, batch_id: log_changes(batch, batch_id, log), available_now, trigger))
    return log


def stream_dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicate the topic by trans_id; the table keeps one row per id, upserted per batch."""
    return run_dedup(stored_topic_stream(spark, root), new_run(spark, "stream_dedup_transactions")).current(spark)


def monthly_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Transactions, amount and known amounts per calendar month, counted ``sign`` times."""
    return rows.groupBy(F.month("transaction_date").alias("transaction_month")).agg(
        (sign * F.count(F.lit(1))).alias("transactions"),
        (sign * F.coalesce(F.sum("amount"), F.lit(0))).cast("decimal(28,2)").alias("amount"),
        (sign * F.count("amount")).alias("amounts"))


def add_changed_months(spark: SparkSession, batch_id: int, dedup: ChangeLog, report: ChangeLog) -> None:
    """Bring the stored monthly sums up to date with the ids that a batch has added or changed."""
    new = dedup.read(spark).where(F.col("batch_id") == batch_id)
    rows = monthly_sums(new)
    if batch_id:
        replaced = dedup.current(spark, batch_id - 1).join(new.select("trans_id"), "trans_id", "left_semi")
        rows = rows.unionByName(monthly_sums(replaced, -1)).unionByName(report.current(spark, batch_id - 1))
    report.write_batch(rows.groupBy("transaction_month").agg(
        F.sum("transactions").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("amounts").alias("amounts")), batch_id)


def run_dedup_monthly(spark: SparkSession, source: DataFrame, run: str, available_now: bool = True,
                      trigger: str | None = None) -> DataFrame:
    """Exactly-once monthly report over the topic ``source``, with state and tables under ``run``.

    Each micro-batch logs the ids it adds or changes, takes what these gave to
    the report before out of the stored sums and adds what they give now.
    """
    dedup, report = ChangeLog(run + "/dedup", ["trans_id"]), ChangeLog(run + "/report", ["transaction_month"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, batch_id, dedup)
        add_changed_months(spark, batch_id, dedup, report)

    _finish(start_dedup(source, run, write, available_now, trigger))
    return report.current(spark).where("transactions > 0").select(
        "transaction_month", "transactions", F.when(F.col("amounts") > 0, F.col("amount").cast("double")).alias("amount"))


def stream_dedup_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and amount counting each trans_id once, kept up to date from the topic."""
    return run_dedup_monthly(spark, stored_topic_stream(spark, root), new_run(spark, "stream_dedup_monthly_trend"))


def window_account_counts(typed: DataFrame, minutes: int = 10) -> DataFrame:
    """Running messages and amount per (publish-time window, account)."""
    return typed.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w"), "account_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("amount").alias("amount"), F.count("amount").alias("amounts")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "account_id",
             "messages", "amount", "amounts")


def windows_from_accounts(current: DataFrame) -> DataFrame:
    """Per-window totals from the current per-(window, account) rows."""
    agg = current.groupBy("window_start", "window_end").agg(
        F.sum("messages").alias("messages"), F.sum("amount").alias("amount"), F.sum("amounts").alias("amounts"),
        F.count("account_id").alias("accounts"),
    )
    return agg.select("window_start", "window_end", "messages",
                      F.when(F.col("amounts") > 0, F.col("amount").cast("double")).alias("amount"), "accounts")


def stream_windowed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages, amount and distinct accounts per ten-minute publish window; late stamps count in their window."""
    run = new_run(spark, "stream_windowed_volume")
    log = ChangeLog(run + "/table", ["window_start", "window_end", "account_id"])
    _finish(update_log(window_account_counts(typed_messages(stored_topic_stream(spark, root), keep=("timestamp",),
                                                            columns=("account_id", "amount"))), log,
                       run + "/checkpoint"))
    return windows_from_accounts(log.current(spark))


def day_account_counts(typed: DataFrame) -> DataFrame:
    """Running messages per (UTC publish day, account)."""
    return typed.groupBy(utc_day(F.col("timestamp")).alias("publish_day"), "account_id").agg(
        F.count(F.lit(1)).alias("messages")
    )


def days_from_accounts(current: DataFrame) -> DataFrame:
    agg = current.groupBy("publish_day").agg(
        F.sum("messages").alias("messages"),
        F.count("account_id").alias("accounts"),
        F.max(F.when(F.col("account_id").isNotNull(), F.col("messages"))).alias("hot"),
    )
    return agg.select("publish_day", "messages", "accounts", (F.col("hot") / F.col("messages")).alias("hot_share"))


def stream_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts, messages and the busiest account's share per UTC publish day."""
    run = new_run(spark, "stream_daily_active_accounts")
    log = ChangeLog(run + "/table", ["publish_day", "account_id"])
    _finish(update_log(day_account_counts(typed_messages(stored_topic_stream(spark, root), keep=("timestamp",),
                                                         columns=("account_id",))), log,
                       run + "/checkpoint"))
    return days_from_accounts(log.current(spark))


def latest_balances(typed: DataFrame) -> DataFrame:
    """Running latest booking per account: latest date, then higher trans_id, later stamp, partition, offset."""
    rows = typed.where(
        F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("balance").isNotNull()
    )
    latest = F.max(F.struct("transaction_date", "trans_id", "timestamp", "partition", "offset", "balance"))
    return rows.groupBy("account_id").agg(latest.alias("m")).select(
        "account_id", F.col("m.transaction_date").alias("transaction_date"), F.col("m.trans_id").alias("trans_id"),
        F.col("m.balance").alias("balance"),
    )


def stream_account_balance(spark: SparkSession, root: str) -> DataFrame:
    """Keep each account's latest reported balance, upserted per batch into a balance table."""
    run = new_run(spark, "stream_account_balance")
    log = ChangeLog(run + "/table", ["account_id"])
    typed = typed_messages(stored_topic_stream(spark, root),
                           columns=("account_id", "transaction_date", "trans_id", "balance"))
    _finish(update_log(latest_balances(typed), log, run + "/checkpoint"))
    return log.current(spark)


# The same results stated in SQL over the stored topic and dimension tables.
TOPIC_ENVELOPE_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType FROM trans_messages
"""

LANDED_MESSAGES_SQL = f"""
SELECT {", ".join('"' + c + '"' for c in LANDED_COLUMNS)} FROM ({TYPED_MESSAGES_SQL})
"""

LARGE_MESSAGE_ALERTS_SQL = f"""
SELECT t."partition", t."offset", t."timestamp", t.trans_id, t.account_id, t.amount, a.district_id
FROM ({TYPED_MESSAGES_SQL}) t LEFT JOIN (SELECT DISTINCT account_id, district_id FROM account) a
  ON t.account_id = a.account_id
WHERE t.amount >= 1000000.00
"""

FIRST_DELIVERIES_SQL = f"""
SELECT trans_id, account_id, transaction_date, type, operation, amount, balance, k_symbol, bank, account, "timestamp"
FROM ({DEDUP_TRANSACTIONS_SQL})
"""

DEDUP_MONTHLY_TREND_SQL = f"""
SELECT month(transaction_date)::INTEGER AS transaction_month, count(*) AS transactions,
       CAST(sum(amount) AS DOUBLE) AS amount
FROM ({DEDUP_TRANSACTIONS_SQL}) GROUP BY 1
"""

WINDOWED_VOLUME_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp") + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages, CAST(sum(amount) AS DOUBLE) AS amount, count(DISTINCT account_id) AS accounts
FROM ({TYPED_MESSAGES_SQL}) GROUP BY 1, 2
"""

DAILY_ACTIVE_ACCOUNTS_SQL = f"""
WITH t AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS publish_day, account_id FROM ({TYPED_MESSAGES_SQL})),
per AS (SELECT publish_day, account_id, count(*) AS n FROM t GROUP BY 1, 2)
SELECT publish_day, sum(n)::BIGINT AS messages, count(account_id) AS accounts,
       max(CASE WHEN account_id IS NOT NULL THEN n END) / sum(n) AS hot_share
FROM per GROUP BY 1
"""

ACCOUNT_BALANCE_SQL = f"""
SELECT account_id, transaction_date, trans_id, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_date DESC, trans_id DESC,
                               "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({TYPED_MESSAGES_SQL})
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND balance IS NOT NULL) WHERE rn = 1
"""
