"""Data-quality jobs over the transaction topic and the transaction file.

Validation, duplicate deliveries, unknown accounts, late publish stamps,
balance continuity, and sketches of the topic (distinct accounts, amount
quantiles, heavy hitters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.messages import typed_messages
from kontor.functions.validation import failure_reason
from kontor.operators.joins import join_small
from kontor.operators.ledger import dated_bookings
from kontor.operators.sketches import frequent_items
from kontor.plans.ledger import BOOKED_SQL
from kontor.plans.messages import TYPED_MESSAGES_SQL
from kontor.sources.tables import read_messages, read_table
from kontor.streaming.locations import new_run

# Messages per block of offsets in the late-stamp scan.
OFFSET_BLOCK = 1 << 16


def validated(messages: DataFrame, account: DataFrame) -> DataFrame:
    """Typed messages with ``raw_value`` and ``reason`` (null for a passing message)."""
    typed = typed_messages(messages, with_raw=True, with_validity=True)
    known = account.select("account_id").distinct().withColumn("known", F.lit(True))
    joined = join_small(typed, known, "account_id", "left")
    return joined.withColumn("reason", failure_reason(F.col("known"))).drop("known")


def judged(messages: DataFrame, account: DataFrame) -> DataFrame:
    """Validated messages with their ``outcome``: ``clean`` or ``quarantine``."""
    passed = F.col("reason").isNull()
    return validated(messages, account).drop("is_object").withColumn(
        "outcome", F.when(passed, "clean").otherwise("quarantine"))


def read_judged(spark: SparkSession, path: str, like: DataFrame, outcome: str) -> DataFrame:
    """One of the two tables that judged messages are stored as; ``like`` has their columns."""
    stored = spark.read.schema(like.schema).parquet(path).where(F.col("outcome") == outcome)
    return stored.select("partition", "offset", "reason", "raw_value") if outcome == "quarantine" else stored.drop("reason", "outcome")


def split_validated(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Store all messages under ``path``, passing and failing ones apart; return both tables.

    Each message is parsed and judged once, and one write puts it in one of the
    two folders, ``outcome=clean`` (typed) or ``outcome=quarantine``.
    """
    rows = judged(read_messages(spark, root), read_table(spark, root, "account"))
    rows.write.partitionBy("outcome").parquet(path)
    return read_judged(spark, path, rows, "clean"), read_judged(spark, path, rows, "quarantine")


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Store passing and failing messages apart and return the failing ones, with the first failed rule and raw text."""
    return split_validated(spark, root, new_run(spark, "quarantine_messages"))[1]


VALIDATED_SQL = f"""
SELECT *, CASE WHEN NOT is_object THEN 'not_json' WHEN trans_id IS NULL THEN 'no_trans_id'
               WHEN account_id IS NULL THEN 'no_account_id' WHEN transaction_date IS NULL THEN 'bad_date'
               WHEN amount IS NULL THEN 'bad_amount'
               WHEN account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
               THEN 'unknown_account' END AS reason
FROM ({TYPED_MESSAGES_SQL})
"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT "partition", "offset", reason, raw_value FROM ({VALIDATED_SQL}) WHERE reason IS NOT NULL
"""


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per validation outcome and their share of all messages."""
    v = validated(read_messages(spark, root), read_table(spark, root, "account"))
    per = v.groupBy(F.coalesce("reason", F.lit("valid")).alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    return per.select("outcome", "messages", (F.col("messages") / total).alias("share"))


VALIDATION_SUMMARY_SQL = f"""
SELECT coalesce(reason, 'valid') AS outcome, count(*) AS messages,
       count(*) / (SELECT count(*) FROM trans_messages) AS share
FROM ({VALIDATED_SQL}) GROUP BY 1
"""


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per trans_id from its earliest delivery, with the number of deliveries."""
    return dedup_typed(typed_messages(read_messages(spark, root), columns=("trans_id", *DEDUP_COLUMNS)))


DEDUP_COLUMNS = ("account_id", "transaction_date", "type", "operation", "amount", "balance", "k_symbol", "bank",
                 "account")


def dedup_typed(typed: DataFrame) -> DataFrame:
    """Earliest message per trans_id (by timestamp, then partition, then offset).

    A hash aggregate with partial aggregation: repeated draws of one
    transaction collapse on the map side before the shuffle.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", *DEDUP_COLUMNS))
    agg = typed.where(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(
        first.alias("m"), F.count(F.lit(1)).alias("deliveries")
    )
    return agg.select("trans_id", *[F.col("m." + c).alias(c) for c in DEDUP_COLUMNS], F.col("m.timestamp"),
                      "deliveries")


DEDUP_TRANSACTIONS_SQL = f"""
SELECT trans_id, account_id, transaction_date, type, operation, amount, balance, k_symbol, bank, account,
       "timestamp", deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY trans_id) AS deliveries
  FROM ({TYPED_MESSAGES_SQL}) WHERE trans_id IS NOT NULL) WHERE rn = 1
"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Transactions delivered more than once: how often, over what span, in how many encodings."""
    t = typed_messages(read_messages(spark, root), keep=("timestamp",), with_raw=True, columns=("trans_id",)).where(
        F.col("trans_id").isNotNull())
    return (
        t.groupBy("trans_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.countDistinct("raw_value").alias("distinct_payloads"),
        )
        .where(F.col("deliveries") >= 2)
    )


DUPLICATE_DELIVERIES_SQL = f"""
SELECT trans_id, count(*) AS deliveries, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT raw_value) AS distinct_payloads
FROM ({TYPED_MESSAGES_SQL}) WHERE trans_id IS NOT NULL GROUP BY trans_id HAVING count(*) >= 2
"""


def unknown_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages per account_id missing from the account table."""
    t = typed_messages(read_messages(spark, root), keep=("timestamp",), columns=("account_id", "amount")).where(
        F.col("account_id").isNotNull())
    known = read_table(spark, root, "account").select("account_id").distinct()
    unknown = t.join(known, "account_id", "left_anti")
    return unknown.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("amount").cast("double").alias("amount"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


UNKNOWN_ACCOUNT_ACTIVITY_SQL = f"""
SELECT account_id, count(*) AS messages, CAST(sum(amount) AS DOUBLE) AS amount,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({TYPED_MESSAGES_SQL}) t
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account a WHERE a.account_id = t.account_id)
GROUP BY account_id
"""


def late_messages(spark: SparkSession, root: str, tolerance_seconds: float = 60.0,
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages stamped more than ``tolerance_seconds`` before an earlier message of their partition.

    The running maximum of publish times along each partition is a segmented
    scan: offsets are cut into blocks, each block's maximum is taken, earlier
    blocks are combined over the (few) block rows, and the scan inside a block
    runs in its own window partition. A topic partition therefore spreads over
    as many tasks as it has blocks.
    """
    m = read_messages(spark, root).select(
        "topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("blk")
    )
    keys = ["topic", "partition"]
    block_max = m.groupBy(*keys, "blk").agg(F.max("timestamp").alias("bmax"))
    earlier = block_max.withColumn(
        "before_blk",
        F.max("bmax").over(Window.partitionBy(*keys).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*keys, "blk", "before_blk")
    inside = Window.partitionBy(*keys, "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = m.withColumn("in_blk", F.max("timestamp").over(inside)).join(earlier, [*keys, "blk"])
    prior = F.greatest("in_blk", "before_blk")
    lateness = (F.unix_micros(prior) - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        scanned.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > tolerance_seconds)
        .select("topic", "partition", "offset", "timestamp", "lateness_seconds")
    )


LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", lateness_seconds FROM (
  SELECT *, (epoch_us(prior) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM trans_messages))
WHERE lateness_seconds > 60
"""


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose balance does not continue the account's previous balance.

    Rows are ordered per account by (booking date, trans_id). The previous row
    is found inside the same (account, day) window, or, for a day's first row,
    from the last row of the account's previous active day, which comes from
    a per-day summary; no window ever spans an account's whole history.
    """
    rows = (
        dated_bookings(read_table(spark, root, "trans"), "account_id", "type", "amount", "balance")
        .where(F.col("amount").isNotNull())
    )
    day = Window.partitionBy("account_id", "booking_date").orderBy("trans_id")
    in_day = rows.withColumn("prev_in_day", F.lag("balance").over(day)).withColumn("pos", F.row_number().over(day))
    last_of_day = rows.groupBy("account_id", "booking_date").agg(
        F.max(F.struct("trans_id", "balance")).alias("last")
    )
    prev_day = last_of_day.select(
        "account_id",
        "booking_date",
        F.lag("last.balance").over(Window.partitionBy("account_id").orderBy("booking_date")).alias("prev_day"),
    )
    joined = in_day.join(prev_day, ["account_id", "booking_date"])
    prev = F.when(F.col("pos") > 1, F.col("prev_in_day")).otherwise(F.col("prev_day"))
    has_prev = (F.col("pos") > 1) | F.col("prev_day").isNotNull()
    expected = (
        F.when(F.col("type") == "CREDIT", prev + F.col("amount"))
        .when(F.col("type") == "DEBIT", prev - F.col("amount"))
        .cast("decimal(18,2)")
    )
    out = joined.where(has_prev).withColumn("expected_balance", expected)
    return out.where(
        F.col("expected_balance").isNull() | (F.col("expected_balance") != F.col("balance"))
    ).select(
        "trans_id",
        "account_id",
        "balance",
        "expected_balance",
        (F.col("balance") - F.col("expected_balance")).cast("decimal(18,2)").alias("difference"),
    )


BALANCE_RECONCILIATION_SQL = f"""
SELECT trans_id, account_id, balance, expected_balance,
       CAST(balance - expected_balance AS DECIMAL(18,2)) AS difference FROM (
  SELECT *, CAST(CASE WHEN type = 'CREDIT' THEN prev + amount WHEN type = 'DEBIT' THEN prev - amount END
                 AS DECIMAL(18,2)) AS expected_balance
  FROM (SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY booking_date, trans_id) AS prev,
               row_number() OVER (PARTITION BY account_id ORDER BY booking_date, trans_id) AS pos
        FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL AND amount IS NOT NULL))
WHERE pos > 1 AND (expected_balance IS NULL OR expected_balance <> balance)
"""


def approx_distinct_accounts_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts (HyperLogLog++) and exact messages per booking year and month."""
    t = typed_messages(read_messages(spark, root), keep=(),
                       columns=("account_id", "transaction_date", "transaction_year", "transaction_month")).where(
        F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    return t.groupBy("transaction_year", "transaction_month").agg(
        F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
        F.count(F.lit(1)).alias("messages"),
    )


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message amount per operation.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most 1 / ``accuracy``.
    """
    t = typed_messages(read_messages(spark, root), keep=(), columns=("operation", "amount")).where(
        F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = t.groupBy("operation").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("operation", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_accounts(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``support`` of all messages, found with a frequent-items sketch.

    Estimates are at most 3.5% of ``support`` off the true counts, and the cut lies
    5% below ``support``: every account that reaches it is reported, and none
    with less than nine tenths of it.
    """
    t = typed_messages(read_messages(spark, root), keep=(), columns=("account_id",))
    found = frequent_items(t, "account_id", most=int(2 / support), tracked=int(100 / support))
    cut = F.col("total") * F.lit(0.95 * support)
    return found.where(F.col("count") >= cut).select(
        F.col("item").alias("account_id"),
        F.col("count").alias("approx_messages"),
        (F.col("count") / F.col("total")).alias("share"),
    )
