"""The streaming job: four running reports over the transaction topic.

Each report is its own streaming query with its own checkpoint and trigger,
all declared over one source definition. A query aggregates typed messages in
update mode and hands every micro-batch (the keys it touched, with their
cumulative values) to a replay-safe change log. Restarting from the
checkpoints continues the totals; a replayed batch rewrites only its own
batch folder; a failure of any query stops the others and is raised.

The demographic report needs two aggregations, one per district and one per
group. Its query reduces every micro-batch by itself and adds the result to the
sums in the report's own log, which continue after a restart.

Over a stored topic, the messages are decoded once into typed files, which all
four queries then read as their stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from kontor.functions.messages import typed_messages
from kontor.operators import reports as ops
from kontor.operators.enrich import pair_mean
from kontor.plans.messages import MONTHLY_TREND_SQL, OPS_TOTALS_SQL, TRANS_BY_AGE_GENDER_SQL, YEARLY_TREND_SQL
from kontor.sinks.changelog import ChangeLog
from kontor.sinks.versions import current_version, read_current
from kontor.sources.tables import read_table
from kontor.sources.topic import file_topic_stream, kafka_topic_stream, stored_topic_stream
from kontor.streaming.jobs import append_files
from kontor.streaming.locations import new_run

# Refresh of each report: every 10 seconds for the trend and demographic
# reports, as soon as data arrives (no trigger) for operation totals.
REFRESH: dict[str, str | None] = {
    "monthly_trend": "10 seconds",
    "yearly_trend": "10 seconds",
    "trans_by_age_gender": "10 seconds",
    "ops_totals": None,
}

# State partitions of each report query. The reports have few keys (months,
# years, operations, demographic groups) and aggregate partially before the
# shuffle, so a few state partitions serve any input volume; the number is
# fixed by the checkpoint at the first start.
STATE_PARTITIONS = 4

REPORT_KEYS: dict[str, tuple[str, ...]] = {
    "monthly_trend": ("transaction_month",),
    "yearly_trend": ("transaction_year",),
    "trans_by_age_gender": ("age_levels", "gender"),
    "ops_totals": ("operation",),
}


@dataclass(frozen=True)
class Locations:
    """Report tables and checkpoints of one deployment of the job."""

    tables: str
    checkpoints: str

    def log(self, report: str) -> ChangeLog:
        return ChangeLog(f"{self.tables.rstrip('/')}/{report}", REPORT_KEYS[report])

    def checkpoint(self, report: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{report}"


# Typed columns each report reads; only their JSON fields are parsed.
REPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "monthly_trend": ("trans_id", "transaction_month", "amount"),
    "yearly_trend": ("trans_id", "transaction_year", "amount"),
    "trans_by_age_gender": ("account_id", "amount"),
    "ops_totals": ("operation", "amount"),
}

# Typed columns behind those of all reports. Months and years are taken from the date
# later: the JVM doesn't compile a task's code when its decoding gets too long.
LANDED_COLUMNS = ("trans_id", "account_id", "transaction_date", "operation", "amount")


def report_frame(report: str, source: DataFrame, account_salts: int = 1, is_typed: bool = False) -> DataFrame:
    """The running aggregate behind one report, over the topic ``source``; typed messages for the demographic one."""
    keep = ("partition", "offset") if account_salts > 1 else ()
    columns = REPORT_COLUMNS[report]
    typed = source.select(*columns) if is_typed else typed_messages(source, keep=keep, columns=columns)
    if report == "monthly_trend":
        return ops.monthly_trend(typed)
    if report == "yearly_trend":
        return ops.yearly_trend(typed)
    if report == "ops_totals":
        return ops.ops_totals(typed)
    if report == "trans_by_age_gender":
        return typed
    raise ValueError(f"unknown report {report!r}")


def add_age_gender(batch: DataFrame, batch_id: int, log: ChangeLog, account: DataFrame, client: DataFrame,
                   account_salts: int = 1) -> None:
    """Add a batch of typed messages to the sums of the demographic report and log the groups it touches."""
    sums = ops.age_gender_sums(batch, account, client, account_salts).withColumn("touched", F.lit(True))
    if batch_id:
        known = log.current(batch.sparkSession, batch_id - 1).select(*log.keys, "sw", "cw", F.lit(False).alias("touched"))
        sums = sums.unionByName(known).groupBy(*log.keys).agg(
            F.sum("sw").alias("sw"), F.sum("cw").alias("cw"), F.max("touched").alias("touched")).where("touched")
    log.write_batch(sums.select(*log.keys, pair_mean().alias("avg_transactions"), "sw", "cw"), batch_id)


def start_reports(
    spark: SparkSession,
    source: DataFrame,
    account: DataFrame,
    client: DataFrame,
    where: Locations,
    reports: Iterable[str] = tuple(REFRESH),
    triggers: Mapping[str, str | None] | None = None,
    available_now: bool = False,
    account_salts: int = 1,
    state_partitions: int | None = STATE_PARTITIONS,
    is_typed: bool = False,
) -> dict[str, StreamingQuery]:
    """Start one streaming query per report over the topic ``source``.

    ``account`` and ``client`` are static tables, read again by each
    micro-batch. ``available_now`` processes what is in the source and stops,
    for bounded runs; otherwise each report keeps its refresh trigger.
    ``account_salts`` > 1 spreads each account's messages over that many
    tasks in the demographic report's account join (for account tables too
    large to broadcast, where one busy account would otherwise sit in one
    task of every micro-batch). ``is_typed`` says that ``source`` has typed
    messages, as ``land_typed`` returns them, instead of the topic's own; these aren't salted.
    """
    if is_typed and account_salts > 1:
        raise ValueError("typed messages have no coordinates to salt their accounts by")
    started: dict[str, StreamingQuery] = {}
    try:
        for report in reports:
            log, partitions = where.log(report), state_partitions
            write = log.writer()
            if report == "trans_by_age_gender":
                # Its query has no state store, and its joins grow with the batch.
                write, partitions = partial(
                    add_age_gender, log=log, account=account, client=client, account_salts=account_salts), None
            writer = (
                report_frame(report, source, account_salts, is_typed).writeStream.outputMode("update")
                .option("checkpointLocation", where.checkpoint(report))
                .foreachBatch(write)
                .queryName(f"kontor_{report}_{abs(hash(where.checkpoints)) % 10**8}")
            )
            if available_now:
                writer = writer.trigger(availableNow=True)
            else:
                every = (triggers or REFRESH).get(report, REFRESH[report])
                if every:
                    writer = writer.trigger(processingTime=every)
            started[report] = _start_with_partitions(spark, writer, partitions)
    except Exception:
        for q in started.values():
            q.stop()
        raise
    return started


def start_reports_at(
    spark: SparkSession,
    topic: str,
    dimensions: str,
    tables: str,
    checkpoints: str,
    servers: str | None = None,
    available_now: bool = False,
    **options,
) -> dict[str, StreamingQuery]:
    """Start the whole job from locations alone.

    ``topic`` is a Kafka topic on ``servers``, read from its start, or without
    servers a folder of message files. ``dimensions`` is where the account and
    client tables were loaded to, or a folder that holds them as stored files.
    Starting again with the same ``tables`` and ``checkpoints`` continues the
    reports. ``options`` are those of ``start_reports``.
    """
    source = kafka_topic_stream(spark, servers, topic, "earliest") if servers else file_topic_stream(spark, topic)
    read = read_current if current_version(spark, dimensions) else read_table
    return start_reports(
        spark, source, read(spark, dimensions, "account"), read(spark, dimensions, "client"),
        Locations(tables=tables, checkpoints=checkpoints), available_now=available_now, **options)


def _start_with_partitions(spark: SparkSession, writer, partitions: int | None) -> StreamingQuery:
    """Start a query with ``partitions`` shuffle partitions, restoring the session setting after.

    A query copies the session's settings when it starts; a restart from a
    checkpoint keeps the partitions recorded there.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def await_reports(spark: SparkSession, queries: Mapping[str, StreamingQuery], timeout: float | None = None) -> None:
    """Wait for the report queries; if any fails, stop the rest and raise its error."""
    pending = dict(queries)
    while pending:
        for name, q in list(pending.items()):
            try:
                finished = q.awaitTermination(timeout if timeout is not None else 1.0)
                error = q.exception()
            except StreamingQueryException as exc:
                finished, error = True, exc
            if error is not None:
                for other in queries.values():
                    if other.isActive:
                        other.stop()
                raise RuntimeError(f"report query {name} failed: {error}")
            if finished or not q.isActive:
                pending.pop(name)
        if timeout is not None:
            break


def current_reports(spark: SparkSession, where: Locations, reports: Iterable[str] = tuple(REFRESH)) -> DataFrame:
    """The current value of every report key, as one long table."""
    parts = []
    for report in reports:
        cur = where.log(report).current(spark)
        parts.append(to_long(report, cur))
    return reduce(DataFrame.unionByName, parts)


def compact_reports(spark: SparkSession, where: Locations, reports: Iterable[str] = tuple(REFRESH)) -> dict[str, int | None]:
    """Fold each report log into a snapshot so current views read a bounded number of rows.

    Safe to run beside the running queries: they only add new batch folders.
    """
    return {report: where.log(report).compact(spark) for report in reports}


def to_long(report: str, frame: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One report in the long layout: report, key1, key2, transaction_count, value (+ ``carry``)."""
    none_s = F.lit(None).cast("string")
    none_l = F.lit(None).cast("bigint")
    if report in ("monthly_trend", "yearly_trend"):
        key = REPORT_KEYS[report][0]
        cols = [F.col(key).cast("string"), none_s, F.col("transaction_count"), F.col("transaction_amount")]
    elif report == "trans_by_age_gender":
        cols = [F.col("age_levels"), F.col("gender"), none_l, F.col("avg_transactions")]
    else:
        cols = [F.col("operation"), none_s, none_l, F.col("total")]
    names = ("key1", "key2", "transaction_count", "value")
    return frame.select(
        F.lit(report).alias("report"), *[c.alias(n) for c, n in zip(cols, names)], *carry
    ).withColumn("value", F.col("value").cast("double"))


def run_reports(spark: SparkSession, source: DataFrame, account: DataFrame, client: DataFrame,
                where: Locations, reports: Iterable[str] = tuple(REFRESH), is_typed: bool = False) -> DataFrame:
    """Process everything in ``source`` with all report queries, then return the current reports."""
    reports = tuple(reports)
    queries = start_reports(spark, source, account, client, where, reports, available_now=True, is_typed=is_typed)
    await_reports(spark, queries)
    return current_reports(spark, where, reports)


def land_typed(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Decode what is in the topic ``source`` into files under ``folder``; return them as a stream for all reports.

    Decoding is most of the work of a report, and each report query reads its
    source by itself. Started again with the same ``folder``, it adds only new messages.
    """
    typed = typed_messages(source, keep=(), columns=LANDED_COLUMNS)
    append_files(typed, folder + "/messages", folder + "/checkpoint").awaitTermination()
    return spark.readStream.schema(typed.schema).parquet(folder + "/messages").withColumns({
        "transaction_month": F.month("transaction_date"), "transaction_year": F.year("transaction_date")})


def _run_stored(spark: SparkSession, root: str, job: str) -> tuple[Locations, DataFrame]:
    """Run the four report streams over the stored topic under ``root``; return their locations and current rows."""
    run = new_run(spark, job)
    where = Locations(tables=run + "/tables", checkpoints=run + "/checkpoints")
    typed = land_typed(spark, stored_topic_stream(spark, root), run + "/typed")
    return where, run_reports(spark, typed, read_table(spark, root, "account"), read_table(spark, root, "client"), where,
                              is_typed=True)


def stream_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the four report streams over the stored topic under ``root``; return their current rows."""
    return _run_stored(spark, root, "stream_reports")[1]


def _single(report: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        run = new_run(spark, "stream_" + report)
        where = Locations(tables=run + "/tables", checkpoints=run + "/checkpoints")
        run_reports(spark, stored_topic_stream(spark, root), read_table(spark, root, "account"),
                    read_table(spark, root, "client"), where, (report,))
        return where.log(report).current(spark).drop("sw", "cw")

    job.__name__ = "stream_" + report
    job.__doc__ = f"Run the {report} stream over the stored topic under ``root``; return the current report."
    return job


stream_monthly_trend = _single("monthly_trend")
stream_yearly_trend = _single("yearly_trend")
stream_trans_by_age_gender = _single("trans_by_age_gender")
stream_ops_totals = _single("ops_totals")


def report_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the report streams and return every logged row: the keys each batch touched, with batch ids."""
    where, _ = _run_stored(spark, root, "report_change_log")
    parts = [to_long(r, where.log(r).read(spark), carry=("batch_id",)) for r in REFRESH]
    return reduce(DataFrame.unionByName, parts)


def report_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the report streams, then count the rows stored in each report table."""
    where, _ = _run_stored(spark, root, "report_row_counts")
    return row_counts(spark, where)


def row_counts(spark: SparkSession, where: Locations) -> DataFrame:
    """Rows stored in each report table."""
    parts = [where.log(r).read(spark).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(r).alias("report"), "rows") for r in REFRESH]
    return reduce(DataFrame.unionByName, parts)


# The current reports in SQL: the union of the four batch reports in the long layout.
STREAM_REPORTS_SQL = f"""
SELECT 'monthly_trend' AS report, CAST(transaction_month AS VARCHAR) AS key1, NULL::VARCHAR AS key2,
       transaction_count, transaction_amount AS value FROM ({MONTHLY_TREND_SQL})
UNION ALL
SELECT 'yearly_trend', CAST(transaction_year AS VARCHAR), NULL, transaction_count, transaction_amount
FROM ({YEARLY_TREND_SQL})
UNION ALL
SELECT 'trans_by_age_gender', age_levels, gender, NULL, avg_transactions FROM ({TRANS_BY_AGE_GENDER_SQL})
UNION ALL
SELECT 'ops_totals', operation, NULL, NULL, total FROM ({OPS_TOTALS_SQL})
"""
