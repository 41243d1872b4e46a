"""Building blocks over booked transactions (the stored transaction file).

Booked transactions are the distinct rows of the transaction file: exact
repeats are one booking. Per-account work is written so that no task holds an
account's whole history: aggregates are hash aggregates with partial
aggregation, and ordered work runs over per-day summaries, which an account
can have at most one of per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.dates import short_date
from kontor.streaming.locations import ensure_checkpoint_dir


def distinct_bookings(trans: DataFrame, *columns: str) -> DataFrame:
    """``trans_id`` and the named columns of the distinct rows of the transaction file.

    Rows that share a trans_id are exact copies, so any columns beside it tell
    bookings apart. Only these are read, and de-duplicating on all of them is a
    plain hash aggregate below which filters move into the scan.
    """
    return trans.select("trans_id", *columns).distinct()


def dated_bookings(trans: DataFrame, *columns: str) -> DataFrame:
    """``trans_id``, ``booking_date`` and the named columns of the distinct rows with a valid booking date."""
    rows = trans.select("trans_id", short_date(F.col("date")).alias("booking_date"), *columns)
    return rows.where(F.col("booking_date").isNotNull()).distinct()


def booked(trans: DataFrame, *columns: str, base_year: int = 2000) -> DataFrame:
    """``distinct_bookings`` with ``booking_date``, ``transaction_year`` and ``transaction_month``."""
    d = short_date(F.col("date"), base_year)
    return (
        distinct_bookings(trans, "date", *columns)
        .withColumn("booking_date", d)
        .withColumn("transaction_year", F.year("booking_date"))
        .withColumn("transaction_month", F.month("booking_date"))
    )


def signed_amount(amount: str = "amount", kind: str = "type") -> F.Column:
    """Amount with the sign of its direction: CREDIT adds, DEBIT subtracts, others null."""
    return (
        F.when(F.col(kind) == "CREDIT", F.col(amount))
        .when(F.col(kind) == "DEBIT", -F.col(amount))
    )


def money_sum(col: F.Column | str) -> F.Column:
    """Exact decimal sum converted to double; null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double")


def daily_flows(rows: DataFrame) -> DataFrame:
    """One row per (account_id, booking_date): transaction count and signed net amount."""
    return rows.groupBy("account_id", "booking_date").agg(
        F.count(F.lit(1)).alias("day_transactions"),
        F.coalesce(F.sum(signed_amount()), F.lit(0)).alias("day_net"),
    )


def exact_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Nearest-rank quantiles per group, computed without gathering a group in one task.

    For each q the result is the smallest value v of the group such that at
    least a share q of the group's values are at most v, i.e. the value at
    rank ceil(q * n). Values are range-partitioned on (group, value), so even a
    group holding most rows is spread over many tasks; each row's rank is its
    rank inside its range partition plus the number of the group's rows in
    earlier partitions. Only one row per requested rank is kept.
    The partitioned values are checkpointed once so that both uses agree.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(group).alias("g"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    # Null groups are real groups: carry a non-null stand-in key for joins.
    vals = vals.withColumn("gk", F.struct(F.col("g").isNull().alias("isnull"), F.col("g").alias("g")))
    # The range bounds come from a sample, so the partition id of a row is
    # stored with it once (a reliable checkpoint) before both the per-partition
    # ranks and the per-partition counts are taken from it.
    ensure_checkpoint_dir(spark)
    ranged = vals.repartitionByRange(n_parts, "g", "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    part = Window.partitionBy("pid", "gk")
    local = ranged.withColumn("local_rank", F.row_number().over(part.orderBy("v"))).withColumn(
        "cnt", F.count(F.lit(1)).over(part)
    )
    counts = local.groupBy("gk", "pid").agg(F.max("cnt").alias("cnt"))
    before = counts.withColumn(
        "before",
        F.coalesce(
            F.sum("cnt").over(Window.partitionBy("gk").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    totals = counts.groupBy("gk").agg(F.sum("cnt").alias("n"))
    targets = totals.select(
        "gk",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("q"), F.ceil(F.col("n") * F.lit(str(q)).cast("decimal(12,9)")).cast("long").alias("k"))
                      for name, q in qs.items()])
        ).alias("t"),
    ).select("gk", "n", "t.q", "t.k")
    ranked = local.join(before.select("gk", "pid", "before"), ["gk", "pid"]).select(
        "gk", "g", "v", (F.col("before") + F.col("local_rank")).alias("k")
    )
    picked = ranked.join(targets, ["gk", "k"]).select("gk", "g", "n", "q", "v")
    out = picked.groupBy("gk", "n").pivot("q", list(qs)).agg(F.first("v"))
    return out.select(F.col("gk.g").alias(group), "n", *list(qs))
