"""The in-bank transfer graph: accounts linked by transfers to partner accounts of this bank.

A transfer whose partner bank is ``HM`` names, in ``account``, the decimal
account id of the partner inside the bank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.dates import short_date
from kontor.operators.graph import connected_components, pagerank
from kontor.operators.ledger import dated_bookings, distinct_bookings
from kontor.operators.rings import earliest_arrivals, round_trips
from kontor.sources.tables import read_table

HOME_BANK = "HM"


def in_bank_transfers(trans: DataFrame) -> DataFrame:
    """Distinct transaction rows to or from an account of this bank, with the partner id."""
    return (
        distinct_bookings(trans, "account_id", "operation", "bank", "account")
        .where((F.col("bank") == HOME_BANK) & F.col("account").rlike(r"^[0-9]+\z"))
        .withColumn("partner", F.col("account").try_cast("bigint"))
        .where(F.col("partner").isNotNull())
    )


def transfer_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts connected through in-bank transfers, labelled by component."""
    t = in_bank_transfers(read_table(spark, root, "trans"))
    pairs = t.select(F.col("account_id").alias("a"), F.col("partner").alias("b")).distinct()
    comp = connected_components(pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"), "component_size"
    )


def transfer_edges(trans: DataFrame) -> DataFrame:
    """Directed money-flow edges weighted by the number of transfers between two accounts."""
    t = in_bank_transfers(trans)
    out = t.where(F.col("operation") == "XFER_OUT").select(F.col("account_id").alias("src"), F.col("partner").alias("dst"))
    inc = t.where(F.col("operation") == "XFER_IN").select(F.col("partner").alias("src"), F.col("account_id").alias("dst"))
    return out.unionByName(inc).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def transfer_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts in the in-bank money-flow graph (damping 0.85)."""
    ranks = pagerank(transfer_edges(read_table(spark, root, "trans")))
    return ranks.select(F.col("node").alias("account_id"), "rank")


def dated_transfers(trans: DataFrame) -> DataFrame:
    """In-bank transfers to another account, one row per booking: ``src``, ``dst``, ``day`` and ``id``."""
    at_home = trans.where((F.col("bank") == HOME_BANK) & F.col("operation").isin("XFER_OUT", "XFER_IN"))
    partner = F.when(F.col("account").rlike(r"^[0-9]+\z"), F.col("account").try_cast("bigint"))
    is_out = F.col("operation") == "XFER_OUT"
    return dated_bookings(at_home, "account_id", "operation", "account").withColumn("partner", partner).select(
        F.when(is_out, F.col("account_id")).otherwise(F.col("partner")).alias("src"),
        F.when(is_out, F.col("partner")).otherwise(F.col("account_id")).alias("dst"),
        F.col("booking_date").alias("day"), F.col("trans_id").alias("id")).where("src != dst")


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Money that returns to its sender through one or two other accounts, and when it can first be back."""
    return round_trips(dated_transfers(read_table(spark, root, "trans"))).select(
        F.col("first").alias("origin_account"), F.col("second").alias("second_account"),
        F.col("third").alias("third_account"), F.col("day").alias("first_return"))


def money_trail(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that money of bad loans can have reached through transfers, and when first."""
    loans = read_table(spark, root, "loan").where(F.col("status").isin("B", "D")).select(
        F.col("account_id").alias("node"), short_date(F.col("date")).alias("day")).where("day IS NOT NULL")
    return earliest_arrivals(dated_transfers(read_table(spark, root, "trans")), loans).select(
        F.col("node").alias("account_id"), F.col("day").alias("first_reached"), F.col("id").alias("via_trans_id"))


# Dated transfers between different accounts in SQL.
DATED_TRANSFERS_SQL = """
SELECT CASE operation WHEN 'XFER_OUT' THEN account_id ELSE partner END AS src,
       CASE operation WHEN 'XFER_OUT' THEN partner ELSE account_id END AS dst, day, trans_id AS id
FROM (SELECT *, TRY_CAST(account AS BIGINT) AS partner,
             CASE WHEN regexp_full_match(date, '[0-9]{6}') THEN CAST(TRY_STRPTIME('20' || date, '%Y%m%d') AS DATE) END AS day
      FROM (SELECT DISTINCT * FROM trans)
      WHERE bank = 'HM' AND operation IN ('XFER_OUT', 'XFER_IN') AND regexp_full_match(account, '[0-9]+'))
WHERE day IS NOT NULL AND partner IS NOT NULL AND partner != account_id
"""

# All chains of transfers, listed one by one.
CIRCULAR_TRANSFERS_SQL = f"""
WITH t AS (SELECT DISTINCT src, dst, day FROM ({DATED_TRANSFERS_SQL}))
SELECT a.src AS origin_account, a.dst AS second_account, NULL::BIGINT AS third_account, min(b.day) AS first_return
FROM t a JOIN t b ON a.dst = b.src AND a.src = b.dst AND a.day <= b.day GROUP BY 1, 2
UNION ALL
SELECT a.src, a.dst, b.dst, min(c.day)
FROM t a JOIN t b ON a.dst = b.src AND b.dst != a.src AND a.day <= b.day
JOIN t c ON b.dst = c.src AND c.dst = a.src AND b.day <= c.day GROUP BY 1, 2, 3
"""
