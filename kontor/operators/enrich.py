"""Enrichment of transactions from the dimension tables.

Transactions reach accounts on ``account_id`` and, through the account's
branch district, the clients living there and the district's names. The
account table grows with the bank; the district table is a fixed list, and the
per-district demographic weights are bounded by districts times demographic
groups. Spark broadcasts a lookup side when its size is under the broadcast
threshold; streams over a large account table can salt the account join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast, join_small, salted_join

TASKS_A_CORE = 4  # of a join that makes many rows from few


def account_districts(account: DataFrame) -> DataFrame:
    """Distinct (account_id, district_id) rows with a known district."""
    return account.select("account_id", "district_id").where(F.col("district_id").isNotNull()).distinct()


def district_names(district: DataFrame) -> DataFrame:
    """District id with its name and region name, as stored."""
    return district.select(
        F.col("A1").alias("district_id"),
        F.col("A2").alias("district_name"),
        F.col("A3").alias("region_name"),
    )


def join_account(txn: DataFrame, accounts: DataFrame, salts: int = 1, salt_from: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of transactions to account rows on ``account_id``.

    Transactions with a null or unknown account drop out; an account listed
    with two different rows gives two output rows. ``salts`` > 1 splits each
    account's transactions over that many tasks (hashing ``salt_from``), for
    streams over an account table too large to broadcast.
    """
    txn = txn.where(F.col("account_id").isNotNull())
    if salts > 1:
        return salted_join(txn, accounts, "account_id", salts, salt_from)
    return join_small(txn, accounts, "account_id")


def join_district(txn: DataFrame, district: DataFrame) -> DataFrame:
    """Attach district and region names through ``district_id`` (inner)."""
    return join_small(txn, district_names(district), "district_id")


def demographic_weights(client: DataFrame) -> DataFrame:
    """Client rows per (district_id, age_levels, gender), counting distinct rows.

    These weights stand in for the clients themselves: pairing a transaction
    with every client of its district and averaging equals a mean weighted by
    these head counts.
    """
    return (
        client.select("client_id", "district_id", "gender", "age", "age_levels")
        .distinct()
        .where(F.col("district_id").isNotNull())
        .groupBy("district_id", "age_levels", "gender")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def demographic_sums(located: DataFrame, weights: DataFrame) -> DataFrame:
    """Amount and number (``sw``, ``cw``) of all transaction-client pairs per (age_levels, gender).

    ``located`` has ``district_id`` and ``amount`` per transaction. The result
    equals summing over the literal pairs (each transaction once per client
    of its district) without building them: rows are first reduced to one
    partial sum per district, so nothing fans out. Pairs without an amount
    add nothing.
    """
    per_district = located.groupBy("district_id").agg(F.sum("amount").alias("s"), F.count("amount").alias("c"))
    return join_small(per_district, weights, "district_id").groupBy("age_levels", "gender").agg(
        F.sum(F.col("s") * F.col("w")).alias("sw"), F.sum(F.col("c") * F.col("w")).alias("cw"))


def pair_mean() -> Column:
    """The mean amount behind the sums of ``demographic_sums``, null without a known amount."""
    return F.when(F.col("cw") > 0, F.col("sw").cast("double") / F.col("cw"))


def fanout_join(big: DataFrame, small: DataFrame, key: str, target_group_rows: int = 50_000,
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join where one key of ``small`` may match very many rows.

    When ``small`` fits in a broadcast the join is a broadcast hash join over
    ``big``, dealt out evenly. Otherwise ``small`` is split into buckets so that
    no bucket of a key exceeds ``target_group_rows`` rows, and every ``big``
    row is copied once per bucket; the join then runs on (key, bucket), which
    spreads a crowded key over many tasks while producing each pair once.
    """
    if fits_broadcast(small, limit):
        # Without a shuffle before it, the join works out the columns of a ``big`` row again for each of its matches.
        tasks = TASKS_A_CORE * big.sparkSession.sparkContext.defaultParallelism
        return big.repartition(tasks, *big.columns).join(F.broadcast(small), key)
    largest = small.groupBy(key).count().agg(F.max("count")).first()[0] or 1
    buckets = max(1, math.ceil(largest / target_group_rows))
    salted_small = small.withColumn(
        "_bucket", F.pmod(F.xxhash64(*small.columns), F.lit(buckets)).cast("int")
    )
    salted_big = big.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [key, "_bucket"]).drop("_bucket")
