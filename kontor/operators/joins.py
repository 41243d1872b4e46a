"""Join helpers that choose broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a derived lookup table may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``small`` has at most ``limit`` rows.

    Counts at most ``limit + 1`` rows, so the check stays cheap on a side that
    turns out to be large. A streaming frame never fits.
    """
    if small.isStreaming:
        return False
    return small.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a lookup table ``small`` without a broadcast hint.

    Spark broadcasts ``small`` when its size is below
    ``spark.sql.autoBroadcastJoinThreshold``: at planning time from the
    table's statistics, and again at run time under adaptive execution from
    the measured size of the shuffled side. Beyond the threshold it stays a
    shuffle join, where adaptive execution splits skewed partitions (such as
    one very busy account). No hint forces a broadcast of a table whose
    size was never checked, and no extra job is spent counting rows.
    """
    return big.join(small, on, how)


def salted_join(big: DataFrame, small: DataFrame, key: str, salts: int, salt_from: tuple[str, ...],
                how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` that spreads every key of ``big`` over ``salts`` tasks.

    Each ``big`` row gets a salt from a hash of its ``salt_from`` columns
    (deterministic, so a retried task routes rows the same way); each
    ``small`` row is copied once per salt. The join runs on (key, salt): one
    very busy key is split ``salts`` ways at the cost of ``salts`` copies of
    the lookup side. For streams, where adaptive skew handling does not
    apply.
    """
    if salts <= 1:
        return big.join(small, key, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salts)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
