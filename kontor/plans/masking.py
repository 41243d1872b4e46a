"""A copy of the bank's tables in which no id is real, yet all joins still work.

Ids are encrypted, not looked up: a keyed permutation of all 64-bit numbers gives
every id its pseudonym. Equal ids of one kind thus get the same one in every
table and on every run, and different ids never share one. Nobody who lacks the
secret can compute the permutation, so trying all ids leads nowhere, and nothing
that could undo the copy is written beside it.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.tables import read_table, table_path
from kontor.streaming.locations import new_run

HOME_BANK = "HM"
ROUNDS = 4
HALF = 32  # bits

# Id columns of each table and the kind of id that they hold.
IDS: dict[str, dict[str, str]] = {
    "account": {"account_id": "account"},
    "client": {"client_id": "client"},
    "dispo": {"disp_id": "disposition", "client_id": "client", "account_id": "account"},
    "card": {"card_id": "card", "disp_id": "disposition"},
    "loan": {"loan_id": "loan", "account_id": "account"},
    "trans": {"trans_id": "transaction", "account_id": "account"},
}


def derived_key(secret: str, purpose: str) -> str:
    """A key of its own for each purpose, from which neither the secret nor another key follows."""
    return hmac.new(secret.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def pseudonym(number: Column, secret: str, kind: str) -> Column:
    """The pseudonym of a 64-bit id; null stays null.

    A Feistel network: each round mixes one half of the bits into the other with
    a keyed hash. Every round can be undone with its key, so no two ids meet.
    """
    left = F.shiftrightunsigned(number, HALF)
    right = number.bitwiseAND(F.lit(2**HALF - 1))
    for turn in range(ROUNDS):
        key = derived_key(secret, f"{kind} id {turn}")
        mixed = F.conv(F.substring(F.sha2(F.concat(F.lit(key), right.cast("string")).cast("binary"), 256), 1, 8), 16, 10)
        left, right = right, left.bitwiseXOR(mixed.cast("bigint"))
    return F.shiftleft(left, HALF).bitwiseOR(right)


def masked_partner(secret: str) -> Column:
    """The partner account of a transfer: the pseudonym of an account of this bank, or a keyed digest of other texts."""
    number = F.when((F.col("bank") == HOME_BANK) & F.col("account").rlike(r"^-?[0-9]+\z"), F.col("account").try_cast("bigint"))
    bank = F.coalesce(F.concat(F.lit("bank "), "bank"), F.lit("none"))
    text = F.concat(F.lit(derived_key(secret, "partner account")), bank, F.lit("\n"), "account")
    return F.coalesce(pseudonym(number, secret, "account").cast("string"), F.sha2(text.cast("binary"), 256))


def masked(df: DataFrame, table: str, secret: str) -> DataFrame:
    """The rows of a table with pseudonyms for ids; all other values, names and types stay."""
    changed = {c: pseudonym(F.col(c), secret, kind) for c, kind in IDS[table].items()}
    if table == "trans":
        changed["account"] = masked_partner(secret)
    return df.withColumns(changed)


def write_masked_copy(spark: SparkSession, root: str, target: str, secret: str) -> None:
    """Write masked copies of the six tables under ``target``, named like the originals.

    Query plans, and so Spark's event logs, show keys derived from the secret;
    keep the logs of this job from the readers of the copy.
    """
    for table in IDS:
        masked(read_table(spark, root, table), table, secret).write.mode("errorifexists").parquet(table_path(target, table))


def masked_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Copy all tables and return the masked transactions; without a ``secret``, with one that is then forgotten."""
    target = new_run(spark, "masked_copy")
    write_masked_copy(spark, root, target, secret or secrets.token_hex(32))
    return read_table(spark, target, "trans")
