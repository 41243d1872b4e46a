"""Schemas, column mappings and key links of the bank tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten transaction fields carried by every topic message, in payload order.
MESSAGE_FIELDS: tuple[str, ...] = (
    "trans_id",
    "account_id",
    "date",
    "type",
    "operation",
    "amount",
    "balance",
    "k_symbol",
    "bank",
    "account",
)

# Envelope of a topic message as a consumer reads it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

MONEY = T.DecimalType(18, 2)

# Declared schemas of the source files, by column name.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "district": T.StructType(
        [
            T.StructField("A1", T.LongType()),
            T.StructField("A2", T.StringType()),
            T.StructField("A3", T.StringType()),
        ]
    ),
    "account": T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("district_id", T.LongType()),
            T.StructField("frequency", T.StringType()),
            T.StructField("date", T.StringType()),
        ]
    ),
    "client": T.StructType(
        [
            T.StructField("client_id", T.LongType()),
            T.StructField("district_id", T.LongType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("age_levels", T.StringType()),
        ]
    ),
    "loan": T.StructType(
        [
            T.StructField("loan_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("date", T.StringType()),
            T.StructField("amount", MONEY),
            T.StructField("duration", T.IntegerType()),
            T.StructField("payments", MONEY),
            T.StructField("status", T.StringType()),
        ]
    ),
    "dispo": T.StructType(
        [
            T.StructField("disp_id", T.LongType()),
            T.StructField("client_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("type", T.StringType()),
        ]
    ),
    "card": T.StructType(
        [
            T.StructField("card_id", T.LongType()),
            T.StructField("disp_id", T.LongType()),
            T.StructField("type", T.StringType()),
            T.StructField("issued", T.StringType()),
        ]
    ),
    "trans": T.StructType(
        [
            T.StructField("trans_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("date", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("operation", T.StringType()),
            T.StructField("amount", MONEY),
            T.StructField("balance", MONEY),
            T.StructField("k_symbol", T.StringType()),
            T.StructField("bank", T.StringType()),
            T.StructField("account", T.StringType()),
        ]
    ),
}

# Loaded column name -> source column name, per dimension table.
LOAD_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "district": (("district_id", "A1"), ("district_name", "A2"), ("region_name", "A3")),
    "account": (
        ("account_id", "account_id"),
        ("district_id", "district_id"),
        ("frequency", "frequency"),
        ("dt", "date"),
    ),
    "client": tuple((c, c) for c in ("client_id", "district_id", "gender", "age", "age_levels")),
    "loan": tuple(
        (c, c) for c in ("loan_id", "account_id", "date", "amount", "duration", "payments", "status")
    ),
    "dispo": tuple((c, c) for c in ("disp_id", "client_id", "account_id", "type")),
    "card": tuple((c, c) for c in ("card_id", "disp_id", "type", "issued")),
}

# Parents before children: the order in which dimension tables load.
LOAD_ORDER: tuple[str, ...] = ("district", "account", "client", "loan", "dispo", "card")

# Primary key (first column) of each loaded table.
LOADED_KEYS: dict[str, str] = {t: cols[0][0] for t, cols in LOAD_COLUMNS.items()}

# Foreign keys of the loaded tables: (child, column, parent, parent key).
LOADED_LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("account", "district_id", "district", "district_id"),
    ("client", "district_id", "district", "district_id"),
    ("loan", "account_id", "account", "account_id"),
    ("dispo", "client_id", "client", "client_id"),
    ("dispo", "account_id", "account", "account_id"),
    ("card", "disp_id", "dispo", "disp_id"),
)

# The same links on the raw source tables, plus transactions to accounts.
# Each entry: (edge name, child, child column, parent, parent column).
SOURCE_LINKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("account.district_id", "account", "district_id", "district", "A1"),
    ("client.district_id", "client", "district_id", "district", "A1"),
    ("loan.account_id", "loan", "account_id", "account", "account_id"),
    ("dispo.account_id", "dispo", "account_id", "account", "account_id"),
    ("trans.account_id", "trans", "account_id", "account", "account_id"),
    ("dispo.client_id", "dispo", "client_id", "client", "client_id"),
    ("card.disp_id", "card", "disp_id", "dispo", "disp_id"),
)

# First column of each source table, the key used by duplicate checks.
SOURCE_KEYS: dict[str, str] = {
    "district": "A1",
    "account": "account_id",
    "client": "client_id",
    "loan": "loan_id",
    "dispo": "disp_id",
    "card": "card_id",
    "trans": "trans_id",
}
