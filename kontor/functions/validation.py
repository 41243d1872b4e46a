"""Validation rules for typed topic messages, in the order they are checked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons in rule order; the first failing rule names the message's reason.
REASONS: tuple[str, ...] = (
    "not_json",
    "no_trans_id",
    "no_account_id",
    "bad_date",
    "bad_amount",
    "unknown_account",
)


def failure_reason(known_account: Column) -> Column:
    """First failed rule of a typed message, or null when it passes every rule.

    Expects the columns of ``typed_messages(..., with_validity=True)``;
    ``known_account`` is true when the message's account_id is in the account
    table.
    """
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("trans_id").isNull(), "no_trans_id")
        .when(F.col("account_id").isNull(), "no_account_id")
        .when(F.col("transaction_date").isNull(), "bad_date")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(~F.coalesce(known_account, F.lit(False)), "unknown_account")
    )
