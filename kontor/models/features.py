"""Account behaviour features for the loan and segment models.

Loan features look only at what was known when the loan was granted: the
loan's own terms, the account, its owner, its district, and the account's
booked transactions before the loan date. They are built with one pass of
joins and hash aggregates, one row per loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.dates import short_date
from kontor.operators.joins import join_small
from kontor.operators.ledger import dated_bookings
from kontor.sources.tables import read_table

LOAN_FEATURES: tuple[str, ...] = (
    "n_trans", "n_credit", "n_debit", "credit_sum", "debit_sum", "mean_amount", "min_balance", "mean_balance",
    "last_balance", "negative_rows", "penalty_rows", "household_rows", "active_months", "history_days",
    "account_age_days", "monthly_statements", "weekly_statements", "per_transaction_statements",
    "district_salary", "district_unemployment", "district_inhabitants", "owner_age", "owner_female",
    "negative_share", "net_flow", "penalty_share", "loan_amount", "loan_duration", "loan_payments",
    "payment_to_monthly_credit",
)


def account_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: opening date, statement frequency, district facts and owner demographics."""
    account = read_table(spark, root, "account").distinct()
    freq = F.upper(F.trim("frequency"))
    acct = account.groupBy("account_id").agg(
        F.min(short_date(F.col("date"))).alias("opened"),
        F.min("district_id").alias("district_id"),
        F.max((freq == "MONTHLY").cast("int")).alias("monthly_statements"),
        F.max((freq == "WEEKLY").cast("int")).alias("weekly_statements"),
        F.max((freq == "AFTER TRANSACTION").cast("int")).alias("per_transaction_statements"),
    )
    district = read_table(spark, root, "district").select(
        F.col("A1").alias("district_id"),
        F.col("A11").cast("double").alias("district_salary"),
        F.col("A12").cast("double").alias("district_unemployment"),
        F.col("A4").cast("double").alias("district_inhabitants"),
    )
    acct = join_small(acct, district, "district_id", "left")
    owners = (
        read_table(spark, root, "dispo").where(F.upper("type") == "OWNER")
        .groupBy("account_id").agg(F.min("client_id").alias("client_id"))
    )
    clients = read_table(spark, root, "client").groupBy("client_id").agg(
        F.first("age", ignorenulls=True).cast("double").alias("owner_age"),
        F.max((F.upper(F.trim("gender")) == "F").cast("int")).alias("owner_female"),
    )
    return acct.join(owners, "account_id", "left").join(clients, "client_id", "left").drop("client_id")


def loan_features(spark: SparkSession, root: str, loans: DataFrame) -> DataFrame:
    """Features per loan from the account's history strictly before the loan date.

    ``loans`` has ``loan_id``, ``account_id``, ``date`` (``yyMMdd``), ``amount``,
    ``duration`` and ``payments``.
    """
    granted = loans.select(
        "loan_id", "account_id", short_date(F.col("date")).alias("loan_date"),
        F.col("amount").cast("double").alias("loan_amount"), F.col("duration").cast("double").alias("loan_duration"),
        F.col("payments").cast("double").alias("loan_payments"),
    )
    txn = dated_bookings(read_table(spark, root, "trans"), "account_id", "type", "amount", "balance", "k_symbol")
    before = join_small(txn, granted, "account_id").where(F.col("booking_date") < F.col("loan_date"))
    kind = F.col("type")
    hist = before.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.count(F.when(kind == "CREDIT", 1)).alias("n_credit"),
        F.count(F.when(kind == "DEBIT", 1)).alias("n_debit"),
        F.sum(F.when(kind == "CREDIT", F.col("amount"))).cast("double").alias("credit_sum"),
        F.sum(F.when(kind == "DEBIT", F.col("amount"))).cast("double").alias("debit_sum"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.min(F.col("balance").cast("double")).alias("min_balance"),
        F.avg(F.col("balance").cast("double")).alias("mean_balance"),
        F.max(F.struct("booking_date", "trans_id", "balance")).alias("last"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("negative_rows"),
        F.count(F.when(F.trim("k_symbol") == "PENALTY", 1)).alias("penalty_rows"),
        F.count(F.when(F.trim("k_symbol") == "HOUSEHOLD", 1)).alias("household_rows"),
        F.countDistinct(F.trunc("booking_date", "month")).alias("active_months"),
        F.min("booking_date").alias("first_booking"),
    )
    attrs = account_attributes(spark, root)
    out = granted.join(hist, "loan_id", "left").join(attrs, "account_id", "left")
    out = out.select(
        "loan_id", "account_id", "loan_date",
        *[c for c in LOAN_FEATURES if c not in (
            "last_balance", "history_days", "account_age_days", "negative_share", "net_flow", "penalty_share",
            "payment_to_monthly_credit")],
        F.col("last.balance").cast("double").alias("last_balance"),
        F.datediff("loan_date", "first_booking").cast("double").alias("history_days"),
        F.datediff("loan_date", "opened").cast("double").alias("account_age_days"),
        F.try_divide("negative_rows", "n_trans").alias("negative_share"),
        (F.coalesce("credit_sum", F.lit(0.0)) - F.coalesce("debit_sum", F.lit(0.0))).alias("net_flow"),
        F.try_divide("penalty_rows", "n_trans").alias("penalty_share"),
        F.try_divide(F.col("loan_payments"), F.try_divide("credit_sum", "active_months")).alias(
            "payment_to_monthly_credit"),
    )
    return out.na.fill(0.0, [c for c in LOAN_FEATURES]).na.fill(0, [c for c in LOAN_FEATURES])
