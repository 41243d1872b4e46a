"""Balances over time: account statements, average daily balances and loan arrears.

No task needs an account's whole history. Rows are first reduced to one per
account and period, and only these few rows are put in order; within a period
its own rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.dates import short_date
from kontor.operators.ledger import dated_bookings
from kontor.schemas import MONEY
from kontor.sources.tables import read_table, tasks_for
from kontor.streaming.locations import new_run

FREQUENCIES = ("MONTHLY", "WEEKLY", "AFTER TRANSACTION")
STATEMENT = ("account_id", "frequency", "last_trans_id")


def issue_statements(trans: DataFrame, account: DataFrame, target: str) -> DataFrame:
    """Write ``statements`` and their ``lines`` under ``target``; return the statements.

    Each account gets a statement for every month, week (from Monday) or
    transaction, as its frequency says. A line is a transaction on a statement
    and carries the statement's key, ``STATEMENT``.
    """
    spark = trans.sparkSession
    frequency = F.upper(F.trim("frequency"))
    series = account.select("account_id", frequency.alias("frequency")).where(F.col("frequency").isin(*FREQUENCIES)).distinct()
    rows = dated_bookings(trans, "account_id", "type", "amount", "balance").join(series, "account_id")
    is_month, is_week = F.col("frequency") == "MONTHLY", F.col("frequency") == "WEEKLY"
    start = F.when(is_month, F.trunc("booking_date", "month")).when(is_week, F.trunc("booking_date", "week")).otherwise(
        F.col("booking_date"))
    # ``single``: the transaction itself where each has its own statement, else null.
    rows = rows.withColumn("period_start", start).withColumn("single", F.when(~(is_month | is_week), F.col("trans_id")))

    period = ["account_id", "frequency", "period_start"]
    last = F.max(F.struct("booking_date", "trans_id", "balance"))
    side = lambda kind: F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0)).cast(MONEY)
    statements = rows.groupBy(*period, "single").agg(
        last.alias("last"), side("CREDIT").alias("credits"), side("DEBIT").alias("debits"), F.count(F.lit(1)).alias("transactions"))
    # The balance before a statement: of the one before it in the same period, or at the end of the period before.
    ends = rows.groupBy(*period).agg(last.alias("end")).withColumn(
        "before", F.lag("end.balance").over(Window.partitionBy("account_id", "frequency").orderBy("period_start")))
    inside = Window.partitionBy(*period).orderBy("single")
    statements = statements.withColumn("place", F.row_number().over(inside)).withColumn(
        "opening", F.lag("last.balance").over(inside)).join(ends.select(*period, "before"), period)
    end = F.when(is_month, F.last_day("period_start")).when(is_week, F.date_add("period_start", 6)).otherwise(F.col("period_start"))
    statements.select(
        "account_id", "frequency", "period_start", end.alias("period_end"), F.col("last.trans_id").alias("last_trans_id"),
        F.when(F.col("place") == 1, F.col("before")).otherwise(F.col("opening")).alias("opening_balance"),
        "credits", "debits", F.col("last.balance").alias("closing_balance"), "transactions",
    ).write.mode("errorifexists").parquet(f"{target}/statements")
    issued = spark.read.parquet(f"{target}/statements")

    keys = issued.select(*STATEMENT, "period_start", F.when(
        F.col("frequency") == "AFTER TRANSACTION", F.col("last_trans_id")).alias("single"))
    same = [rows[c] == keys[c] for c in period] + [rows["single"].eqNullSafe(keys["single"])]
    rows.join(keys, same).select(
        *(keys[c] for c in STATEMENT), "trans_id", "booking_date", "type", "amount", "balance",
    ).write.mode("errorifexists").parquet(f"{target}/lines")
    return issued


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Issue all statements of the stored accounts."""
    return issue_statements(read_table(spark, root, "trans"), read_table(spark, root, "account"), new_run(spark, "account_statements"))


def average_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Mean end-of-day balance of every account in every month, from its first booking to the last month of the table.

    A balance counts for all days until the next booking. It is cut at the ends
    of months and weighted with its days, so quiet days cost nothing.
    """
    # The latest transaction of a day is the same with and without exact repeats, so these may stay.
    rows = read_table(spark, root, "trans").select(
        "trans_id", "account_id", "balance", short_date(F.col("date")).alias("booking_date")).where("booking_date IS NOT NULL")
    month = F.year("first") * 12 + F.month("first")
    last, bookings, accounts, starts = rows.groupBy("account_id").agg(
        F.min("booking_date").alias("first"), F.max("booking_date").alias("last"), F.count(F.lit(1)).alias("bookings")).agg(
        F.max("last"), F.sum("bookings"), F.count(F.lit(1)), F.sum(month)).first()
    latest = F.last_day(F.lit(last).cast("date"))
    # An account has a row for every month since its first booking, so quiet accounts need tasks as well.
    n_rows = bookings + accounts * (last.year * 12 + last.month + 1) - starts if last else 0
    days = rows.groupBy("account_id", "booking_date").agg(F.max_by("balance", "trans_id").alias("balance")).repartition(
        tasks_for(spark, n_rows), "account_id")
    following = F.lead("booking_date").over(Window.partitionBy("account_id").orderBy("booking_date"))
    spans = days.withColumn("until", F.coalesce(F.date_sub(following, 1), latest))
    months = spans.withColumn("month", F.explode(F.sequence(
        F.trunc("booking_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))))
    held = F.date_diff(F.least("until", F.last_day("month")), F.greatest("booking_date", "month")) + 1
    return months.withColumn("held", held).groupBy("account_id", "month").agg(
        F.sum("held").alias("days"), F.sum(F.col("balance") * F.col("held")).alias("total"),
        F.max_by("balance", "booking_date").alias("closing_balance"),
    ).select(
        "account_id", F.year("month").alias("balance_year"), F.month("month").alias("balance_month"),
        F.col("days").cast("int"), (F.col("total").cast("double") / F.col("days")).alias("average_balance"), "closing_balance")


def loan_arrears(spark: SparkSession, root: str) -> DataFrame:
    """Instalments due by the latest booking date against the loan payments booked since the grant date."""
    trans, loan = read_table(spark, root, "trans"), read_table(spark, root, "loan")
    today = F.lit(trans.agg(F.max(short_date(F.col("date")))).first()[0]).cast("date")
    loans = loan.withColumn("granted", short_date(F.col("date")))
    payments = dated_bookings(
        trans.where("type = 'DEBIT' AND k_symbol = 'LOAN'"), "account_id", "amount").groupBy(
        "account_id", "booking_date").agg(F.sum("amount").alias("paid"))
    on_loan = payments.join(loans.select("loan_id", "account_id", "granted"), "account_id")
    paid = on_loan.where("booking_date >= granted").groupBy("loan_id").agg(F.sum("paid").alias("paid"))
    # A month that has begun counts if its instalment day has come.
    months = (F.year(today) - F.year("granted")) * 12 + F.month(today) - F.month("granted")
    months = months - F.when(F.add_months("granted", months) > today, 1).otherwise(0)
    due = F.greatest(F.lit(0), F.least(months, F.col("duration")))
    return loans.join(paid, "loan_id", "left").select(
        "loan_id", "account_id", "status", F.when(F.col("granted").isNotNull(), due).cast("int").alias("instalments_due"),
        F.when(F.col("granted").isNotNull(), F.coalesce("paid", F.lit(0))).cast(MONEY).alias("paid_amount"), "payments",
    ).withColumn("due_amount", (F.col("instalments_due") * F.col("payments")).cast(MONEY)).select(
        "loan_id", "account_id", "status", "instalments_due", "due_amount", "paid_amount",
        (F.col("due_amount") - F.col("paid_amount")).cast(MONEY).alias("arrears"))


# Distinct transactions with a valid booking date in SQL.
_DATED = """
SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{6}') THEN CAST(TRY_STRPTIME('20' || date, '%Y%m%d') AS DATE) END AS day
               FROM (SELECT DISTINCT * FROM trans)) WHERE day IS NOT NULL
"""

# The balance before each row comes from the account's whole ordered history.
ACCOUNT_STATEMENTS_SQL = f"""
WITH t AS (SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY day, trans_id) AS before FROM ({_DATED})),
s AS (SELECT DISTINCT account_id, upper(trim(frequency)) AS frequency FROM account),
r AS (SELECT t.*, s.frequency, CASE s.frequency WHEN 'MONTHLY' THEN CAST(date_trunc('month', day) AS DATE)
             WHEN 'WEEKLY' THEN CAST(date_trunc('week', day) AS DATE) ELSE day END AS period_start,
             CASE WHEN s.frequency = 'AFTER TRANSACTION' THEN trans_id END AS single
      FROM t JOIN s USING (account_id) WHERE s.frequency IN ('MONTHLY', 'WEEKLY', 'AFTER TRANSACTION'))
SELECT account_id, frequency, period_start,
       CASE frequency WHEN 'MONTHLY' THEN last_day(period_start) WHEN 'WEEKLY' THEN CAST(period_start + INTERVAL 6 DAY AS DATE)
            ELSE period_start END AS period_end,
       arg_max(trans_id, (day, trans_id)) AS last_trans_id, first(before ORDER BY day, trans_id) AS opening_balance,
       CAST(coalesce(sum(amount) FILTER (type = 'CREDIT'), 0) AS DECIMAL(18,2)) AS credits,
       CAST(coalesce(sum(amount) FILTER (type = 'DEBIT'), 0) AS DECIMAL(18,2)) AS debits,
       arg_max(balance, (day, trans_id)) AS closing_balance, count(*) AS transactions
FROM r GROUP BY account_id, frequency, period_start, single
"""

# One row per account and day.
AVERAGE_DAILY_BALANCE_SQL = f"""
WITH d AS (SELECT account_id, day, arg_max(balance, trans_id) AS balance FROM ({_DATED}) GROUP BY ALL),
a AS (SELECT account_id, unnest(generate_series(min(day), (SELECT last_day(max(day)) FROM d), INTERVAL 1 DAY))::DATE AS day
      FROM d GROUP BY account_id),
e AS (SELECT a.account_id, a.day, d.balance FROM a ASOF JOIN d ON a.account_id = d.account_id AND a.day >= d.day)
SELECT account_id, year(day)::INTEGER AS balance_year, month(day)::INTEGER AS balance_month, count(*)::INTEGER AS days,
       CAST(sum(balance) AS DOUBLE) / count(*) AS average_balance, arg_max(balance, day) AS closing_balance
FROM e GROUP BY ALL
"""

# One row per instalment.
LOAN_ARREARS_SQL = f"""
WITH t AS ({_DATED}),
l AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{6}}') THEN CAST(TRY_STRPTIME('20' || date, '%Y%m%d') AS DATE) END AS granted FROM loan),
n AS (SELECT loan_id, count(*) FILTER (granted + to_months(n::INTEGER) <= (SELECT max(day) FROM t)) AS due
      FROM (SELECT loan_id, granted, unnest(range(1, duration + 1)) AS n FROM l WHERE granted IS NOT NULL) GROUP BY loan_id),
p AS (SELECT loan_id, sum(t.amount) AS paid FROM l JOIN t ON t.account_id = l.account_id AND t.day >= l.granted
      WHERE t.type = 'DEBIT' AND t.k_symbol = 'LOAN' GROUP BY loan_id),
r AS (SELECT loan_id, account_id, status, due::INTEGER AS instalments_due, CAST(due * payments AS DECIMAL(18,2)) AS due_amount,
             CASE WHEN granted IS NOT NULL THEN CAST(coalesce(paid, 0) AS DECIMAL(18,2)) END AS paid_amount
      FROM l LEFT JOIN n USING (loan_id) LEFT JOIN p USING (loan_id))
SELECT *, due_amount - paid_amount AS arrears FROM r
"""
