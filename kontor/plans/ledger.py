"""Reports over booked transactions: the stored transaction file and its dimensions.

Booked transactions are the distinct rows of ``trans``; the booking date is the
``yyMMdd`` text read with yy meaning 20yy. Joins to accounts run after the
transactions are reduced per account, so the large side shrinks before it is
shuffled, and the fixed district list is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.operators.enrich import account_districts, district_names
from kontor.operators.joins import join_small
from kontor.operators.ledger import booked, daily_flows, distinct_bookings, exact_quantiles, money_sum
from kontor.sources.tables import read_table

# Booked transactions in SQL: distinct rows with the booking date read as 20yy.
BOOKED_SQL = """
SELECT *, CAST(year(booking_date) AS INTEGER) AS transaction_year,
       CAST(month(booking_date) AS INTEGER) AS transaction_month
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{6}')
                     THEN CAST(TRY_STRPTIME('20' || date, '%Y%m%d') AS DATE) END AS booking_date
      FROM (SELECT DISTINCT * FROM trans))
"""

# Booked transactions matched to distinct (account, district) rows and the district list.
LOCATED_SQL = f"""
SELECT b.*, a.district_id, d.A2 AS district_name, upper(trim(d.A3)) AS region
FROM ({BOOKED_SQL}) b
JOIN (SELECT DISTINCT account_id, district_id FROM account WHERE district_id IS NOT NULL) a
  ON b.account_id = a.account_id
JOIN district d ON d.A1 = a.district_id
"""


def _booked(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return booked(read_table(spark, root, "trans"), *columns)


def _dated(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return _booked(spark, root, *columns).where(F.col("booking_date").isNotNull())


def _located_partials(rows: DataFrame, spark: SparkSession, root: str, keys: list[str], aggs: list) -> DataFrame:
    """Reduce rows per (account_id, *keys), then attach district id, name and region."""
    partial = rows.groupBy("account_id", *keys).agg(*aggs)
    located = partial.join(account_districts(read_table(spark, root, "account")), "account_id")
    names = district_names(read_table(spark, root, "district")).withColumn(
        "region", F.upper(F.trim("region_name"))
    )
    return join_small(located, names, "district_id")


def monthly_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Booked transactions and amount per calendar year and month, years kept apart."""
    return _booked(spark, root, "amount").groupBy("transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("amount")
    )


MONTHLY_TREND_BY_YEAR_SQL = f"""
SELECT transaction_year, transaction_month, count(*) AS transactions, CAST(sum(amount) AS DOUBLE) AS amount
FROM ({BOOKED_SQL}) GROUP BY transaction_year, transaction_month
"""


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Booked amount per year beside the year before, and the relative change."""
    years = _dated(spark, root, "amount").groupBy("transaction_year").agg(F.sum("amount").alias("amount"))
    prev = years.select(
        (F.col("transaction_year") + 1).alias("transaction_year"), F.col("amount").alias("previous_amount")
    )
    joined = years.join(prev, "transaction_year", "left")
    return joined.select(
        "transaction_year",
        F.col("amount").cast("double").alias("amount"),
        F.col("previous_amount").cast("double").alias("previous_amount"),
        F.when(
            F.col("previous_amount") != 0,
            F.col("amount").cast("double") / F.col("previous_amount").cast("double") - 1,
        ).alias("growth"),
    )


YEARLY_GROWTH_SQL = f"""
WITH y AS (SELECT transaction_year, sum(amount) AS amount FROM ({BOOKED_SQL})
           WHERE booking_date IS NOT NULL GROUP BY transaction_year)
SELECT y.transaction_year, CAST(y.amount AS DOUBLE) AS amount, CAST(p.amount AS DOUBLE) AS previous_amount,
       CASE WHEN p.amount <> 0 THEN CAST(y.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) - 1 END AS growth
FROM y LEFT JOIN y p ON p.transaction_year = y.transaction_year - 1
"""


def cumulative_monthly_amount(spark: SparkSession, root: str) -> DataFrame:
    """Booked amount per month and the running total over all months so far.

    The running total is a window over the per-month sums, one row per
    calendar month present, so its single ordered partition stays small.
    """
    months = (
        _dated(spark, root, "amount")
        .where(F.col("amount").isNotNull())
        .groupBy("transaction_year", "transaction_month")
        .agg(F.sum("amount").alias("amount"))
    )
    running = Window.orderBy("transaction_year", "transaction_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "transaction_year",
        "transaction_month",
        F.col("amount").cast("double").alias("amount"),
        F.sum("amount").over(running).cast("double").alias("cumulative_amount"),
    )


CUMULATIVE_MONTHLY_AMOUNT_SQL = f"""
WITH m AS (SELECT transaction_year, transaction_month, sum(amount) AS amount FROM ({BOOKED_SQL})
           WHERE booking_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT transaction_year, transaction_month, CAST(amount AS DOUBLE) AS amount,
       CAST(sum(amount) OVER (ORDER BY transaction_year, transaction_month) AS DOUBLE) AS cumulative_amount
FROM m
"""


def district_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Booked transactions and amount per branch district and calendar month."""
    located = _located_partials(
        _dated(spark, root, "account_id", "amount"), spark, root, ["transaction_year", "transaction_month"],
        [F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")],
    )
    return located.groupBy("district_id", "district_name", "transaction_year", "transaction_month").agg(
        F.sum("n").alias("transactions"), money_sum("s").alias("amount")
    )


DISTRICT_MONTHLY_VOLUME_SQL = f"""
SELECT district_id, district_name, transaction_year, transaction_month, count(*) AS transactions,
       CAST(sum(amount) AS DOUBLE) AS amount
FROM ({LOCATED_SQL}) WHERE booking_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def region_yearly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Booked transactions, accounts and amount per region (spelling unified) and year."""
    located = _located_partials(
        _dated(spark, root, "account_id", "amount"), spark, root, ["transaction_year"],
        [F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")],
    )
    return located.groupBy("region", "transaction_year").agg(
        F.sum("n").alias("transactions"),
        F.countDistinct("account_id").alias("accounts"),
        money_sum("s").alias("amount"),
    )


REGION_YEARLY_VOLUME_SQL = f"""
SELECT region, transaction_year, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
       CAST(sum(amount) AS DOUBLE) AS amount
FROM ({LOCATED_SQL}) WHERE booking_date IS NOT NULL GROUP BY 1, 2
"""


def rollup_region_district_year(spark: SparkSession, root: str) -> DataFrame:
    """Booked amount at total, region, district and year levels in one result."""
    located = _located_partials(
        _booked(spark, root, "account_id", "amount"), spark, root, ["transaction_year"],
        [F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")],
    )
    rolled = located.rollup("region", "district_id", "transaction_year").agg(
        F.sum("n").alias("transactions"), money_sum("s").alias("amount"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 7, "total")
        .when(F.col("gid") == 3, "region")
        .when(F.col("gid") == 1, "district")
        .otherwise("year")
    )
    return rolled.select(
        level.alias("level"), "region", "district_id", "transaction_year", "transactions", "amount"
    )


ROLLUP_REGION_DISTRICT_YEAR_SQL = f"""
SELECT CASE grouping(region, district_id, transaction_year) WHEN 7 THEN 'total' WHEN 3 THEN 'region'
            WHEN 1 THEN 'district' ELSE 'year' END AS level,
       region, district_id, transaction_year, count(*) AS transactions, CAST(sum(amount) AS DOUBLE) AS amount
FROM ({LOCATED_SQL}) GROUP BY ROLLUP (region, district_id, transaction_year)
"""


def ops_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Booked transactions, amount and mean amount per direction and operation."""
    return _booked(spark, root, "type", "operation", "amount").groupBy("type", "operation").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("amount"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("mean_amount"),
    )


OPS_BY_TYPE_SQL = """
SELECT type, operation, count(*) AS transactions, CAST(sum(amount) AS DOUBLE) AS amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount
FROM (SELECT DISTINCT * FROM trans) GROUP BY type, operation
"""


def k_symbol_totals(spark: SparkSession, root: str) -> DataFrame:
    """Booked transactions and amount per direction and payment purpose (blank means missing)."""
    purpose = F.when(F.trim("k_symbol") != "", F.trim("k_symbol"))
    return (
        _booked(spark, root, "type", "k_symbol", "amount")
        .withColumn("purpose", purpose)
        .groupBy("type", "purpose")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("amount"))
    )


K_SYMBOL_TOTALS_SQL = """
SELECT type, nullif(trim(k_symbol), '') AS purpose, count(*) AS transactions, CAST(sum(amount) AS DOUBLE) AS amount
FROM (SELECT DISTINCT * FROM trans) GROUP BY 1, 2
"""

# The operations that get their own pivot column, as sent in the transaction file.
PIVOT_OPERATIONS = ("CASH_IN", "XFER_IN", "CASH_OUT", "CARD_OUT", "XFER_OUT")


def monthly_operation_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Booked amount per calendar month, one column per operation."""
    op = F.col("operation")
    cells = [money_sum(F.when(op == name, F.col("amount"))).alias(name.lower()) for name in PIVOT_OPERATIONS]
    cells.append(money_sum(F.when(op.isNull(), F.col("amount"))).alias("no_operation"))
    cells.append(money_sum(F.when(~op.isin(*PIVOT_OPERATIONS), F.col("amount"))).alias("other_operation"))
    return _dated(spark, root, "operation", "amount").groupBy("transaction_year", "transaction_month").agg(*cells)


MONTHLY_OPERATION_PIVOT_SQL = f"""
SELECT transaction_year, transaction_month,
       CAST(sum(CASE WHEN operation = 'CASH_IN' THEN amount END) AS DOUBLE) AS cash_in,
       CAST(sum(CASE WHEN operation = 'XFER_IN' THEN amount END) AS DOUBLE) AS xfer_in,
       CAST(sum(CASE WHEN operation = 'CASH_OUT' THEN amount END) AS DOUBLE) AS cash_out,
       CAST(sum(CASE WHEN operation = 'CARD_OUT' THEN amount END) AS DOUBLE) AS card_out,
       CAST(sum(CASE WHEN operation = 'XFER_OUT' THEN amount END) AS DOUBLE) AS xfer_out,
       CAST(sum(CASE WHEN operation IS NULL THEN amount END) AS DOUBLE) AS no_operation,
       CAST(sum(CASE WHEN operation NOT IN ('CASH_IN', 'XFER_IN', 'CASH_OUT', 'CARD_OUT', 'XFER_OUT')
                     THEN amount END) AS DOUBLE) AS other_operation
FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with at least one booked transaction, per calendar month."""
    return _dated(spark, root, "account_id").groupBy("transaction_year", "transaction_month").agg(
        F.countDistinct("account_id").alias("active_accounts"), F.count(F.lit(1)).alias("transactions")
    )


MONTHLY_ACTIVE_ACCOUNTS_SQL = f"""
SELECT transaction_year, transaction_month, count(DISTINCT account_id) AS active_accounts, count(*) AS transactions
FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL GROUP BY 1, 2
"""


def account_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Credits, debits, net flow and booked transactions per account and month."""
    kind = F.col("type")
    credits = F.coalesce(F.sum(F.when(kind == "CREDIT", F.col("amount"))), F.lit(0))
    debits = F.coalesce(F.sum(F.when(kind == "DEBIT", F.col("amount"))), F.lit(0))
    agg = _dated(spark, root, "account_id", "type", "amount").groupBy("account_id", "transaction_year", "transaction_month").agg(
        credits.alias("credits"), debits.alias("debits"), F.count(F.lit(1)).alias("transactions")
    )
    return agg.select(
        "account_id",
        "transaction_year",
        "transaction_month",
        F.col("credits").cast("decimal(18,2)").alias("credits"),
        F.col("debits").cast("decimal(18,2)").alias("debits"),
        (F.col("credits") - F.col("debits")).cast("decimal(18,2)").alias("net"),
        "transactions",
    )


ACCOUNT_MONTHLY_SUMMARY_SQL = f"""
SELECT account_id, transaction_year, transaction_month,
       CAST(coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0) AS DECIMAL(18,2)) AS credits,
       CAST(coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0) AS DECIMAL(18,2)) AS debits,
       CAST(coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0)
            - coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0) AS DECIMAL(18,2)) AS net,
       count(*) AS transactions
FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL GROUP BY 1, 2, 3
"""


def account_latest_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each account's balance after its latest booking (latest date, then highest trans_id)."""
    latest = F.max(F.struct("booking_date", "trans_id", "balance"))
    return (
        _dated(spark, root, "account_id", "balance")
        .groupBy("account_id")
        .agg(latest.alias("m"))
        .select("account_id", F.col("m.booking_date").alias("booking_date"), "m.trans_id", "m.balance")
    )


ACCOUNT_LATEST_BALANCE_SQL = f"""
SELECT account_id, booking_date, trans_id, balance FROM (
  SELECT account_id, booking_date, trans_id, balance,
         row_number() OVER (PARTITION BY account_id ORDER BY booking_date DESC, trans_id DESC) AS rn
  FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL) WHERE rn = 1
"""


def account_first_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """First and last booking date, active days and transactions per account."""
    return _dated(spark, root, "account_id").groupBy("account_id").agg(
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
        F.countDistinct("booking_date").alias("active_days"),
        F.count(F.lit(1)).alias("transactions"),
    )


ACCOUNT_FIRST_LAST_ACTIVITY_SQL = f"""
SELECT account_id, min(booking_date) AS first_date, max(booking_date) AS last_date,
       count(DISTINCT booking_date) AS active_days, count(*) AS transactions
FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL GROUP BY account_id
"""


def account_activity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Longest quiet period between consecutive booking days of each account.

    The ordered pass runs over distinct booking days, at most one row per
    account and calendar day, so a very busy account stays a small partition.
    """
    days = _dated(spark, root, "account_id").select("account_id", "booking_date").distinct()
    w = Window.partitionBy("account_id").orderBy("booking_date")
    gaps = days.select(
        "account_id",
        F.lag("booking_date").over(w).alias("gap_start"),
        F.datediff("booking_date", F.lag("booking_date").over(w)).alias("gap"),
    ).where(F.col("gap").isNotNull())
    best = F.min(F.struct((-F.col("gap")).alias("neg_gap"), F.col("gap_start")))
    return gaps.groupBy("account_id").agg(best.alias("b")).select(
        "account_id", (-F.col("b.neg_gap")).cast("int").alias("longest_gap_days"), F.col("b.gap_start")
    )


ACCOUNT_ACTIVITY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT account_id, booking_date FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL),
g AS (SELECT account_id, lag(booking_date) OVER (PARTITION BY account_id ORDER BY booking_date) AS gap_start,
             booking_date - lag(booking_date) OVER (PARTITION BY account_id ORDER BY booking_date) AS gap
      FROM d)
SELECT account_id, CAST(gap AS INTEGER) AS longest_gap_days, gap_start FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY gap DESC, gap_start) AS rn
  FROM g WHERE gap IS NOT NULL) WHERE rn = 1
"""


def account_rolling_30d(spark: SparkSession, root: str) -> DataFrame:
    """Per booked transaction, the account's count and net flow over the 30 days ending that day.

    The 30-day window slides over per-day totals (one row per account and
    day) and is joined back to the transactions on (account, day), which also
    spreads a busy account over many join partitions.
    """
    rows = _dated(spark, root, "account_id", "type", "amount")
    daily = daily_flows(rows).withColumn("day", F.unix_date("booking_date"))
    w = Window.partitionBy("account_id").orderBy("day").rangeBetween(-29, 0)
    rolled = daily.select(
        "account_id",
        "booking_date",
        F.sum("day_transactions").over(w).alias("window_transactions"),
        F.sum("day_net").over(w).cast("decimal(18,2)").alias("window_net"),
    )
    return rows.select("trans_id", "account_id", "booking_date").join(rolled, ["account_id", "booking_date"]).select(
        "trans_id", "account_id", "booking_date", "window_transactions", "window_net"
    )


ACCOUNT_ROLLING_30D_SQL = f"""
WITH b AS (SELECT * FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL)
SELECT t.trans_id, t.account_id, t.booking_date, count(*) AS window_transactions,
       CAST(coalesce(sum(CASE WHEN o.type = 'CREDIT' THEN o.amount WHEN o.type = 'DEBIT' THEN -o.amount END), 0)
            AS DECIMAL(18,2)) AS window_net
FROM b t JOIN b o ON o.account_id = t.account_id
 AND o.booking_date BETWEEN t.booking_date - INTERVAL 29 DAY AND t.booking_date
GROUP BY t.trans_id, t.account_id, t.booking_date
"""


def top_accounts_by_amount(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k accounts with the largest total booked amount, ranked 1..k.

    A top-k sort keeps only k rows per partition before the final merge.
    """
    per_account = (
        _booked(spark, root, "account_id", "amount")
        .groupBy("account_id")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions"))
        .where(F.col("amount").isNotNull())
    )
    top = per_account.orderBy(F.col("amount").desc(), F.col("account_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("account_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "account_id", F.col("amount").cast("decimal(18,2)").alias("amount"),
        "transactions",
    )


TOP_ACCOUNTS_BY_AMOUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, account_id) AS INTEGER) AS rank, account_id,
       CAST(amount AS DECIMAL(18,2)) AS amount, transactions
FROM (SELECT account_id, sum(amount) AS amount, count(*) AS transactions FROM (SELECT DISTINCT * FROM trans)
      GROUP BY account_id HAVING sum(amount) IS NOT NULL)
ORDER BY amount DESC, account_id LIMIT 100
"""


def top_operations_per_district(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most frequent operations in each branch district."""
    partial = (
        _booked(spark, root, "account_id", "operation")
        .where(F.col("operation").isNotNull())
        .groupBy("account_id", "operation")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    located = partial.join(account_districts(read_table(spark, root, "account")), "account_id")
    counts = located.groupBy("district_id", "operation").agg(F.sum("n").alias("transactions"))
    w = Window.partitionBy("district_id").orderBy(F.col("transactions").desc(), F.col("operation").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("district_id", "rank", "operation", "transactions")
    )


TOP_OPERATIONS_PER_DISTRICT_SQL = """
SELECT district_id, CAST(rank AS INTEGER) AS rank, operation, transactions FROM (
  SELECT district_id, operation, count(*) AS transactions,
         row_number() OVER (PARTITION BY district_id ORDER BY count(*) DESC, operation) AS rank
  FROM (SELECT DISTINCT * FROM trans) t
  JOIN (SELECT DISTINCT account_id, district_id FROM account WHERE district_id IS NOT NULL) a
    ON t.account_id = a.account_id
  WHERE operation IS NOT NULL GROUP BY district_id, operation) WHERE rank <= 3
"""


def account_overdrafts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose balance went below zero: how often, how deep, since when."""
    return (
        _dated(spark, root, "account_id", "balance")
        .where(F.col("balance") < 0)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("negative_rows"),
            F.min("balance").alias("lowest_balance"),
            F.min("booking_date").alias("first_negative_date"),
        )
    )


ACCOUNT_OVERDRAFTS_SQL = f"""
SELECT account_id, count(*) AS negative_rows, min(balance) AS lowest_balance, min(booking_date) AS first_negative_date
FROM ({BOOKED_SQL}) WHERE booking_date IS NOT NULL AND balance < 0 GROUP BY account_id
"""


def large_transaction_alerts(spark: SparkSession, root: str, threshold: str = "1000000.00") -> DataFrame:
    """Booked transactions at or above an amount threshold, with their account's district."""
    big = distinct_bookings(
        read_table(spark, root, "trans").where(F.col("amount") >= F.lit(threshold).cast("decimal(18,2)")),
        "account_id", "date", "type", "operation", "amount")
    # An account that also has a real district gives no row for a missing one.
    return big.join(account_districts(read_table(spark, root, "account")), "account_id", "left").select(
        "trans_id", "account_id", "date", "type", "operation", "amount", "district_id"
    )


LARGE_TRANSACTION_ALERTS_SQL = """
SELECT t.trans_id, t.account_id, t.date, t.type, t.operation, t.amount, a.district_id
FROM (SELECT DISTINCT * FROM trans) t
LEFT JOIN (SELECT DISTINCT account_id, district_id FROM account) a ON t.account_id = a.account_id
WHERE t.amount >= 1000000.00
"""


def exact_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile of booked amount per operation."""
    q = exact_quantiles(
        distinct_bookings(read_table(spark, root, "trans"), "operation", "amount"), "operation", "amount",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return q.select("operation", F.col("n").alias("rows"), "p50", "p90", "p99")


EXACT_AMOUNT_QUANTILES_SQL = """
SELECT operation, count(*) AS rows,
       quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.9) AS p90, quantile_disc(amount, 0.99) AS p99
FROM (SELECT DISTINCT * FROM trans) WHERE amount IS NOT NULL GROUP BY operation
"""


def partner_bank_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfer count, volume, partner accounts and own accounts per partner bank and direction."""
    return (
        distinct_bookings(read_table(spark, root, "trans"), "bank", "type", "amount", "account", "account_id")
        .where(F.col("bank").isNotNull())
        .groupBy("bank", "type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
            F.countDistinct("account").alias("partner_accounts"),
            F.countDistinct("account_id").alias("own_accounts"),
        )
    )


PARTNER_BANK_FLOWS_SQL = """
SELECT bank, type, count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT account) AS partner_accounts, count(DISTINCT account_id) AS own_accounts
FROM (SELECT DISTINCT * FROM trans) WHERE bank IS NOT NULL GROUP BY bank, type
"""


def approx_distinct_partners_by_bank(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Transfers and an estimate of distinct partner accounts per partner bank (HyperLogLog++)."""
    return (
        read_table(spark, root, "trans")
        .where(F.col("bank").isNotNull() & F.col("account").isNotNull())
        .groupBy("bank")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("account", rsd).alias("approx_partners"),
        )
    )


def sample_transactions_by_month(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of booked transactions, stratified by calendar month.

    Each distinct row is kept when a seeded hash of its trans_id falls below
    ``fraction``, so every row is an independent draw and the sample does not
    depend on partitioning or task retries.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("trans_id")), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return (
        _dated(spark, root, "account_id", "amount")
        .where(u < fraction)
        .select("trans_id", "account_id", "transaction_year", "transaction_month", "amount")
    )
