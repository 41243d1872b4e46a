"""Reports over the dimension tables: accounts, clients, dispositions, cards, loans.

Owners are the disposition rows of type OWNER (any case). Transactions are
reduced per account before they meet dispositions or clients, so the
transaction side shrinks before any join and a busy account is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.dates import short_date
from kontor.operators.enrich import account_districts, district_names
from kontor.operators.joins import join_small
from kontor.operators.ledger import distinct_bookings, money_sum
from kontor.schemas import SOURCE_KEYS, SOURCE_LINKS
from kontor.sources.tables import read_table


def _owners(spark: SparkSession, root: str) -> DataFrame:
    """(account_id, client_id) for every owner disposition row."""
    return (
        read_table(spark, root, "dispo")
        .where(F.upper("type") == "OWNER")
        .select("account_id", "client_id")
    )


def _clients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "client").select("client_id", "gender", "age_levels", "district_id", "age").distinct()


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-null foreign key has no parent, on every link between the bank tables."""
    parts = []
    for edge, child, col, parent, pcol in SOURCE_LINKS:
        key = read_table(spark, root, child).columns[0]
        rows = read_table(spark, root, child).select(
            F.col(key).alias("child_key"), F.col(col).alias("fk_value")
        ).where(F.col("fk_value").isNotNull()).distinct()
        parents = read_table(spark, root, parent).select(F.col(pcol).alias("fk_value")).distinct()
        parts.append(rows.join(parents, "fk_value", "left_anti").select(
            F.lit(edge).alias("edge"), "child_key", "fk_value"))
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{edge}' AS edge, c.{SOURCE_KEYS[child]} AS child_key, c.{col} AS fk_value FROM {child} c
    WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"""
    for edge, child, col, parent, pcol in SOURCE_LINKS
)


def dimension_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring in more than one source row, and how many versions they have."""
    parts = []
    for table, key in SOURCE_KEYS.items():
        df = read_table(spark, root, table)
        cols = df.columns
        parts.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*cols)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "rows", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, parts)


DIMENSION_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, count(*) AS rows,
    count(DISTINCT t) AS distinct_rows FROM {table} t GROUP BY {key} HAVING count(*) >= 2"""
    for table, key in SOURCE_KEYS.items()
)


def loan_payment_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose amount differs from duration times monthly payment."""
    loan = read_table(spark, root, "loan")
    expected = (F.col("duration") * F.col("payments"))
    return loan.where(F.col("amount") != expected).select(
        "loan_id",
        "amount",
        expected.cast("decimal(18,2)").alias("expected_amount"),
        (F.col("amount") - expected).cast("decimal(18,2)").alias("difference"),
    )


LOAN_PAYMENT_CONSISTENCY_SQL = """
SELECT loan_id, amount, CAST(duration * payments AS DECIMAL(18,2)) AS expected_amount,
       CAST(amount - duration * payments AS DECIMAL(18,2)) AS difference
FROM loan WHERE amount <> duration * payments
"""


def account_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: district, owner, dispositions, cards, loan status and transaction totals."""
    account = read_table(spark, root, "account")
    ids = account.select("account_id").distinct()
    home = account.groupBy("account_id").agg(F.min("district_id").alias("district_id"))
    names = district_names(read_table(spark, root, "district")).select("district_id", "district_name")
    dispo = read_table(spark, root, "dispo")
    disp = dispo.groupBy("account_id").agg(
        F.min(F.when(F.upper("type") == "OWNER", F.col("client_id"))).alias("owner_client_id"),
        F.count(F.lit(1)).alias("dispositions"),
    )
    cards = (
        read_table(spark, root, "card").select("disp_id")
        .join(dispo.select("disp_id", "account_id"), "disp_id")
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("cards"))
    )
    loans = read_table(spark, root, "loan").groupBy("account_id").agg(
        F.max_by("status", "loan_id").alias("loan_status")
    )
    txn = distinct_bookings(read_table(spark, root, "trans"), "account_id", "amount").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")
    )
    out = (
        ids.join(home, "account_id", "left")
        .join(disp, "account_id", "left")
        .join(cards, "account_id", "left")
        .join(loans, "account_id", "left")
        .join(txn, "account_id", "left")
    )
    out = join_small(out, names, "district_id", "left")
    return out.select(
        "account_id",
        "district_id",
        "district_name",
        "owner_client_id",
        F.coalesce("dispositions", F.lit(0)).cast("bigint").alias("dispositions"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        "loan_status",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


ACCOUNT_PROFILE_SQL = """
WITH ids AS (SELECT DISTINCT account_id FROM account),
home AS (SELECT account_id, min(district_id) AS district_id FROM account GROUP BY account_id),
disp AS (SELECT account_id, min(CASE WHEN upper(type) = 'OWNER' THEN client_id END) AS owner_client_id,
                count(*) AS dispositions FROM dispo GROUP BY account_id),
cards AS (SELECT d.account_id, count(*) AS cards FROM card c JOIN dispo d ON c.disp_id = d.disp_id GROUP BY 1),
loans AS (SELECT account_id, status AS loan_status FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loan_id DESC) AS rn FROM loan) WHERE rn = 1),
txn AS (SELECT account_id, count(*) AS transactions, sum(amount) AS amount
        FROM (SELECT DISTINCT * FROM trans) GROUP BY account_id)
SELECT i.account_id, h.district_id, d.A2 AS district_name, p.owner_client_id,
       coalesce(p.dispositions, 0) AS dispositions, coalesce(c.cards, 0) AS cards, l.loan_status,
       coalesce(t.transactions, 0) AS transactions, CAST(coalesce(t.amount, 0) AS DECIMAL(18,2)) AS amount
FROM ids i LEFT JOIN home h USING (account_id) LEFT JOIN district d ON d.A1 = h.district_id
LEFT JOIN disp p USING (account_id) LEFT JOIN cards c USING (account_id)
LEFT JOIN loans l USING (account_id) LEFT JOIN txn t USING (account_id)
"""


def _owner_pairs(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Booked transactions reduced per (account_id, *keys), paired with each owner's demographics."""
    partial = distinct_bookings(read_table(spark, root, "trans"), "account_id", "amount", *keys).groupBy("account_id", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.count("amount").alias("c")
    )
    owners = _owners(spark, root).join(_clients(spark, root).select("client_id", "gender", "age_levels"), "client_id")
    return partial.join(owners, "account_id")


def owner_demographic_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean booked amount per age band and gender of the account's owners."""
    pairs = _owner_pairs(spark, root, [])
    agg = pairs.groupBy("age_levels", "gender").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("transactions")
    )
    return agg.select(
        "age_levels", "gender",
        F.when(F.col("c") > 0, F.col("s").cast("double") / F.col("c")).alias("avg_amount"),
        "transactions",
    )


OWNER_PAIRS_SQL = """
SELECT t.*, c.age_levels, c.gender
FROM (SELECT DISTINCT * FROM trans) t
JOIN dispo d ON d.account_id = t.account_id AND upper(d.type) = 'OWNER'
JOIN (SELECT DISTINCT client_id, district_id, gender, age, age_levels FROM client) c ON c.client_id = d.client_id
"""

OWNER_DEMOGRAPHIC_AVG_SQL = f"""
SELECT age_levels, gender, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount, count(*) AS transactions
FROM ({OWNER_PAIRS_SQL}) GROUP BY age_levels, gender
"""


def cube_age_gender_operation(spark: SparkSession, root: str) -> DataFrame:
    """Booked amount over all combinations of owner age band, owner gender and operation."""
    pairs = _owner_pairs(spark, root, ["operation"])
    cubed = pairs.cube("age_levels", "gender", "operation").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("n").alias("transactions"),
        money_sum("s").alias("amount"),
    )
    return cubed.select("grouping", "age_levels", "gender", "operation", "transactions", "amount")


CUBE_AGE_GENDER_OPERATION_SQL = f"""
SELECT CAST(grouping(age_levels, gender, operation) AS INTEGER) AS "grouping", age_levels, gender, operation,
       count(*) AS transactions, CAST(sum(amount) AS DOUBLE) AS amount
FROM ({OWNER_PAIRS_SQL}) GROUP BY CUBE (age_levels, gender, operation)
"""


def multi_account_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients linked to two or more accounts, with how many of them they own."""
    dispo = read_table(spark, root, "dispo")
    return (
        dispo.groupBy("client_id")
        .agg(
            F.countDistinct("account_id").alias("accounts"),
            F.countDistinct(F.when(F.upper("type") == "OWNER", F.col("account_id"))).alias("owned_accounts"),
        )
        .where(F.col("accounts") >= 2)
    )


MULTI_ACCOUNT_CLIENTS_SQL = """
SELECT client_id, count(DISTINCT account_id) AS accounts,
       count(DISTINCT CASE WHEN upper(type) = 'OWNER' THEN account_id END) AS owned_accounts
FROM dispo GROUP BY client_id HAVING count(DISTINCT account_id) >= 2
"""


def card_issuance_by_year_type(spark: SparkSession, root: str) -> DataFrame:
    """Cards issued per year and card type (type case and spaces ignored)."""
    card = read_table(spark, root, "card")
    return card.groupBy(
        F.year(short_date(F.substring("issued", 1, 6))).alias("issue_year"),
        F.lower(F.trim("type")).alias("card_type"),
    ).agg(F.count(F.lit(1)).alias("cards"))


CARD_ISSUANCE_BY_YEAR_TYPE_SQL = """
SELECT CAST(year(CASE WHEN regexp_full_match(substr(issued, 1, 6), '[0-9]{6}')
                      THEN TRY_STRPTIME('20' || substr(issued, 1, 6), '%Y%m%d') END) AS INTEGER) AS issue_year,
       lower(trim(type)) AS card_type, count(*) AS cards
FROM card GROUP BY 1, 2
"""


def card_holder_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Cards per card type, holder gender and holder age band."""
    card = read_table(spark, root, "card").select("disp_id", "type")
    dispo = read_table(spark, root, "dispo").select("disp_id", "client_id")
    holders = card.join(dispo, "disp_id").join(_clients(spark, root), "client_id")
    return holders.groupBy(
        F.lower(F.trim("type")).alias("card_type"),
        F.upper(F.trim("gender")).alias("gender"),
        "age_levels",
    ).agg(F.count(F.lit(1)).alias("cards"))


CARD_HOLDER_DEMOGRAPHICS_SQL = """
SELECT lower(trim(k.type)) AS card_type, upper(trim(c.gender)) AS gender, c.age_levels, count(*) AS cards
FROM card k JOIN dispo d ON d.disp_id = k.disp_id
JOIN (SELECT DISTINCT client_id, district_id, gender, age, age_levels FROM client) c ON c.client_id = d.client_id
GROUP BY 1, 2, 3
"""


def account_frequency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per branch district and statement frequency (case and spaces ignored)."""
    account = read_table(spark, root, "account").distinct()
    return account.groupBy("district_id", F.upper(F.trim("frequency")).alias("frequency")).agg(
        F.countDistinct("account_id").alias("accounts")
    )


ACCOUNT_FREQUENCY_MIX_SQL = """
SELECT district_id, upper(trim(frequency)) AS frequency, count(DISTINCT account_id) AS accounts
FROM account GROUP BY 1, 2
"""


def loan_portfolio_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Loan count, volume, mean terms and share per loan status."""
    loan = read_table(spark, root, "loan")
    per = loan.groupBy("status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.avg("duration").alias("mean_duration"),
        (F.sum("payments").cast("double") / F.count("payments")).alias("mean_payments"),
    )
    # One row per status: the share is a window over that small table.
    all_loans = F.sum("loans").over(Window.partitionBy())
    return per.select(
        "status", "loans", "amount", "mean_duration", "mean_payments", (F.col("loans") / all_loans).alias("share"),
    )


LOAN_PORTFOLIO_BY_STATUS_SQL = """
SELECT status, count(*) AS loans, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       avg(duration) AS mean_duration, CAST(sum(payments) AS DOUBLE) / count(payments) AS mean_payments,
       count(*) / (SELECT count(*) FROM loan) AS share
FROM loan GROUP BY status
"""


def loan_status_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Loans and the share of bad loans (status B or D) per branch district."""
    loan = read_table(spark, root, "loan").select("account_id", "status")
    located = loan.join(account_districts(read_table(spark, root, "account")), "account_id")
    named = join_small(located, district_names(read_table(spark, root, "district")), "district_id")
    agg = named.groupBy("district_id", "district_name").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("status").isin("B", "D"), 1)).alias("bad_loans"),
    )
    return agg.withColumn("bad_share", F.col("bad_loans") / F.col("loans"))


LOAN_STATUS_BY_DISTRICT_SQL = """
SELECT a.district_id, d.A2 AS district_name, count(*) AS loans,
       count(CASE WHEN l.status IN ('B', 'D') THEN 1 END) AS bad_loans,
       count(CASE WHEN l.status IN ('B', 'D') THEN 1 END) / count(*) AS bad_share
FROM loan l JOIN (SELECT DISTINCT account_id, district_id FROM account WHERE district_id IS NOT NULL) a
  ON a.account_id = l.account_id
JOIN district d ON d.A1 = a.district_id GROUP BY 1, 2
"""
