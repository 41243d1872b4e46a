"""Statements, daily balances and arrears on rows worked out by hand, and against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontor.plans import statements
from kontor.sources import tables
from kontor.sources.tables import read_table
from tests.oracle import assert_same, duck
from tests.small_tables import write_files

# (trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account)
TRANS = [
    (3, 1, "000131", "CREDIT", None, Decimal("100.00"), Decimal("100.00"), None, None, None),
    (2, 1, "000203", "DEBIT", None, Decimal("30.00"), Decimal("70.00"), "LOAN", None, None),
    (2, 1, "000203", "DEBIT", None, Decimal("30.00"), Decimal("70.00"), "LOAN", None, None),
    (5, 1, "000203", "DEBIT", None, None, Decimal("60.00"), "LOAN", None, None),
    (4, 1, "000410", "CREDIT", None, Decimal("5.00"), Decimal("65.00"), None, None, None),
    (6, 2, "000302", "CREDIT", None, Decimal("8.00"), Decimal("8.00"), None, None, None),
    (7, 2, "931301", "CREDIT", None, Decimal("9.00"), Decimal("17.00"), None, None, None),
]
ACCOUNT = [(1, 1, " monthly", "930101"), (1, 1, "AFTER TRANSACTION", "930101"), (2, 1, "WEEKLY", "930101"),
           (2, 1, "weekly", "930101"), (3, 1, None, "930101")]
LOAN = [(10, 1, "000131", Decimal("120.00"), 12, Decimal("10.00"), "C"), (11, 1, "000204", Decimal("120.00"), 1, Decimal("10.00"), None),
        (12, 2, "000229", Decimal("9.00"), 3, Decimal("3.00"), "A"), (13, 9, "bad", Decimal("9.00"), 3, Decimal("3.00"), "B")]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_files(spark, str(tmp_path_factory.mktemp("bank")), {"trans": TRANS, "account": ACCOUNT, "loan": LOAN})


def rows(df):
    as_plain = lambda v: float(v) if isinstance(v, Decimal) else f"{v:%m%d}" if isinstance(v, dt.date) else v
    return sorted((tuple(map(as_plain, r)) for r in df.collect()), key=str)


def test_statements_by_hand(spark, small, scratch_dir):
    issued = statements.issue_statements(read_table(spark, small, "trans"), read_table(spark, small, "account"), scratch_dir + "/out")
    assert rows(issued) == sorted([
        (1, "MONTHLY", "0101", "0131", 3, None, 100.0, 0.0, 100.0, 1),
        (1, "MONTHLY", "0201", "0229", 5, 100.0, 0.0, 30.0, 60.0, 2),
        (1, "MONTHLY", "0401", "0430", 4, 60.0, 5.0, 0.0, 65.0, 1),
        (1, "AFTER TRANSACTION", "0131", "0131", 3, None, 100.0, 0.0, 100.0, 1),
        (1, "AFTER TRANSACTION", "0203", "0203", 2, 100.0, 0.0, 30.0, 70.0, 1),
        (1, "AFTER TRANSACTION", "0203", "0203", 5, 70.0, 0.0, 0.0, 60.0, 1),
        (1, "AFTER TRANSACTION", "0410", "0410", 4, 60.0, 5.0, 0.0, 65.0, 1),
        (2, "WEEKLY", "0228", "0305", 6, None, 8.0, 0.0, 8.0, 1)], key=str)
    lines = spark.read.parquet(scratch_dir + "/out/lines").select(*statements.STATEMENT, "trans_id")
    assert rows(lines) == sorted([
        (1, "MONTHLY", 3, 3), (1, "MONTHLY", 5, 2), (1, "MONTHLY", 5, 5), (1, "MONTHLY", 4, 4), (2, "WEEKLY", 6, 6),
        *((1, "AFTER TRANSACTION", k, k) for k in (2, 3, 4, 5))], key=str)


def test_daily_balances_by_hand(spark, small):
    assert rows(statements.average_daily_balance(spark, small)) == sorted([
        (1, 2000, 1, 1, 100.0, 100.0),
        (1, 2000, 2, 29, (2 * 100 + 27 * 60) / 29, 60.0),
        (1, 2000, 3, 31, 60.0, 60.0),
        (1, 2000, 4, 30, (9 * 60 + 21 * 65) / 30, 65.0),
        (2, 2000, 3, 30, 8.0, 8.0), (2, 2000, 4, 30, 8.0, 8.0)], key=str)


def test_arrears_by_hand(spark, small):
    # The latest booking is on 10 April. Loan 10 falls due on 29 February and 31 March.
    assert rows(statements.loan_arrears(spark, small)) == sorted([
        (10, 1, "C", 2, 20.0, 30.0, -10.0), (11, 1, None, 1, 10.0, 0.0, 10.0),
        (12, 2, "A", 1, 3.0, 0.0, 3.0), (13, 9, "B", None, None, None, None)], key=str)


@pytest.mark.parametrize("job, sql", [
    (statements.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
    (statements.average_daily_balance, statements.AVERAGE_DAILY_BALANCE_SQL),
    (statements.loan_arrears, statements.LOAN_ARREARS_SQL)])
def test_stored_tables_match_sql(spark, root, odd_root, job, sql):
    for folder in (root, odd_root):
        assert_same(job(spark, folder), duck(folder), sql)


def test_balances_get_more_tasks_for_more_months(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 1)
    # One booking each, and a balance for each of twelve months.
    spark.createDataFrame([(1, 1, "930115", 5), (2, 2, "931215", 7)], "trans_id long, account_id long, date string, balance long").select(
        "trans_id", "account_id", "date", F.col("balance").cast("decimal(18,2)")).write.parquet(scratch_dir + "/trans.parquet")
    found = statements.average_daily_balance(spark, scratch_dir)
    assert found.count() == 13
    assert found.rdd.getNumPartitions() == 15
