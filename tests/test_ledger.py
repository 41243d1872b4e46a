"""Reports over booked transactions, checked against the same results in SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kontor.plans import ledger
from tests.oracle import assert_same, duck

CASES = [
    ("monthly_trend_by_year", ledger.MONTHLY_TREND_BY_YEAR_SQL),
    ("yearly_growth", ledger.YEARLY_GROWTH_SQL),
    ("cumulative_monthly_amount", ledger.CUMULATIVE_MONTHLY_AMOUNT_SQL),
    ("district_monthly_volume", ledger.DISTRICT_MONTHLY_VOLUME_SQL),
    ("region_yearly_volume", ledger.REGION_YEARLY_VOLUME_SQL),
    ("rollup_region_district_year", ledger.ROLLUP_REGION_DISTRICT_YEAR_SQL),
    ("ops_by_type", ledger.OPS_BY_TYPE_SQL),
    ("k_symbol_totals", ledger.K_SYMBOL_TOTALS_SQL),
    ("monthly_operation_pivot", ledger.MONTHLY_OPERATION_PIVOT_SQL),
    ("monthly_active_accounts", ledger.MONTHLY_ACTIVE_ACCOUNTS_SQL),
    ("account_monthly_summary", ledger.ACCOUNT_MONTHLY_SUMMARY_SQL),
    ("account_latest_balance", ledger.ACCOUNT_LATEST_BALANCE_SQL),
    ("account_first_last_activity", ledger.ACCOUNT_FIRST_LAST_ACTIVITY_SQL),
    ("account_activity_gaps", ledger.ACCOUNT_ACTIVITY_GAPS_SQL),
    ("account_rolling_30d", ledger.ACCOUNT_ROLLING_30D_SQL),
    ("top_accounts_by_amount", ledger.TOP_ACCOUNTS_BY_AMOUNT_SQL),
    ("top_operations_per_district", ledger.TOP_OPERATIONS_PER_DISTRICT_SQL),
    ("account_overdrafts", ledger.ACCOUNT_OVERDRAFTS_SQL),
    ("large_transaction_alerts", ledger.LARGE_TRANSACTION_ALERTS_SQL),
    ("exact_amount_quantiles", ledger.EXACT_AMOUNT_QUANTILES_SQL),
    ("partner_bank_flows", ledger.PARTNER_BANK_FLOWS_SQL),
]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    assert_same(getattr(ledger, name)(spark, root), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, sql):
    assert_same(getattr(ledger, name)(spark, odd_root), duck(odd_root), sql)


def test_quantiles_do_not_depend_on_partitioning(spark):
    from kontor.operators.ledger import exact_quantiles

    rows = [("a", i) for i in range(1, 1001)] + [(None, 5), (None, 1), ("b", 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    for parts in (1, 3, 17):
        got = {r["g"]: (r["n"], r["p50"], r["p90"], r["p99"]) for r in exact_quantiles(
            df, "g", "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, partitions=parts).collect()}
        assert got == {"a": (1000, 500, 900, 990), None: (2, 1, 5, 5), "b": (1, 3, 3, 3)}


def test_sample_within_binomial_bound(spark, root, con):
    fraction = 0.01
    got = ledger.sample_transactions_by_month(spark, root, fraction=fraction, seed=11)
    kept = {(r[0], r[1]): r[2] for r in got.groupBy("transaction_year", "transaction_month").count().collect()}
    strata = con.execute(
        f"SELECT transaction_year, transaction_month, count(*) FROM ({ledger.BOOKED_SQL}) "
        "WHERE booking_date IS NOT NULL GROUP BY 1, 2").fetchall()
    for y, m, n in strata:
        k = kept.get((y, m), 0)
        assert abs(k - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
    assert got.count() == got.select("trans_id").distinct().count()
    again = ledger.sample_transactions_by_month(spark, root, fraction=fraction, seed=11).repartition(5)
    assert sorted(r[0] for r in again.select("trans_id").collect()) == sorted(r[0] for r in got.select("trans_id").collect())


def test_partner_estimates_within_bound(spark, root, con):
    got = {r["bank"]: r for r in ledger.approx_distinct_partners_by_bank(spark, root).collect()}
    want = con.execute("SELECT bank, count(*), count(DISTINCT account) FROM trans "
                       "WHERE bank IS NOT NULL AND account IS NOT NULL GROUP BY bank").fetchall()
    assert len(got) == len(want)
    for bank, n, exact in want:
        r = got[bank]
        assert r["transactions"] == n
        assert abs(r["approx_partners"] - exact) <= (1 if exact < 20 else 0.05 * exact)
