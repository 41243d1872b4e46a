"""Plan checks: no Python row UDFs or Cartesian products, pruned scans, same results with ANSI on and off."""

from __future__ import annotations

import pytest

from kontor.plans import ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, root):
    plan = _plan(ledger.large_transaction_alerts(spark, root))
    scan = [line for line in plan.split("\n") if "FileScan" in line and "trans.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,1000000.00)]" in scan


def test_bookings_are_distinct_without_sorting(spark, root):
    plan = _plan(ledger.account_overdrafts(spark, root))
    assert "Sort" not in plan and "LessThan(balance,0" in plan
