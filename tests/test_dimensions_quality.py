"""Dimension reports and data-quality jobs, checked against the same results in SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kontor.plans import dimensions, quality
from tests.oracle import assert_same, duck

CASES = [
    (dimensions, "foreign_key_orphans", dimensions.FOREIGN_KEY_ORPHANS_SQL),
    (dimensions, "dimension_duplicates", dimensions.DIMENSION_DUPLICATES_SQL),
    (dimensions, "loan_payment_consistency", dimensions.LOAN_PAYMENT_CONSISTENCY_SQL),
    (dimensions, "account_profile", dimensions.ACCOUNT_PROFILE_SQL),
    (dimensions, "owner_demographic_avg", dimensions.OWNER_DEMOGRAPHIC_AVG_SQL),
    (dimensions, "cube_age_gender_operation", dimensions.CUBE_AGE_GENDER_OPERATION_SQL),
    (dimensions, "multi_account_clients", dimensions.MULTI_ACCOUNT_CLIENTS_SQL),
    (dimensions, "card_issuance_by_year_type", dimensions.CARD_ISSUANCE_BY_YEAR_TYPE_SQL),
    (dimensions, "card_holder_demographics", dimensions.CARD_HOLDER_DEMOGRAPHICS_SQL),
    (dimensions, "account_frequency_mix", dimensions.ACCOUNT_FREQUENCY_MIX_SQL),
    (dimensions, "loan_portfolio_by_status", dimensions.LOAN_PORTFOLIO_BY_STATUS_SQL),
    (dimensions, "loan_status_by_district", dimensions.LOAN_STATUS_BY_DISTRICT_SQL),
    (quality, "quarantine_messages", quality.QUARANTINE_MESSAGES_SQL),
    (quality, "validation_summary", quality.VALIDATION_SUMMARY_SQL),
    (quality, "dedup_transactions", quality.DEDUP_TRANSACTIONS_SQL),
    (quality, "duplicate_deliveries", quality.DUPLICATE_DELIVERIES_SQL),
    (quality, "unknown_account_activity", quality.UNKNOWN_ACCOUNT_ACTIVITY_SQL),
    (quality, "late_messages", quality.LATE_MESSAGES_SQL),
    (quality, "balance_reconciliation", quality.BALANCE_RECONCILIATION_SQL),
]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, con, mod, name, sql):
    assert_same(getattr(mod, name)(spark, root), con, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd_root), duck(odd_root), sql)


def test_late_scan_blocks_do_not_change_result(spark, root, con):
    small_blocks = quality.late_messages(spark, root, block=7)
    assert_same(small_blocks, con, quality.LATE_MESSAGES_SQL)


def test_split_validated_writes_both_sides(spark, root, con, scratch_dir):
    clean, failing = quality.split_validated(spark, root, scratch_dir + "/judged")
    assert_same(failing, con, quality.QUARANTINE_MESSAGES_SQL)
    places = [df.select("partition", "offset") for df in (clean, failing)]
    everything = spark.read.parquet(root + "/trans_messages.parquet").select("partition", "offset")
    assert places[0].unionByName(places[1]).exceptAll(everything).count() == 0
    assert clean.count() + failing.count() == everything.count()
    assert clean.where("trans_id IS NULL OR amount IS NULL").count() == 0


def test_frequent_items_with_a_small_sketch(spark):
    from kontor.operators.sketches import frequent_items

    counts = {1: 500, 2: 300, **{i: 1 for i in range(3, 203)}}
    df = spark.createDataFrame([(i,) for i, n in counts.items() for _ in range(n)] + [(None,)] * 7, "x long").repartition(4)
    got = {r["item"]: (r["count"], r["total"]) for r in frequent_items(df, "x", most=5, tracked=64).collect()}
    assert {1, 2} <= got.keys() and len(got) <= 5
    assert all(total == 1000 and abs(n - counts[i]) <= 3.5 * 1000 / 64 for i, (n, total) in got.items())
