"""Spark ML jobs: out-of-sample loan scores, segments, anomaly scores and forecasts."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from kontor.models import behaviour, loans
from kontor.sources.tables import read_table
from tests.conftest import data_root


def test_cross_fitted_scores_cover_labelled_loans(spark, root, scratch_dir):
    scores, auc = loans.train_default_model(spark, root, scratch_dir + "/model")
    n = read_table(spark, root, "loan").where(F.col("status").isNotNull()).count()
    rows = scores.collect()
    assert len(rows) == n and len({r["loan_id"] for r in rows}) == n
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert all(r["label"] in (0, 1) for r in rows)
    assert os.path.isdir(scratch_dir + "/model/model")
    ranked = loans.score_running_loans(spark, root, scratch_dir + "/model").orderBy("risk_rank").collect()
    assert [r["risk_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a["score"] >= b["score"] for a, b in zip(ranked, ranked[1:]))


def test_default_model_meets_quality_floor(spark, scratch_dir):
    root = data_root("sf0.1")
    scores, auc = loans.train_default_model(spark, root, scratch_dir + "/model")
    assert scores.count() >= 500
    assert auc >= 0.6, auc


def test_features_ignore_later_transactions(spark, root):
    from kontor.models.features import loan_features

    loan = read_table(spark, root, "loan").orderBy("loan_id").limit(20)
    base = {r["loan_id"]: r["n_trans"] for r in loan_features(spark, root, loan).collect()}
    # Moving every loan date to the first possible day leaves no earlier history.
    early = loan.withColumn("date", F.lit("000101"))
    assert all(r["n_trans"] == 0 for r in loan_features(spark, root, early).collect())
    assert any(v > 0 for v in base.values())


def test_segments_cover_accounts(spark, root):
    seg = behaviour.account_segments(spark, root)
    assert seg.select("segment").distinct().count() <= 5
    assert seg.count() == seg.select("account_id").distinct().count()


def test_anomaly_scores_match_direct_history(spark, root):
    got = {r["trans_id"]: r["score"] for r in behaviour.transaction_anomaly_scores(spark, root).collect()}
    from kontor.operators.ledger import booked

    rows = booked(read_table(spark, root, "trans"), "account_id", "amount").where(
        F.col("booking_date").isNotNull() & (F.col("amount") > 0)).select(
        "trans_id", "account_id", "booking_date", "amount").collect()
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r["account_id"], []).append(r)
    checked = 0
    for acct, rs in list(by_acct.items())[:40]:
        for r in rs:
            prev = [math.log(float(o["amount"])) for o in rs if o["booking_date"] < r["booking_date"]]
            if len(prev) < 5:
                assert got[r["trans_id"]] is None
                continue
            mean = sum(prev) / len(prev)
            std = math.sqrt(sum((p - mean) ** 2 for p in prev) / (len(prev) - 1))
            want = abs(math.log(float(r["amount"])) - mean) / max(std, 1e-9)
            assert abs(got[r["trans_id"]] - want) <= 1e-6 * max(1.0, want)
            checked += 1
    assert checked > 0


def test_forecast_has_horizon_rows_per_district(spark, root):
    f = behaviour.monthly_amount_forecast(spark, root, horizon=3)
    per = {r[0]: r[1] for r in f.groupBy("district_id").count().collect()}
    assert per and all(v == 3 for v in per.values())
    assert f.where(F.col("forecast_amount").isNull()).count() == 0
