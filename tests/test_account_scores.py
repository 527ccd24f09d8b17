"""Scores of a batch fit together, and a retrained forest scores the same after it is saved and loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditspark.operators.iforest import load_model, score_vectors
from auditspark.plans import account_scores, forest
from auditspark.sources.tables import trail_events


def test_scores_agree_across_jobs(spark, sf_small):
    scored = {(r.service, r.account_id): r for r in account_scores.batch_risk_prediction(spark, sf_small).collect()}
    alerts = {(r.service, r.account_id): r.anomaly_score for r in forest.production_alerts(spark, sf_small).collect()}
    assert alerts == {key: r.forest_decision for key, r in scored.items() if r.anomalous}

    accounts = account_scores.account_service_scores(spark, sf_small).collect()
    assert {r.account_id for r in accounts} == {account for _, account in scored}
    for row in accounts:
        for service in ("iam", "s3", "vpc", "cloudtrail"):
            one = scored.get((service, row.account_id))
            assert row[f"{service}_risk_score"] == (one and one.risk_score)
            assert row[f"{service}_anomaly_score"] == (one and one.forest_decision)

    reasons = account_scores.suspect_explanations(spark, sf_small).collect()
    assert {(r.service, r.account_id) for r in reasons} == set(alerts)
    by_account: dict = {}
    for r in sorted(reasons, key=lambda r: r["rank"]):
        assert r.feature.startswith(r.service)
        by_account.setdefault((r.service, r.account_id), []).append(abs(r.distance))
    assert all(distances == sorted(distances, reverse=True) for distances in by_account.values())


def test_a_saved_forest_scores_the_same(spark, sf_small, tmp_path):
    run = f"{tmp_path}/run"
    vectors, nodes, detectors = forest.train_forests(spark, trail_events(spark, sf_small), run)
    before = score_vectors(spark, vectors, load_model(nodes, detectors))
    saved = load_model(spark.read.parquet(f"{run}/forest_nodes"), spark.read.parquet(f"{run}/detectors"))
    after = score_vectors(spark, spark.read.parquet(f"{run}/scaled_vectors"), saved)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    shares = after.groupBy("service").agg(F.avg(F.col("flagged").cast("int")).alias("share")).collect()
    assert len(shares) == 4 and all(r.share <= 0.06 for r in shares)


def test_report_of_both_classes(spark):
    rows = [("iam", "a", 0.1, True), ("iam", "b", 0.2, False), ("iam", "c", 0.3, True), ("iam", "d", 0.4, False), ("iam", "e", 0.5, False)]
    scores = spark.createDataFrame(rows, "service string, account_id string, score double, flagged boolean")
    truth = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("d", 0), ("e", 0)], "account_id string, ground_truth int")
    row = forest.evaluate_scores(scores, truth, "inner", None).first()
    assert (row.support, row.normal_support) == (2, 3)
    assert (row.precision, row.recall, row.normal_precision, row.normal_recall) == pytest.approx((1 / 2, 1 / 2, 2 / 3, 2 / 3))
    assert (row.macro_f1, row.weighted_f1) == pytest.approx((7 / 12, 3 / 5))
