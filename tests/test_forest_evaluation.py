import os

from auditspark.plans.forest import evaluate_scores, suspects_most_anomalous_first


def test_own_flags_are_evaluated(spark):
    rows = [("iam", "a", 0.1, True), ("iam", "b", 0.2, False), ("iam", "c", 0.3, True), ("iam", "d", 0.4, False)]
    scores = spark.createDataFrame(rows, "service string, account_id string, score double, flagged boolean")
    truth = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("x", 1)], "account_id string, ground_truth int")
    row = evaluate_scores(scores, truth, "inner", None).first()
    assert (row.tp, row.fn, row.fp, row.tn, row.threshold) == (1, 1, 1, 0, None)
    assert row.auc == 1.0


def test_suspects_come_worst_first(spark):
    found = [row.anomaly_score for row in suspects_most_anomalous_first(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").collect()]
    assert found and found == sorted(found)
