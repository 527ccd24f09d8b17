"""Diagnostics and evaluation jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from auditspark.plans import diagnostics, evaluation
from tests.conftest import assert_same_rows, duck

CASES = [
    (diagnostics.error_code_counts, diagnostics.ERROR_CODE_COUNTS_SQL),
    (diagnostics.service_event_shares, diagnostics.SERVICE_EVENT_SHARES_SQL),
    (diagnostics.raw_data_diagnostic, diagnostics.RAW_DATA_DIAGNOSTIC_SQL),
    (diagnostics.account_type_summary, diagnostics.ACCOUNT_TYPE_SUMMARY_SQL),
    (diagnostics.anomaly_peak_hour, diagnostics.ANOMALY_PEAK_HOUR_SQL),
    (diagnostics.label_shares, diagnostics.LABEL_SHARES_SQL),
    (evaluation.error_share_scores, evaluation.ERROR_SHARE_SCORES_SQL),
    (evaluation.error_share_confusion_matrix, evaluation.ERROR_SHARE_CONFUSION_MATRIX_SQL),
    (evaluation.error_share_class_report, evaluation.ERROR_SHARE_CLASS_REPORT_SQL),
    (evaluation.error_share_precision_recall, evaluation.ERROR_SHARE_PRECISION_RECALL_SQL),
    (evaluation.error_share_roc_auc, evaluation.ERROR_SHARE_ROC_AUC_SQL),
    (evaluation.kpi_summary, evaluation.KPI_SUMMARY_SQL),
    (evaluation.score_histogram, evaluation.SCORE_HISTOGRAM_SQL),
    (evaluation.score_box_stats, evaluation.SCORE_BOX_STATS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, fn, sql, which):
    d = sf_small if which == "small" else odd_dir
    assert_same_rows(fn(spark, d), duck(d, sql))


@pytest.mark.parametrize("which", ["small", "odd", "large"])
def test_approx_unique_counts_within_error(spark, sf_small, odd_dir, which):
    # The large set has hosts with thousands of distinct IPs and accounts, so the
    # sketch estimates (not only the exact recount) are checked.
    d = {"small": sf_small, "odd": odd_dir, "large": os.path.join(os.path.dirname(sf_small), "sf0.1")}[which]
    got = {r["host"]: r for r in diagnostics.approx_unique_counts(spark, d).collect()}
    exact = duck(d, diagnostics.APPROX_UNIQUE_COUNTS_EXACT_SQL)
    assert len(got) == len(exact)
    for rec in exact.to_dict("records"):
        host = rec["host"] if isinstance(rec["host"], str) else None
        g = got[host]
        assert g["events"] == rec["events"]
        for m in ("accounts", "ips", "actions"):
            if rec[m] <= 100:
                assert g[m] == rec[m]
            else:
                assert abs(g[m] - rec[m]) <= 0.05 * rec[m]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_percentile_threshold_rank(spark, sf_small, odd_dir, which):
    d = sf_small if which == "small" else odd_dir
    row = evaluation.approx_percentile_threshold(spark, d).collect()[0]
    scores = evaluation.error_share_score(__import__("auditspark.sources.tables", fromlist=["x"]).trail_events(spark, d))
    vals = sorted(r["score"] for r in scores.collect())
    n = len(vals)
    assert row["accounts"] == n
    assert row["threshold"] in vals
    rank = sum(1 for v in vals if v <= row["threshold"])
    assert row["flagged"] == rank
    assert abs(rank - 0.1 * n) <= max(1, 0.01 * n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stratified_split_quotas(spark, sf_small, odd_dir, which):
    import math

    d = sf_small if which == "small" else odd_dir
    a = evaluation.stratified_split(spark, d).toPandas()
    b = evaluation.stratified_split(spark, d).toPandas()
    assert a.sort_values("account_id").equals(b.sort_values("account_id")) or (
        a.sort_values("account_id").reset_index(drop=True).equals(b.sort_values("account_id").reset_index(drop=True))
    )
    n = len(a)
    assert (a["split"] == "test").sum() == math.ceil(0.2 * n - 1e-9)
    for label, g in a.groupby("truth"):
        t = (g["split"] == "test").sum()
        assert math.floor(0.2 * len(g) + 1e-9) <= t <= math.ceil(0.2 * len(g) - 1e-9)
