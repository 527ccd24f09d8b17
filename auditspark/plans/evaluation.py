"""Evaluation jobs on a deterministic stand-in score: thresholds, metrics, dashboard figures.

The stand-in score is −(error share) per account (lower = more suspect), so
the evaluation steps can be checked exactly without a fitted model. The same
operators evaluate forest scores in ``plans.forest``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.constants import SHORT_NA_TOKENS
from auditspark.functions.nulls import is_error
from auditspark.operators.dedup import dedup_events
from auditspark.operators.metrics import (
    box_stats,
    class_report,
    confusion_counts,
    histogram,
    precision_recall,
    roc_auc_lower_is_positive,
    threshold_flags,
)
from auditspark.operators.ranking import rank_within_group
from auditspark.plans import sql_text as q
from auditspark.sources.tables import trail_events


def error_share_score(events: DataFrame) -> DataFrame:
    """Per account: score = −(errors ÷ events) after first-arrival dedup, and compromised truth."""
    ev = dedup_events(events, ["ingest_seq", "eventID", "userIdentityaccountId", "errorCode", "_account_type"])
    return (
        ev.where(F.col("userIdentityaccountId").isNotNull())
        .groupBy(F.col("userIdentityaccountId").alias("account_id"))
        .agg(
            (-(F.count_if(is_error("errorCode", SHORT_NA_TOKENS)) / F.count(F.lit(1)))).alias("score"),
            F.max(F.coalesce(F.col("_account_type") == "compromised", F.lit(False)).cast("int")).alias("truth"),
        )
    )


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_flags(error_share_score(trail_events(spark, data_dir)), 0.1)


def error_share_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: stand-in score, truth, the 10th-percentile threshold and the flag."""
    return _flags(spark, data_dir).select("account_id", "score", "truth", "threshold", "predicted")


_SCORE_CTE = f"""
WITH {q.DEDUP_CTE},
s AS (SELECT userIdentityaccountId AS account_id,
  -(count(*) FILTER (WHERE {q.is_error(short=True)}) / count(*)) AS score,
  CAST(max(CASE WHEN _account_type = 'compromised' THEN 1 ELSE 0 END) AS INTEGER) AS truth
  FROM dedup WHERE userIdentityaccountId IS NOT NULL GROUP BY 1),
th AS (SELECT quantile_cont(score, 0.1) AS threshold FROM s),
f AS (SELECT s.*, threshold, CAST(CASE WHEN score <= threshold THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM s, th),
cm AS (SELECT count(*) FILTER (WHERE truth = 0 AND predicted = 0) AS tn,
  count(*) FILTER (WHERE truth = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE truth = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE truth = 1 AND predicted = 1) AS tp FROM f)
"""

ERROR_SHARE_SCORES_SQL = _SCORE_CTE + "SELECT account_id, score, truth, threshold, predicted FROM f"


def error_share_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the threshold flags against truth."""
    return confusion_counts(_flags(spark, data_dir))


ERROR_SHARE_CONFUSION_MATRIX_SQL = _SCORE_CTE + "SELECT tn, fp, fn, tp FROM cm"


def error_share_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return class_report(confusion_counts(_flags(spark, data_dir)))


ERROR_SHARE_CLASS_REPORT_SQL = _SCORE_CTE + """,
pc AS (
  SELECT '0' AS label, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall, tn + fp AS support FROM cm
  UNION ALL
  SELECT '1', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END, tp + fn FROM cm),
pf AS (SELECT label, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support FROM pc)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM pf
UNION ALL SELECT 'accuracy', NULL, NULL, (tn + tp) / (tn + fp + fn + tp), CAST(tn + fp + fn + tp AS BIGINT) FROM cm
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM pf
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM pf
"""


def error_share_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard precision and recall of the flagged accounts."""
    return precision_recall(confusion_counts(_flags(spark, data_dir)))


ERROR_SHARE_PRECISION_RECALL_SQL = _SCORE_CTE + """
SELECT CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM cm
"""


def error_share_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the stand-in score (lower = compromised), ties ½."""
    return roc_auc_lower_is_positive(error_share_score(trail_events(spark, data_dir)))


ERROR_SHARE_ROC_AUC_SQL = _SCORE_CTE + """,
p AS (SELECT score FROM s WHERE truth = 1), n AS (SELECT score FROM s WHERE truth = 0),
u AS (SELECT sum(CASE WHEN p.score < n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u FROM p, n)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
  CASE WHEN (SELECT count(*) FROM p) * (SELECT count(*) FROM n) = 0 THEN NULL
       ELSE u / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc FROM u
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts scored, suspects, suspect rate, mean and lowest score."""
    f = _flags(spark, data_dir)
    return f.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("predicted") == 1).alias("suspects"),
        (F.count_if(F.col("predicted") == 1) * 100.0 / F.count(F.lit(1))).alias("suspect_rate_pct"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
    )


KPI_SUMMARY_SQL = _SCORE_CTE + """
SELECT count(*) AS accounts, count(*) FILTER (WHERE predicted = 1) AS suspects,
  count(*) FILTER (WHERE predicted = 1) * 100.0 / count(*) AS suspect_rate_pct, avg(score) AS mean_score,
  min(score) AS min_score FROM f
"""


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of the account scores, empty bins included."""
    return histogram(spark, error_share_score(trail_events(spark, data_dir)), bins)


SCORE_HISTOGRAM_SQL = _SCORE_CTE + """,
r AS (SELECT min(score) AS lo, max(score) AS hi, (max(score) - min(score)) / 30.0 AS w FROM s),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(greatest(
   CASE WHEN score < lo + floor((score - lo) / w) * w THEN floor((score - lo) / w) - 1
        WHEN score >= lo + (floor((score - lo) / w) + 1) * w THEN floor((score - lo) / w) + 1
        ELSE floor((score - lo) / w) END, 0), 29) END AS bin FROM s, r),
c AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS accounts FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
  coalesce(c.accounts, 0) AS accounts
FROM range(30) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the scores of compromised (1) and other (0) accounts."""
    return box_stats(error_share_score(trail_events(spark, data_dir)), "truth")


SCORE_BOX_STATS_SQL = _SCORE_CTE + """
SELECT truth, count(*) AS accounts, min(score) AS min, quantile_cont(score, 0.25) AS q1,
  quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3, max(score) AS max
FROM s GROUP BY truth
"""

# Relative rank error of the approximate percentile.
APPROX_ACCURACY = 10_000


def approx_percentile_threshold(spark: SparkSession, data_dir: str, q: float = 0.1) -> DataFrame:
    """Approximate q-percentile threshold of the account scores and the accounts it flags.

    ``percentile_approx`` keeps a bounded quantile summary per task (rank
    error about N ÷ 10000), so no task holds all scores.
    """
    s = error_share_score(trail_events(spark, data_dir))
    thr = s.agg(F.count(F.lit(1)).alias("accounts"), F.percentile_approx("score", q, APPROX_ACCURACY).alias("threshold"))
    flagged = s.crossJoin(F.broadcast(thr)).agg(
        F.first("accounts").alias("accounts"),
        F.first("threshold").alias("threshold"),
        F.count_if(F.col("score") <= F.col("threshold")).alias("flagged"),
    )
    return flagged.select(F.col("accounts").cast("bigint"), "threshold", F.col("flagged").cast("bigint"))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Accounts split into train and test, stratified by compromised truth, reproducible by seed.

    Each account's position inside its label is its rank by a seeded hash of
    the account id (ties by id), so the split does not depend on row order or
    partitioning. Label quotas are floor(share·c) plus the largest remainders
    up to ceil(share·N) in total.
    """
    ev = trail_events(spark, data_dir)
    truth = (
        ev.where(F.col("userIdentityaccountId").isNotNull())
        .groupBy(F.col("userIdentityaccountId").alias("account_id"))
        .agg(F.max(F.coalesce(F.col("_account_type") == "compromised", F.lit(False)).cast("int")).alias("truth"))
    )
    return split_by_label(truth, "truth", test_share, seed)


def split_by_label(labelled: DataFrame, label_col: str, test_share: float = 0.2, seed: int = 42, id_col: str = "account_id") -> DataFrame:
    """Stratified train/test split of one row per id (see ``stratified_split``)."""
    counts = {r[label_col]: r["c"] for r in labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("c")).collect()}
    quotas = label_quotas(counts, test_share)
    keyed = labelled.withColumn("_h", F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)))
    ranked = rank_within_group(keyed, ["_h", id_col], [label_col])
    quota = F.lit(0)
    for label, n in quotas.items():
        quota = F.when(F.col(label_col) == label, F.lit(n)).otherwise(quota)
    split = F.when(F.col("rank0") < quota, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(id_col, label_col, split.alias("split"))


def label_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per label: floor(share·c) plus largest remainders, ceil(share·N) in total."""
    if len(counts) < 2:
        return {k: 0 for k in counts}
    share = Fraction(str(test_share))
    total = sum(counts.values())
    base = {k: math.floor(share * c) for k, c in counts.items()}
    extra = math.ceil(share * total) - sum(base.values())
    order = sorted(counts, key=lambda k: (-(share * counts[k] - base[k]), str(k)))
    for k in order[: max(extra, 0)]:
        base[k] += 1
    return base
