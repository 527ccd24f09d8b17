"""Jobs that put an account's rule risk beside its forest scores, and explain and watch those scores.

All of them score a batch of events with saved scalers and forests: one row per
service and account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.constants import SERVICES
from auditspark.operators.features import account_features, silver_events
from auditspark.operators.iforest import load_model, score_vectors
from auditspark.operators.risk import with_risk
from auditspark.operators.scaling import load_scaler
from auditspark.plans.forest import fit_forest_scaler, scaled_vectors
from auditspark.sources.sinks import new_run_dir, write_and_read
from auditspark.sources.tables import read_table, trail_events

# A feature has drifted when its mean moved by half a saved spread, or its spread doubled or halved.
DRIFT_SHIFT, DRIFT_SPREAD = 0.5, 2.0


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's feature table, written once since several branches read it."""
    feats = account_features(silver_events(trail_events(spark, data_dir)))
    return write_and_read(spark, feats, new_run_dir(spark, "batch_features"))


def _forest_scores(spark: SparkSession, data_dir: str, vectors: DataFrame) -> DataFrame:
    return score_vectors(spark, vectors, load_model(read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "detectors")))


def batch_risk_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule risk score, category and forest decision of every service and account of the batch."""
    feats = _features(spark, data_dir)
    vectors = scaled_vectors(feats, load_scaler(read_table(spark, data_dir, "feature_scalers")))
    scores = _forest_scores(spark, data_dir, vectors)
    return with_risk(feats).join(scores, ["service", "account_id"], "left").select(
        "service", "account_id", "total_events", "risk_score", "risk_category",
        F.col("score").alias("anomaly_score"), F.col("decision").alias("forest_decision"), F.col("flagged").alias("anomalous"),
    )


def account_service_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: for each service its forest score and flag and its rule risk score, null where it has no events.

    ``suspicious_services`` counts the forests that flag the account.
    """
    scored = batch_risk_prediction(spark, data_dir)
    figures = [("forest_decision", "anomaly_score"), ("anomalous", "anomalous"), ("risk_score", "risk_score")]
    columns = [
        F.max(F.when(F.col("service") == service, F.col(source))).alias(f"{service}_{name}") for service in SERVICES for source, name in figures
    ]
    return scored.groupBy("account_id").agg(*columns, F.count_if(F.coalesce("anomalous", F.lit(False))).alias("suspicious_services"))


def suspect_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every flagged account, its features by their distance from normal in saved spreads, farthest first."""
    scaler = load_scaler(read_table(spark, data_dir, "feature_scalers"))
    vectors = write_and_read(spark, scaled_vectors(_features(spark, data_dir), scaler), new_run_dir(spark, "batch_vectors"))
    flagged = _forest_scores(spark, data_dir, vectors).where("flagged").select("service", "account_id", F.col("decision").alias("anomaly_score"))
    names = F.create_map(*(x for service, parts in scaler.items() for x in (F.lit(service), F.array(*(F.lit(f) for f, _, _ in parts)))))
    spread = flagged.join(vectors, ["service", "account_id"]).select(
        "service", "account_id", "anomaly_score", F.posexplode("features").alias("position", "distance")
    ).withColumn("feature", F.element_at(names[F.col("service")], F.col("position") + 1))
    # A handful of features per account, so each window is tiny.
    farthest = Window.partitionBy("service", "account_id").orderBy(F.abs("distance").desc(), "position")
    return spread.select(
        "service", "account_id", "anomaly_score", F.row_number().over(farthest).alias("rank"), "feature", "distance"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and feature, how far the batch's mean and spread lie from the saved ones."""
    now = fit_forest_scaler(_features(spark, data_dir)).select(
        "service", "feature", F.col("mean").alias("batch_mean"), F.col("scale").alias("batch_scale")
    )
    saved = read_table(spark, data_dir, "feature_scalers").select("service", "feature", "position", "mean", "scale")
    shift, spread = (F.col("batch_mean") - F.col("mean")) / F.col("scale"), F.col("batch_scale") / F.col("scale")
    drifted = (F.abs(shift) > DRIFT_SHIFT) | (spread > DRIFT_SPREAD) | (spread < 1 / DRIFT_SPREAD)
    return saved.join(now, ["service", "feature"], "left").select(
        "service", "feature", "position", "mean", "batch_mean", "scale", "batch_scale",
        shift.alias("shift"), spread.alias("spread_ratio"), drifted.alias("drifted"),
    )
