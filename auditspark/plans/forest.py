"""Isolation-forest jobs: scaler fit, training, saved-model checks, scoring, alerts, evaluation.

Forest vectors are built from the long feature table: each saved feature name
``<service>_<feature>`` maps to a feature column of its service's rows. The
scaler is fitted on raw features and used unchanged when scoring, so training
and production see the same scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.constants import EVENT_CLASSES, FOREST_FEATURES, SERVICES
from auditspark.operators.dedup import dedup_events
from auditspark.operators.features import account_features, silver_events
from auditspark.operators.iforest import fit_detectors, load_model, score_vectors
from auditspark.operators.metrics import class_report, confusion_counts, roc_auc_lower_is_positive
from auditspark.operators.ranking import exact_percentiles
from auditspark.operators.scaling import load_scaler, scaled_vector_column
from auditspark.plans.accounts import ground_truth
from auditspark.sources.sinks import new_run_dir, write_and_read, write_csv
from auditspark.sources.tables import read_table, trail_events


def feature_column(service: str, feature: str) -> str:
    """Long-table column holding the raw value of a saved feature name."""
    if feature in EVENT_CLASSES:
        return feature
    prefix = service + "_"
    return feature[len(prefix):] if feature.startswith(prefix) else feature


def fit_forest_scaler(long_features: DataFrame, features: dict[str, Sequence[str]] = FOREST_FEATURES) -> DataFrame:
    """Saved-scaler rows (feature, service, position, mean, scale) for each service's vector.

    One grouped aggregate per service over the union of feature columns; the
    unpivot happens on that one small row per service.
    """
    cols = sorted({feature_column(s, f) for s, fs in features.items() for f in fs})
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    wide = long_features.where(F.col("service").isin(*features.keys())).groupBy("service").agg(*aggs)
    per_service = F.lit(None)
    for s, fs in features.items():
        entries = []
        for i, f in enumerate(fs):
            c = feature_column(s, f)
            sd = F.col(f"s_{c}")
            entries.append(F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f"m_{c}").alias("mean"),
                                    F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale")))
        per_service = F.when(F.col("service") == s, F.array(*entries)).otherwise(per_service)
    return wide.select("service", F.explode(per_service).alias("e")).select(
        "e.feature", "service", "e.position", "e.mean", "e.scale"
    )


def scaled_vectors(long_features: DataFrame, scaler: dict) -> DataFrame:
    """(service, account_id, features) scaled with a loaded scaler; services without one are dropped."""
    vec = scaled_vector_column(scaler, feature_column)
    return long_features.where(F.col("service").isin(*scaler.keys())).select("service", "account_id", vec.alias("features"))


def _features(spark: SparkSession, data_dir: str, services: Sequence[str] = SERVICES) -> DataFrame:
    return account_features(silver_events(trail_events(spark, data_dir)), services)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-service standardisation of the forest feature vectors."""
    stats = fit_forest_scaler(_features(spark, data_dir))
    return write_and_read(spark, stats, new_run_dir(spark, "forest_scaler")).select("feature", "service", "position", "mean", "scale")


def train_forests(spark: SparkSession, events: DataFrame, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train and save one forest per service in folder ``run``; returns its scaled vectors, nodes and detectors.

    The folder holds ``features``, ``feature_scalers``, ``scaled_vectors``,
    ``forest_nodes`` and ``detectors``; the first and third carry account ids.
    """
    feats = write_and_read(spark, account_features(silver_events(events)), f"{run}/features")
    stats = write_and_read(spark, fit_forest_scaler(feats), f"{run}/feature_scalers")
    vectors = write_and_read(spark, scaled_vectors(feats, load_scaler(stats)), f"{run}/scaled_vectors")
    nodes, detectors = fit_detectors(spark, vectors, FOREST_FEATURES, node_path=f"{run}/forest_nodes")
    return vectors, nodes, write_and_read(spark, detectors, f"{run}/detectors")


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest per service (100 trees, 256 rows per tree, contamination 0.05) and save it.

    Returns the detectors with the node count of each forest.
    """
    _, nodes, dets = train_forests(spark, trail_events(spark, data_dir), new_run_dir(spark, "forest_model"))
    counts = nodes.groupBy("service").agg(F.count(F.lit(1)).alias("nodes"), F.countDistinct("tree").alias("trees"))
    return dets.join(counts, "service", "left")


def forest_retraining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain all forests, score the training accounts and evaluate the flags against account truth.

    Each stage's table is saved in the run's folder: besides the model its scaled
    vectors, ``training_scores`` and ``evaluation``, which is returned.
    """
    run, events = new_run_dir(spark, "forest_retraining"), trail_events(spark, data_dir)
    vectors, nodes, detectors = train_forests(spark, events, run)
    scores = write_and_read(spark, score_vectors(spark, vectors, load_model(nodes, detectors)), f"{run}/training_scores")
    return write_and_read(spark, evaluate_scores(scores, ground_truth(events), "left", None), f"{run}/evaluation")


def cloudtrail_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit-trail forest vectors of every account, scaled with the saved scaler statistics."""
    feats = _features(spark, data_dir, ["cloudtrail"])
    scaler = load_scaler(read_table(spark, data_dir, "feature_scalers").where(F.col("service") == "cloudtrail"))
    return scaled_vectors(feats, scaler).select("account_id", "features")


def feature_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector feature: backed by a saved scaler row at the same position?"""
    det = read_table(spark, data_dir, "detectors").select("service", F.posexplode("features").alias("position", "feature"))
    sc = read_table(spark, data_dir, "feature_scalers").select(
        "service", "feature", F.col("position").alias("scaler_position"), F.lit(True).alias("_hit")
    )
    j = det.join(F.broadcast(sc), ["service", "feature"], "left")
    checked = j.select(
        "service", "feature", F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("in_scalers"),
        F.coalesce(F.col("scaler_position") == F.col("position"), F.lit(False)).alias("same_position"),
    )
    ok = checked.groupBy("service").agg(F.bool_and(F.col("in_scalers") & F.col("same_position")).alias("ok_service"))
    return checked.join(ok, "service")


FEATURE_LIST_CHECK_SQL = """
WITH d AS (SELECT service, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS position, unnest(features) AS feature FROM detectors),
j AS (SELECT d.service, d.feature, d.position, s.position IS NOT NULL AS in_scalers,
  coalesce(s.position = d.position, false) AS same_position
  FROM d LEFT JOIN feature_scalers s ON s.service = d.service AND s.feature = d.feature)
SELECT service, feature, position, in_scalers, same_position,
  bool_and(in_scalers AND same_position) OVER (PARTITION BY service) AS ok_service FROM j
"""


def forest_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved detector: trees, nodes, leaves, deepest and mean leaf depth, offset, completeness."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    det = read_table(spark, data_dir, "detectors")
    leaf = F.col("feature").isNull()
    agg = nodes.groupBy("service").agg(
        F.countDistinct("tree").alias("trees"),
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(leaf).alias("leaves"),
        F.max(F.when(leaf, F.col("depth"))).alias("max_leaf_depth"),
        F.avg(F.when(leaf, F.col("depth"))).alias("mean_leaf_depth"),
    )
    j = det.select("service", "n_trees", "offset").join(agg, "service", "left")
    return j.select(
        "service", "n_trees",
        F.coalesce("trees", F.lit(0)).cast("bigint").alias("trees"),
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("leaves", F.lit(0)).cast("bigint").alias("leaves"),
        F.col("max_leaf_depth").cast("int").alias("max_leaf_depth"),
        "mean_leaf_depth", "offset",
        (F.coalesce("trees", F.lit(0)) == F.col("n_trees")).alias("complete"),
    )


FOREST_MODEL_SUMMARY_SQL = """
WITH a AS (SELECT service, count(DISTINCT tree) AS trees, count(*) AS nodes, count(*) FILTER (WHERE feature IS NULL) AS leaves,
  max(depth) FILTER (WHERE feature IS NULL) AS max_leaf_depth, avg(depth) FILTER (WHERE feature IS NULL) AS mean_leaf_depth
  FROM forest_nodes GROUP BY 1)
SELECT d.service, d.n_trees, coalesce(trees, 0) AS trees, coalesce(nodes, 0) AS nodes, coalesce(leaves, 0) AS leaves,
  CAST(max_leaf_depth AS INTEGER) AS max_leaf_depth, mean_leaf_depth, d.offset, coalesce(trees, 0) = d.n_trees AS complete
FROM detectors d LEFT JOIN a USING (service)
"""


def _saved_model(spark: SparkSession, data_dir: str) -> tuple[dict, DataFrame]:
    det = read_table(spark, data_dir, "detectors")
    return load_model(read_table(spark, data_dir, "forest_nodes"), det), det


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stand-in vectors with the saved forests.

    Each account's vector repeats z, its standardised row count, in every
    position, for every saved detector; the job checks the tree walk and the
    score, decision and flag arithmetic against saved models.
    """
    model, det = _saved_model(spark, data_dir)
    ev = trail_events(spark, data_dir).where(F.col("userIdentityaccountId").isNotNull())
    r = ev.groupBy(F.col("userIdentityaccountId").alias("account_id")).agg(F.count(F.lit(1)).cast("double").alias("r"))
    st = r.agg(F.avg("r").alias("mu"), F.stddev_pop("r").alias("sd"))
    z = r.crossJoin(F.broadcast(st)).select(
        "account_id", ((F.col("r") - F.col("mu")) / F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))).alias("z")
    )
    vectors = z.crossJoin(F.broadcast(det.select("service", F.size("features").alias("k")))).select(
        "service", "account_id", F.array_repeat(F.col("z"), F.col("k")).alias("features")
    )
    return score_vectors(spark, vectors, model)


def _log1p(c: Column) -> Column:
    return F.log1p(c.cast("double"))


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on per-account activity vectors and flag the most isolated 5 % of accounts.

    Vector = [ln(1 + events), ln(1 + distinct IPs), ln(1 + distinct actions)]
    after first-arrival dedup.
    """
    ev = dedup_events(trail_events(spark, data_dir), ["ingest_seq", "eventID", "userIdentityaccountId", "sourceIPAddress", "eventName"])
    acc = ev.where(F.col("userIdentityaccountId").isNotNull()).groupBy(F.col("userIdentityaccountId").alias("account_id")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("sourceIPAddress").alias("ips"), F.countDistinct("eventName").alias("actions")
    )
    names = ["log_events", "log_ips", "log_actions"]
    vectors = acc.select(
        F.lit("accounts").alias("service"), "account_id",
        F.array(_log1p(F.col("events")), _log1p(F.col("ips")), _log1p(F.col("actions"))).alias("features"),
    )
    run = new_run_dir(spark, "account_forest")
    vectors = write_and_read(spark, vectors, f"{run}/vectors")
    nodes, det = fit_detectors(spark, vectors, {"accounts": names}, node_path=f"{run}/nodes")
    det = write_and_read(spark, det, f"{run}/detectors")
    scores = score_vectors(spark, vectors, load_model(nodes, det))
    return scores.crossJoin(F.broadcast(det.select("offset"))).select(
        "account_id", "score", "offset", (F.col("score") < F.col("offset")).alias("flagged")
    )


def production_scores(spark: SparkSession, events: DataFrame, scalers: DataFrame, nodes: DataFrame, detectors: DataFrame) -> DataFrame:
    """Score a batch of events with saved scalers and forests: one row per (service, account)."""
    feats = account_features(silver_events(events))
    vectors = scaled_vectors(feats, load_scaler(scalers))
    return score_vectors(spark, vectors, load_model(nodes, detectors))


def _saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_scores(
        spark, trail_events(spark, data_dir), read_table(spark, data_dir, "feature_scalers"),
        read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "detectors"),
    )


def alerts_of(scores: DataFrame) -> DataFrame:
    """Alert rows (account_id, service, anomaly_score) of the flagged accounts."""
    return scores.where(F.col("flagged")).select("account_id", "service", F.col("decision").alias("anomaly_score"))


def production_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the events with the saved models and write the flagged accounts as an alert CSV.

    The CSV is written by all tasks in parallel (one part file each); Spark
    still writes a header-only part when nothing is flagged.
    """
    run = new_run_dir(spark, "alerts")
    alerts = write_and_read(spark, alerts_of(_saved_scores(spark, data_dir)), f"{run}/parquet")
    write_csv(alerts, f"{run}/csv")
    return alerts


def suspects_most_anomalous_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flagged accounts in the order to look at them: lowest score first, overall and so within each service."""
    return alerts_of(_saved_scores(spark, data_dir)).orderBy("anomaly_score", "service", "account_id")


def suspects_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts scored and flagged per service, with totals over all services."""
    s = _saved_scores(spark, data_dir)
    per = s.groupBy("service").agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("flagged")).alias("suspects"))
    total = per.agg(F.lit("all").alias("service"), F.sum("accounts").alias("accounts"), F.sum("suspects").alias("suspects"))
    both = per.unionByName(total)
    return both.select(
        "service", F.col("accounts").cast("bigint"), F.col("suspects").cast("bigint"),
        (F.col("suspects") * 100.0 / F.col("accounts")).alias("suspect_pct"),
    )


def evaluate_scores(scores: DataFrame, truth: DataFrame, how: str = "left", q: float | None = 0.1) -> DataFrame:
    """Per service: the q-percentile threshold, confusion, report of both classes with averages, accuracy and ROC-AUC.

    Unprefixed figures are those of compromised accounts, ``normal_`` ones those of the others.

    ``how='left'`` keeps every scored account (accounts without truth are
    counted in ``no_truth`` and left out of the metrics); ``how='inner'``
    evaluates only accounts present in the labelled file. Without ``q`` the
    forest's own flags are evaluated and the threshold is null.
    """
    j = scores.join(truth.select("account_id", F.col("ground_truth").alias("truth")), "account_id", how)
    if q is None:
        flags = j.withColumn("threshold", F.lit(None).cast("double")).withColumn("predicted", F.col("flagged").cast("int"))
    else:
        thr = exact_percentiles(j, "score", [q], ["service"]).select("service", F.col("p0").alias("threshold"))
        flags = j.join(F.broadcast(thr), "service").withColumn("predicted", (F.col("score") <= F.col("threshold")).cast("int"))
    t, p = F.col("truth"), F.col("predicted")
    cm = flags.groupBy("service").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.first("threshold").alias("threshold"),
        F.count_if(t.isNull()).alias("no_truth"),
        F.count_if((t == 0) & (p == 0)).alias("tn"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 1) & (p == 1)).alias("tp"),
    )
    auc = _grouped_auc(flags)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))

    def div(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    def per_class(hit: Column, wrongly: Column, missed: Column) -> dict[str, Column]:
        precision, recall = div(hit, hit + wrongly), div(hit, hit + missed)
        return {"precision": precision, "recall": recall, "f1": div(2 * precision * recall, precision + recall)}

    flagged, normal = per_class(tp, fp, fn), per_class(tn, fn, fp)
    n_flagged, n_normal = tp + fn, tn + fp
    both = [(name, flagged[name], normal[name]) for name in flagged]
    return cm.join(auc, "service", "left").select(
        "service", "accounts", "no_truth", "threshold", "tn", "fp", "fn", "tp",
        *(one.alias(name) for name, one, _ in both), div(tn + tp, n_flagged + n_normal).alias("accuracy"), "auc",
        n_flagged.cast("bigint").alias("support"), n_normal.cast("bigint").alias("normal_support"),
        *(other.alias(f"normal_{name}") for name, _, other in both),
        *(((one + other) / 2).alias(f"macro_{name}") for name, one, other in both),
        *(div(one * n_flagged + other * n_normal, n_flagged + n_normal).alias(f"weighted_{name}") for name, one, other in both),
    )


def _grouped_auc(flags: DataFrame) -> DataFrame:
    from auditspark.operators.ranking import prefix_sums

    t = F.col("truth")
    per_value = flags.where(t.isNotNull()).groupBy("service", "score").agg(
        F.count_if(t == 1).alias("pos"), F.count_if(t == 0).alias("neg")
    )
    ranked = prefix_sums(per_value, ["score"], ["neg"], ["service"])
    totals = per_value.groupBy("service").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    u = ranked.join(F.broadcast(totals), "service").groupBy("service").agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("neg_before") - F.col("neg")) + 0.5 * F.col("pos") * F.col("neg")).alias("u"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    return u.select("service", F.when(F.col("P") * F.col("N") > 0, F.col("u") / (F.col("P") * F.col("N"))).alias("auc"))


def forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved service forest's flags against account ground truth; the scores are saved first."""
    scores = write_and_read(spark, _saved_scores(spark, data_dir), new_run_dir(spark, "evaluated_scores"))
    return evaluate_scores(scores, ground_truth(trail_events(spark, data_dir)), "left")


def evaluation_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the service forests' own flags against a labelled event file (inner join on accounts)."""
    scores = write_and_read(spark, _saved_scores(spark, data_dir), new_run_dir(spark, "evaluated_scores"))
    return evaluate_scores(scores, ground_truth(trail_events(spark, data_dir)), "inner", None)


def forest_class_report(scores: DataFrame, truth: DataFrame, service: str, q: float = 0.1) -> DataFrame:
    """Per-class report of one service's threshold flags (same layout as the stand-in report)."""
    j = scores.where(F.col("service") == service).join(truth.select("account_id", F.col("ground_truth").alias("truth")), "account_id")
    thr = exact_percentiles(j, "score", [q]).select(F.col("p0").alias("threshold"))
    flags = j.crossJoin(F.broadcast(thr)).withColumn("predicted", (F.col("score") <= F.col("threshold")).cast("int"))
    return class_report(confusion_counts(flags))


def forest_roc_auc(scores: DataFrame, truth: DataFrame, service: str) -> DataFrame:
    j = scores.where(F.col("service") == service).join(truth.select("account_id", F.col("ground_truth").alias("truth")), "account_id")
    return roc_auc_lower_is_positive(j)
