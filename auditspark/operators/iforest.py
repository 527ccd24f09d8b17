"""Distributed isolation forest (Liu, Ting and Zhou, 2008) over account vectors.

Model format. One row per tree node: (service, tree, node, depth, feature,
threshold, left_node, right_node, n_samples); rows with a value ``<=
threshold`` go left; leaves have null feature. A detector row per service
holds n_trees, sample_size, max_depth, contamination, the decision
``offset`` and the ordered feature names of its vectors.

Fit. For each service with N vectors and ψ = min(sample_size, N), tree t is
grown on the ψ vectors with the smallest seeded hash of (service, account, t):
a sample without replacement that does not depend on partitioning. To avoid
multiplying every row by the number of trees, each row is first expanded
only into the trees where its hash falls below a per-service cut that keeps
about 3ψ candidates per tree; a tree left with fewer than ψ candidates is
drawn again from all rows, so the sample is always exact. The top ψ per
(service, tree) is a WindowGroupLimit, and each tree is grown by
``applyInPandas`` on its own ψ rows (bounded) with a generator seeded by
(seed, service, tree).

Score. The node table is bounded (trees × 2ψ nodes per service) and is
broadcast after a size check. ``mapInPandas`` walks all trees of a batch at
once with NumPy, one depth level per step: h = leaf depth + c(leaf size),
score = −2^(−mean h ÷ c(ψ)), decision = score − offset, anomalous when the
decision is below 0.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.window import Window

from auditspark.constants import (
    EULER_GAMMA,
    FOREST_CONTAMINATION,
    FOREST_SAMPLE_SIZE,
    FOREST_SEED,
    FOREST_TREES,
)
from auditspark.operators.ranking import exact_percentiles

# The tree growing and walking code runs in Python workers; ship this module's
# code with the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = StructType(
    [
        StructField("service", StringType(), False),
        StructField("tree", IntegerType(), False),
        StructField("node", IntegerType(), False),
        StructField("depth", IntegerType(), False),
        StructField("feature", StringType(), True),
        StructField("threshold", DoubleType(), True),
        StructField("left_node", IntegerType(), True),
        StructField("right_node", IntegerType(), True),
        StructField("n_samples", LongType(), False),
    ]
)

DETECTOR_SCHEMA = StructType(
    [
        StructField("service", StringType(), False),
        StructField("n_trees", IntegerType(), False),
        StructField("sample_size", IntegerType(), False),
        StructField("max_depth", IntegerType(), False),
        StructField("contamination", DoubleType(), False),
        StructField("offset", DoubleType(), True),
        StructField("features", ArrayType(StringType()), False),
    ]
)

SCORE_SCHEMA = StructType(
    [
        StructField("service", StringType(), False),
        StructField("account_id", StringType(), True),
        StructField("score", DoubleType(), True),
        StructField("decision", DoubleType(), True),
        StructField("flagged", BooleanType(), True),
    ]
)

# Largest node table that is broadcast to the scoring tasks.
MAX_MODEL_NODES = 4_000_000
# Candidate rows kept per tree before the exact top-ψ pick, as a multiple of ψ.
OVERSAMPLE = 3.0


def average_path_length(m):
    """c(m): mean unsuccessful-search path length of a binary search tree with m keys."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def c_scalar(m: float) -> float:
    return float(average_path_length(np.array([m]))[0])


def _stable_seed(*parts) -> list[int]:
    return [zlib.crc32(str(p).encode("utf-8")) for p in parts]


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, depth, feature_index, threshold, left, right, n) rows.

    A node splits on a feature chosen at random among those that are not
    constant on its rows, at a threshold drawn uniformly between their min and
    max; it is a leaf at ``max_depth``, with one row, or when all features are
    constant.
    """
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        me = len(nodes)
        nodes.append([me, depth, None, None, None, None, len(idx)])
        if parent is not None:
            nodes[parent][4 if side == "L" else 5] = me
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        f = int(candidates[rng.integers(candidates.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        nodes[me][2], nodes[me][3] = f, thr
        stack.append((idx[~go_left], depth + 1, me, "R"))
        stack.append((idx[go_left], depth + 1, me, "L"))
    return [tuple(n) for n in nodes]


def _fit_groups(features_by_service: dict[str, list[str]], seed: int, max_depth_by_service: dict[str, int]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        service = str(pdf["service"].iloc[0])
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("account_id", kind="mergesort")
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        rng = np.random.default_rng(_stable_seed(seed, service, tree))
        names = features_by_service[service]
        rows = grow_tree(x, rng, max_depth_by_service[service])
        return pd.DataFrame(
            {
                "service": service,
                "tree": tree,
                "node": [r[0] for r in rows],
                "depth": [r[1] for r in rows],
                "feature": [names[r[2]] if r[2] is not None else None for r in rows],
                "threshold": [r[3] for r in rows],
                "left_node": pd.array([r[4] for r in rows], dtype="Int32"),
                "right_node": pd.array([r[5] for r in rows], dtype="Int32"),
                "n_samples": [r[6] for r in rows],
            }
        )

    return fit


def _unit_hash(*cols) -> F.Column:
    """A uniform value in [0, 1) from a 64-bit hash of ``cols``."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def sample_for_trees(vectors: DataFrame, n_trees: int, sample_size: int, seed: int) -> DataFrame:
    """Rows (service, tree, account_id, features): the exact per-tree samples without replacement."""
    sizes = vectors.groupBy("service").agg(F.count(F.lit(1)).alias("n"))
    sized = vectors.join(F.broadcast(sizes), "service")
    psi = F.least(F.col("n"), F.lit(sample_size))
    cut = F.least(F.lit(1.0), F.lit(OVERSAMPLE) * psi / F.col("n") + F.lit(10.0) / F.col("n"))
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))

    def u_of(t):
        return _unit_hash(F.col("service"), F.col("account_id"), t.cast("string"), F.lit(seed))

    cand = sized.select(
        "service", "account_id", "features", psi.alias("psi"),
        F.explode(F.filter(trees, lambda t: u_of(t) < cut)).alias("tree"),
    ).withColumn("u", _unit_hash(F.col("service"), F.col("account_id"), F.col("tree").cast("string"), F.lit(seed)))
    counts = cand.groupBy("service", "tree").agg(F.count(F.lit(1)).alias("c"), F.first("psi").alias("psi"))
    short = counts.where(F.col("c") < F.col("psi")).select("service", "tree")
    # At most one row per (service, tree): a bounded collect.
    short_rows = short.collect()
    if short_rows:
        redo = vectors.sparkSession.createDataFrame(short_rows, "service string, tree int")
        full = (
            sized.join(F.broadcast(redo), "service")
            .select("service", "account_id", "features", psi.alias("psi"), "tree")
            .withColumn("u", _unit_hash(F.col("service"), F.col("account_id"), F.col("tree").cast("string"), F.lit(seed)))
        )
        cand = cand.join(F.broadcast(redo), ["service", "tree"], "left_anti").unionByName(full)
    w = Window.partitionBy("service", "tree").orderBy("u", "account_id")
    return (
        cand.withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") <= F.col("psi"))
        .select("service", "tree", "account_id", "features", "psi")
    )


def fit_forest(
    vectors: DataFrame,
    features_by_service: dict[str, Sequence[str]],
    n_trees: int = FOREST_TREES,
    sample_size: int = FOREST_SAMPLE_SIZE,
    seed: int = FOREST_SEED,
) -> tuple[DataFrame, dict[str, dict]]:
    """Grow ``n_trees`` trees per service from (service, account_id, features) rows.

    Returns the node table and per-service sample sizes and depth limits
    (the offset is set by ``fit_detectors`` after scoring the training rows).
    """
    sizes = {r["service"]: r["n"] for r in vectors.groupBy("service").agg(F.count(F.lit(1)).alias("n")).collect()}
    meta = {}
    for s, n in sizes.items():
        psi = min(sample_size, n)
        meta[s] = {"sample_size": psi, "max_depth": max(1, math.ceil(math.log2(max(psi, 2))))}
    depth = {s: m["max_depth"] for s, m in meta.items()}
    names = {s: list(v) for s, v in features_by_service.items()}
    sample = sample_for_trees(vectors, n_trees, sample_size, seed)
    nodes = sample.select("service", "tree", "account_id", "features").groupBy("service", "tree").applyInPandas(
        _fit_groups(names, seed, depth), NODE_SCHEMA
    )
    return nodes, meta


def load_model(nodes: DataFrame, detectors: DataFrame, max_nodes: int = MAX_MODEL_NODES) -> dict[str, dict]:
    """Collect a forest into flat NumPy arrays per service (size-checked)."""
    rows = nodes.select("service", "tree", "node", "depth", "feature", "threshold", "left_node", "right_node", "n_samples").limit(max_nodes + 1).toPandas()
    if len(rows) > max_nodes:
        raise ValueError(f"forest has more than {max_nodes} nodes")
    dets = detectors.select("service", "sample_size", "offset", "features").collect()
    model = {}
    for d in dets:
        s = d["service"]
        feats = list(d["features"])
        fidx = {f: i for i, f in enumerate(feats)}
        part = rows[rows["service"] == s]
        if part.empty:
            continue
        trees = sorted(part["tree"].unique())
        sizes = part.groupby("tree")["node"].max() + 1
        offsets = {}
        total = 0
        for t in trees:
            offsets[t] = total
            total += int(sizes[t])
        feat = np.full(total, -1, dtype=np.int64)
        thr = np.zeros(total)
        left = np.zeros(total, dtype=np.int64)
        right = np.zeros(total, dtype=np.int64)
        leaf_h = np.zeros(total)
        g = (part["tree"].map(offsets) + part["node"]).to_numpy(dtype=np.int64)
        base = part["tree"].map(offsets).to_numpy(dtype=np.int64)
        is_split = part["feature"].notna().to_numpy()
        feat[g[is_split]] = part.loc[is_split, "feature"].map(fidx).to_numpy(dtype=np.int64)
        thr[g[is_split]] = part.loc[is_split, "threshold"].to_numpy(dtype=float)
        left[g[is_split]] = base[is_split] + part.loc[is_split, "left_node"].to_numpy(dtype=np.int64)
        right[g[is_split]] = base[is_split] + part.loc[is_split, "right_node"].to_numpy(dtype=np.int64)
        leaf = ~is_split
        leaf_h[g[leaf]] = part.loc[leaf, "depth"].to_numpy(dtype=float) + average_path_length(part.loc[leaf, "n_samples"].to_numpy(dtype=float))
        model[s] = {
            "roots": np.array([offsets[t] for t in trees], dtype=np.int64),
            "feat": feat, "thr": thr, "left": left, "right": right, "leaf_h": leaf_h,
            "c_psi": c_scalar(float(d["sample_size"])),
            "offset": float(d["offset"]) if d["offset"] is not None else None,
            "n_features": len(feats),
        }
    return model


def path_lengths(m: dict, x: np.ndarray) -> np.ndarray:
    """Mean path length over the trees of one service for each row of ``x``."""
    n = x.shape[0]
    idx = np.broadcast_to(m["roots"], (n, m["roots"].size)).copy()
    rows = np.arange(n)[:, None]
    while True:
        f = m["feat"][idx]
        split = f >= 0
        if not split.any():
            break
        fv = x[rows, np.where(split, f, 0)]
        go_left = fv <= m["thr"][idx]
        nxt = np.where(go_left, m["left"][idx], m["right"][idx])
        idx = np.where(split, nxt, idx)
    return m["leaf_h"][idx].mean(axis=1)


def score_vectors(spark: SparkSession, vectors: DataFrame, model: dict[str, dict]) -> DataFrame:
    """Score (service, account_id, features) rows with a loaded forest; services without a model are dropped."""
    bmodel = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mdl = bmodel.value
        for pdf in batches:
            outs = []
            for service, part in pdf.groupby("service", sort=False):
                m = mdl.get(service)
                if m is None or part.empty:
                    continue
                x = np.vstack(part["features"].to_numpy()).astype(float)
                h = path_lengths(m, x)
                score = -np.power(2.0, -h / m["c_psi"]) if m["c_psi"] > 0 else np.full(len(h), -1.0)
                off = m["offset"]
                decision = score - off if off is not None else np.full(len(h), np.nan)
                outs.append(pd.DataFrame({
                    "service": service, "account_id": part["account_id"].to_numpy(),
                    "score": score, "decision": decision,
                    "flagged": decision < 0 if off is not None else np.zeros(len(h), dtype=bool),
                }))
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return vectors.select("service", "account_id", "features").mapInPandas(run, SCORE_SCHEMA)


def fit_detectors(
    spark: SparkSession,
    vectors: DataFrame,
    features_by_service: dict[str, Sequence[str]],
    n_trees: int = FOREST_TREES,
    sample_size: int = FOREST_SAMPLE_SIZE,
    contamination: float = FOREST_CONTAMINATION,
    seed: int = FOREST_SEED,
    node_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit forests, score the training rows and set each offset to their contamination percentile.

    When ``node_path`` is given the node table is written there first, so the
    fit runs once and later steps read the saved nodes.
    """
    nodes, meta = fit_forest(vectors, features_by_service, n_trees, sample_size, seed)
    if node_path:
        nodes.write.mode("errorifexists").parquet(node_path)
        nodes = spark.read.parquet(node_path)
    det0 = spark.createDataFrame(
        [
            (s, n_trees, m["sample_size"], m["max_depth"], float(contamination), None, list(features_by_service[s]))
            for s, m in meta.items()
        ],
        DETECTOR_SCHEMA,
    )
    model = load_model(nodes, det0)
    scores = score_vectors(spark, vectors, model)
    offs = exact_percentiles(scores, "score", [contamination], ["service"]).select("service", F.col("p0").alias("offset"))
    detectors = det0.drop("offset").join(offs, "service").select(*[f.name for f in DETECTOR_SCHEMA.fields])
    return nodes, detectors
