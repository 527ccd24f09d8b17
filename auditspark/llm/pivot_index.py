"""Link near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points, in order. Close
vectors share most of them, so the index keeps one inverted list for every
combination of ``SHARED`` pivots among a vector's ``NEAREST``: two vectors meet
in a list exactly if they share that many. All pairs in a list are verified by
their cosine in double precision, and counted only in the first list they share.

The pivots are random directions, fixed by a seed; nothing is fitted or sampled.
Recall against comparing all pairs is measured in the tests. Equal vectors are
one entry with a count, and lists above ``CELL`` entries are split into blocks
that meet pairwise, so no task holds more than two blocks of a list.

Defined results: null and zero vectors, and vectors with null or non-finite
components or without a label, are linked with nothing and are components of
their own; repeated rows count each; an empty table gives an empty table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.components import connected_components, link_labels
from auditspark.llm.workspace import Workspace

PIVOTS = 64
NEAREST = 6
SHARED = 3
CELL = 2000
GROUP = 40_000


def pivot_keys(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Per vector, the combinations of ``SHARED`` of its nearest pivots, each as a mask of pivots."""
    pivots = np.random.default_rng(seed).standard_normal((PIVOTS, vectors.shape[1]))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST].astype(np.uint64)
    bits = np.uint64(1) << nearest
    return np.stack([np.bitwise_or.reduce(bits[:, c], axis=1) for c in combinations(range(NEAREST), SHARED)], axis=1)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(flat.flatten(), dtype=np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _valid(vector: Column) -> Column:
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ok & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: id, ``n_links`` and ``component_id``, the smallest id reachable by links.

    Vectors must have one length. Only vectors with equal labels are compared.
    """
    space = Workspace(vectors.sparkSession, "vectors")
    vector = F.col(vector_col)
    content = F.when(_valid(vector) & F.col(label_col).isNotNull(), F.struct(F.xxhash64(F.lit(1), vector), F.xxhash64(F.lit(2), vector)))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), content.alias("content"))
    usable = rows.where("content is not null")
    distinct = usable.groupBy("label", "content").agg(F.min("id").alias("entry"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = space.save(distinct, "distinct")

    def index(batches):
        for batch in batches:
            keys = pivot_keys(_unit(batch.column(batch.schema.get_field_index("vector"))))
            at = pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(keys.ravel().view(np.int64))],
                names=["label", "entry", "pivots"],
            )

    label_type = distinct.schema["label"].dataType.simpleString()
    lists = distinct.select("label", "entry", "vector").mapInArrow(index, f"label {label_type}, entry long, pivots long")
    lists = space.save(lists, "lists")
    sizes = lists.groupBy("label", "pivots").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL).cast("int")
    placed = (
        lists.join(sizes, ["label", "pivots"])
        .withColumn("block", F.pmod(F.xxhash64("entry"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("cell", F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
        .join(distinct.select("entry", "copies", "vector"), "entry")
    )
    # Each entry travels once for every block of its list.
    groups = 1 + (sizes.agg(F.sum(F.col("n") * blocks)).first()[0] or 0) // GROUP

    def verify(table: pa.Table) -> pa.Table:
        unit, entry = _unit(table.column("vector")), np.asarray(table.column("entry"))
        copies, pivots = np.asarray(table.column("copies")), np.asarray(table.column("pivots")).view(np.uint64)
        block, cell = np.asarray(table.column("block")), np.asarray(table.column("place"))
        nearest = np.bitwise_or.reduce(pivot_keys(unit), axis=1)
        order = np.lexsort((entry, cell))
        edges = np.flatnonzero(np.concatenate([[True], cell[order][1:] != cell[order][:-1], [True]]))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, high in zip(edges[:-1], edges[1:]):
            at = order[low:high]
            if high - low < 2:
                continue
            near = unit[at] @ unit[at].T >= threshold
            np.fill_diagonal(near, False)
            sides = np.unique(block[at])
            if len(sides) > 1 or table.column("split")[int(at[0])].as_py():
                near &= block[at][:, None] != block[at][None, :]
            if not near.any():
                continue
            key = pivots[at[0]]
            top = np.uint64(1) << np.uint64(int(key).bit_length() - 1)
            common = nearest[at][:, None] & nearest[at][None, :]
            counted = near & ((common & (top | (top - np.uint64(1)))) == key)
            linked = near.any(axis=1)
            found.append((entry[at][linked], (counted @ copies[at])[linked], entry[at][link_labels(near)][linked]))
        columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
        return pa.table(dict(zip(("entry", "links", "linked"), columns)))

    placed = placed.select(
        "entry", "copies", "vector", "pivots", "block",
        F.xxhash64("label", "pivots", "cell").alias("place"),
        (F.col("cell.a") != F.col("cell.b")).alias("split"),
    ).withColumn("group", F.pmod("place", F.lit(groups)))
    links = placed.groupBy("group").applyInArrow(verify, "entry long, links long, linked long")
    links = space.save(links, "links")
    components = connected_components(links.select(F.col("entry").alias("a"), F.col("linked").alias("b")), space)
    counts = links.groupBy("entry").agg(F.sum("links").alias("links"))
    entries = distinct.join(counts, "entry", "left").join(components.withColumnRenamed("id", "entry"), "entry", "left")
    entries = entries.select("label", "content", "entry", "copies", "links", "component")
    return rows.drop("vector").join(entries, ["label", "content"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "entry", "id").alias("component_id"),
    )
