"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.workspace import Workspace


def link_labels(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the smallest row of its component."""
    label = np.arange(len(linked))
    left = np.ones(len(linked), dtype=bool)
    for i in range(len(linked)):
        if left[i]:
            reached = np.zeros(len(linked), dtype=bool)
            new = np.array([i])
            while len(new):
                reached[new] = True
                new = np.flatnonzero(linked[new].any(axis=0) & ~reached)
            label[reached] = i
            left &= ~reached
    return label


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """(id, component) for every end of an edge (a, b); the component is its smallest id.

    Alternates two steps until every node leads to the smallest one of its
    component and to no other: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. Each round writes its edges and reads them back.
    """
    name = f"edges-{id(edges)}"
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, turn = space.save(edges, f"{name}-0"), 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        after = small.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct()
        turn += 1
        edges = space.save(after, f"{name}-{turn}")
        space.drop(f"{name}-{turn - 1}")
        roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
        found = edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        # A node that still leads to two others, or to one that leads on, is listed twice.
        if found.groupBy("id").count().where("count > 1").isEmpty():
            return found
