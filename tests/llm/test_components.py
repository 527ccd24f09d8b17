"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from auditspark.llm.components import connected_components
from auditspark.llm.workspace import Workspace


def smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    parent = {i: i for edge in edges for i in edge}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in parent}


def components(spark, edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    table = spark.createDataFrame(edges, "a long, b long")
    return sorted(tuple(row) for row in connected_components(table, Workspace(spark, "components")).collect())


def test_node_between_two_smaller_ones(spark):
    assert components(spark, [(5, 2), (6, 5), (7, 6), (7, 1)]) == [(i, 1) for i in (1, 2, 5, 6, 7)]


def test_chains_with_shuffled_ids(spark):
    rng, edges = random.Random(3), []
    ids = rng.sample(range(1000), 300)
    for low, high in ((0, 2), (2, 9), (9, 40), (40, 300)):
        edges += zip(ids[low : high - 1], ids[low + 1 : high])
    assert components(spark, edges) == sorted(smallest_reachable(edges).items())
