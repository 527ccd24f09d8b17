"""Large groups of near copies are dealt into tasks of bounded size."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditspark.llm import jaccard_join, pivot_index
from auditspark.llm.repeats import parts_for


@pytest.fixture
def bound_tables(spark, monkeypatch):
    """Fail if a group's table holds more than so many bytes in one column."""
    grouped = type(spark.range(1).groupBy("id"))
    plain = grouped.applyInArrow

    def bound(column: str, most: int) -> None:
        def apply(self, func, schema):
            def checked(table):
                assert column not in table.column_names or table.column(column).nbytes <= most
                return func(table)

            return plain(self, checked, schema)

        monkeypatch.setattr(grouped, "applyInArrow", apply)

    return bound


def test_near_copies_of_a_text(spark, monkeypatch, bound_tables):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 5)
    monkeypatch.setattr(jaccard_join, "GROUP", 4000)
    bound_tables("shingles", 8 * 20_000)
    # Made-up texts of 120 words that differ in one word.
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = [(i, " ".join([*words[:60], f"own{i}", *words[61:]])) for i in range(60)]
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert len(found) == 60 and {r.component_id for r in found} == {0}


def test_links_of_copies_do_not_grow_with_the_parts(spark, monkeypatch):
    counts, components = [], jaccard_join.connected_components

    def counted(edges, space):
        counts.append(edges.count())
        return components(edges, space)

    monkeypatch.setattr(jaccard_join, "connected_components", counted)
    monkeypatch.setattr(jaccard_join, "parts_for", lambda docs, text: 50)
    # A made-up text of 400 words, 40 times in as many batches.
    text = " ".join(f"w{i}" for i in range(400))
    docs = spark.range(40).repartition(40).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert {r.component_id for r in jaccard_join.join_similar(docs, 5, 80).collect()} == {0}
    assert counts[0] <= 40


def test_near_copies_of_a_vector(spark, monkeypatch, bound_tables):
    monkeypatch.setattr(pivot_index, "CELL", 5)
    monkeypatch.setattr(pivot_index, "GROUP", 1000)
    bound_tables("entry", 8 * 4000)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal(32) + 0.001 * rng.standard_normal((60, 32))
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    found = pivot_index.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == 60 and {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_texts_are_grouped_in_parts_of_ten_million_characters(spark):
    docs = spark.range(45).select(F.repeat(F.lit("a"), 1_000_000).alias("text"))
    assert parts_for(docs, "text") >= 5
