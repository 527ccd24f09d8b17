"""Ranked search returns exactly what scoring every document returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from auditspark.llm import ball_tree_search
from auditspark.llm.ball_tree_search import rank_texts

DOCS, ITEMS = "doc_id long, text string, score int, rank string", "item_id long, text string, query int"
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranks(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    held = [(doc_id, Counter(TERMS.findall((text or "").translate(LOWER)))) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    spread = Counter(term for _, c in held for term in c)
    out = []
    for item_id, text, *_ in items:
        asked, scores = Counter(TERMS.findall((text or "").translate(LOWER))), []
        for doc_id, counts in held:
            m = 100 - 75 + 75 * counts.total() * n_docs // max(1, n_terms)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) for t in asked}
            score = sum(k * weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, k in asked.items() if t in counts)
            scores += [(-score, doc_id)] if score > 0 else []
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [1, 16])
def test_equal_to_scoring_every_document(spark, monkeypatch, leaf):
    monkeypatch.setattr(ball_tree_search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(ball_tree_search, "QUERIES_AT_ONCE", 7)
    draw = random.Random(leaf)
    # Made-up words; early ones are common, and signs between them end terms.
    words = ["the", "Éa", "ÉA", "x1", *(f"w{i}" for i in range(300))]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [draw.choice((" ", "_", "\n", ".")).join(draw.choices(words, weights, k=draw.randrange(80))) for _ in range(500)]
    docs = [(i, text, 1, "") for i, text in enumerate(texts)]
    docs += [(1000 + i, texts[3], 1, "") for i in range(40)] + [(2000, None, 1, ""), (2001, "", 1, ""), (2002, "THE " * 90_000, 1, "")]
    items = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(25))), 0) for i in range(20)]
    items += [(50, texts[3], 0), (51, None, 0), (52, "nowhere", 0), (53, "w299 w299 w298", 0)]
    found = rank_texts(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0, "")], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert rank_texts(docs.limit(0), items).count() == 0
    assert rank_texts(docs, items.limit(0)).count() == 0
    assert rank_texts(docs, items).count() == 1
