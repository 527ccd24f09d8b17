"""Passage, string and near-copy removal against brute-force versions on small odd tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from auditspark.llm import jaccard_join, suffix_repeats
from auditspark.llm.jaccard_join import join_similar
from auditspark.llm.passage_dedup import remove_repeated_passages
from auditspark.llm.suffix_repeats import maximal_repeats, remove_repeated_strings

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def by_id(df) -> dict:
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def texts_of(docs) -> dict[int, bytes]:
    return {row.doc_id: (row.text or "").encode() for row in docs.collect()}


def test_passages(odd_docs):
    words = {i: t.split() for i, t in texts_of(odd_docs).items()}
    least: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            least.setdefault(tuple(words[i][k : k + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - 12) if least[tuple(own[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone).decode())
    assert by_id(remove_repeated_passages(odd_docs)) == expected
    assert any(removed for _, removed, _ in expected.values())


def check_strings(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(text[k : k + 100])
        runs = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        expected[i] = (len(text), runs, bytes(c for c, g in zip(text, gone) if not g))
    found = {i: (n, [tuple(r) for r in runs], bytes(kept)) for i, (n, runs, kept) in by_id(remove_repeated_strings(docs)).items()}
    assert found == expected
    assert any(runs for _, runs, _ in expected.values())


def test_strings(odd_docs):
    check_strings(odd_docs)


def test_short_line_in_many_surroundings(spark, monkeypatch):
    def small_only(text, least, depth):
        assert len(text) < 5000
        return maximal_repeats(text, least, depth)

    monkeypatch.setattr(suffix_repeats, "MOST_VARIANTS", 20, raising=False)
    monkeypatch.setattr(suffix_repeats, "maximal_repeats", small_only)
    # Made-up texts: one line of 60 letters after one of 100 beginnings, and before an end of its own.
    rng = random.Random(4)
    line, *begin = ("".join(rng.choices("abcdefgh", k=k)) for k in [60] + [90] * 100)
    texts = [(i, begin[i % 100] + line + "".join(rng.choices("abcdefgh", k=90))) for i in range(300)]
    check_strings(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))


def test_only_parts_that_can_repeat_are_sorted(spark, monkeypatch):
    def small_only(text, least, depth):
        assert len(text) < 1000
        return maximal_repeats(text, least, depth)

    monkeypatch.setattr(suffix_repeats, "maximal_repeats", small_only)
    # Made-up texts: one line of 60 letters in 100 surroundings; the first two begin alike.
    rng = random.Random(6)
    line, *around = ("".join(rng.choices("abcdefgh", k=k)) for k in [60] + [90] * 200)
    texts = [(i, around[max(i, 1)] + line + around[100 + i]) for i in range(100)]
    check_strings(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))


def test_maximal_repeats_list_all_places():
    text = np.array([1, 2, 3, 9, 1, 2, 3, 8, 5, 2, 3, 7])
    found = {(n, tuple(sorted(places))) for n, places in maximal_repeats(text, 2, 8)}
    assert found == {(3, (0, 4)), (2, (1, 5, 9))}


@pytest.mark.parametrize("width,percent,cell", [(3, 90, 400_000), (5, 80, 400_000), (5, 80, 300)])
def test_similar_documents(odd_docs, monkeypatch, width, percent, cell):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    sets = {}
    for i, text in texts_of(odd_docs).items():
        words = text.translate(LOWER).split()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    expected = {i: (len(s), component[i]) for i, s in sets.items()}
    assert by_id(join_similar(odd_docs, width, percent)) == expected


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, join_similar])
def test_empty_tables(no_docs, operator):
    assert operator(no_docs).count() == 0
