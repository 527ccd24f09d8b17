"""Embedding links, toxicity, host rules and URL verdicts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditspark.llm import pivot_index
from auditspark.llm.host_quality import quality_verdicts
from auditspark.llm.pivot_index import link_near_vectors
from auditspark.llm.toxicity import count_models, drop_toxic, fit_toxicity, letter_words, score_texts
from auditspark.llm.url_filter import filter_urls, host_reputation


@pytest.mark.parametrize("cell", [2000, 20])
def test_vector_links_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(pivot_index, "CELL", cell)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 32))
    vectors = np.repeat(base, 5, axis=0) + 0.08 * rng.standard_normal((200, 32))
    vectors[50:90] = vectors[50]
    rows = [(i, [float(x) for x in v], i % 200 // 100) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(204, rows[0][1], None)]
    found = {r.vec_id: r for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(200) // 100
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    links = np.array([found[i].n_links for i in range(200)])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.95 * near.sum() > 0
    assert all(found[i].component_id == 50 for i in range(50, 90))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(200, 205))


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held))
    scored = score_texts(docs, model).join(labels.where(held), "doc_id").toPandas()
    flagged = scored.score >= 0.3
    assert scored.toxic[flagged].mean() > 0.9
    assert flagged[scored.toxic == 1].mean() > 0.8


def plain_log_ratio(text: str, texts: list[tuple[str, int]], corpus: list[str], words: set[str], pairs: set[tuple[str, str]]) -> float:
    """Two Kneser-Ney models, counted by dictionaries, that depart from the shared counts for ``words`` and ``pairs`` only."""

    def count(group, read):
        return Counter(x for t in group for x in set(read(t.lower().split())))

    def couples(tokens):
        return list(zip(tokens, tokens[1:]))

    shared = count(corpus, list)
    result = []
    for side in (1, 0):
        group = [t for t, toxic in texts if toxic == side]
        single, double = count(group, list), count(group, couples)
        total = sum(single.values())

        def alone(word):
            own = {w: max(single[w] - 0.75, 0) / total for w in words}
            return own.get(word, 0) + (1 - sum(own.values())) * shared[word] / sum(shared.values())

        def after(first, word):
            after_first = max(sum(n for (a, _), n in double.items() if a == first), 1)
            own = {b: max(double[a, b] - 0.75, 0) / after_first for a, b in pairs if a == first}
            return own.get(word, 0) + (1 - sum(own.values())) * alone(word)

        tokens = text.lower().split()
        result.append(math.log(alone(tokens[0])) + sum(math.log(after(a, b)) for a, b in couples(tokens)))
    return result[0] - result[1]


def test_toxicity_models_match_plain_counts(spark):
    # Made-up texts: "grumph" is a toxic word; "green cup" is toxic, its words elsewhere are not.
    rng = random.Random(3)
    plain = [f"w{chr(97 + i)}" for i in range(20)]
    texts = []
    for i in range(300):
        toxic = int(i % 3 == 0)
        extra = [["green", "cup"], ["grumph"]][i % 2] if toxic else [["cup", "green"], ["green"], ["cup"]][i // 3 % 3]
        tokens = rng.choices(plain, k=12)
        texts.append((" ".join(tokens[:6] + extra + tokens[6:]), toxic))
    corpus = [t for t, _ in texts] + ["Green cup wa", "wb wb wc"]
    docs = spark.createDataFrame([(t,) for t in corpus], "text string")
    model = count_models(spark.createDataFrame(texts, "text string, toxic int"), docs)
    pairs = {("green", "cup"), ("cup", "green")}
    assert len(model.pairs.keys) == len(pairs)
    words = [w for w in (*plain, "green", "cup", "grumph") if model.words.find(hash_words(w))[1][0]]
    assert "grumph" in words
    probes = ["green cup", "cup green", "wa GRUMPH wb", "green wa cup", corpus[0], corpus[1]]
    n, found = model.log_ratios(pa.array([*probes, None, ""]))
    expected = [plain_log_ratio(p, texts, corpus, set(words), pairs) for p in probes]
    assert n.tolist() == [len(p.split()) for p in probes] + [0, 0]
    assert np.allclose(found, [*expected, 0, 0])
    assert found[0] > 1 and found[1] < 0


def hash_words(text: str) -> np.ndarray:
    return np.concatenate([word for _, word, _ in letter_words(pa.array([text]))])


def test_toxicity_of_odd_texts(spark, odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    model = fit_toxicity(odd_docs, labels)
    scores = score_texts(odd_docs, model).toPandas()
    assert len(scores) == odd_docs.count() and scores.score.between(0, 1).all()
    assert scores.score[scores.doc_id < 3].nunique() == 1
    assert score_texts(no_docs, fit_toxicity(no_docs, labels)).count() == 0
    assert drop_toxic(odd_docs, model, threshold=1.1).count() == odd_docs.count()


def test_toxicity_without_labels(odd_docs):
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    scores = [r.score for r in score_texts(odd_docs, fit_toxicity(odd_docs, labels)).collect()]
    assert len(scores) == odd_docs.count() and max(scores) < 0.01


def test_quality_measures(odd_docs, no_docs):
    found = {r.doc_id: r for r in quality_verdicts(odd_docs).collect()}
    for row in odd_docs.collect():
        text = row.text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)} if len(words) < 500 else set()
        got = found[row.doc_id]
        assert got.n_words == len(words) and got.word_chars == sum(map(len, words))
        assert got.n_symbols == sum(map(text.count, "#*$%&|<>")) and got.n_dup_lines == len(lines) - len(set(lines))
        assert got.n_repeat_words == len(again)
        assert got.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (got.kept and got.base_failed)
    assert quality_verdicts(no_docs).count() == 0


def test_bad_hosts_lose_all_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "short", "bad.org") for i in range(60)] + [(60, good, "bad.org")]
    rows += [(100 + i, good, f"host{i % 9}.org") for i in range(300)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[60] and all(kept[i] for i in range(100, 400))


def test_url_rules_and_reputation(spark):
    bad = [("x.spam.org", True)] * 50 + [("fine.org", False)] * 200 + [("new.spam.org", True)]
    reputation = host_reputation(spark.createDataFrame(bad, "host string, bad boolean"))
    urls = ["http://A.Good.com/en/1?q", "https://sub.x.net/es/", "http://x.spam.org/a#b", "http://fine.org", "nothing", None, "http://good.com"]
    rules = [("com/", "allow"), ("good.com/en/", "block"), ("net/es/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, reputation, rules).collect()}
    assert found == {
        0: ("a.good.com", "/en/1", "good.com/en/", "block"),
        1: ("sub.x.net", "/es/", "net/es/", "block"),
        2: ("x.spam.org", "/a", None, "block"),
        3: ("fine.org", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("good.com", "", None, "allow"),
    }


def test_unknown_hosts_follow_their_domain(spark):
    # Made-up hosts: two owners below co.uk, one of them with bad pages only.
    bad = [(f"h{i}.spam.co.uk", True) for i in range(12) for _ in range(20)] + [(f"h{i}.fine.co.uk", False) for i in range(12) for _ in range(20)]
    bad += [(f"site{i}.org", False) for i in range(20) for _ in range(20)]
    reputation = host_reputation(spark.createDataFrame(bad, "host string, bad boolean")).cache()
    known = {(r.level, r.name): r for r in reputation.collect()}
    assert known["all", ""].bad_share == pytest.approx(240 / 880)
    assert ("suffix", "co.uk") in known and ("domain", "spam.co.uk") in known and ("domain", "site1.org") in known
    urls = ["http://new.spam.co.uk/", "http://new.fine.co.uk/", "http://other.co.uk", "http://new.org", "http://h1.spam.co.uk", "http://co.uk", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in filter_urls(pages, reputation).collect()}
    assert found == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "allow", 6: "allow"}
    none = host_reputation(spark.createDataFrame([], "host string, bad boolean"))
    assert {r.verdict for r in filter_urls(pages, none).collect()} == {"allow"}
