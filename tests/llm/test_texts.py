"""SentencePiece coding, pseudonyms, source mixing and the pipeline."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from auditspark.llm.jobs import piece_model
from auditspark.llm.mixing import mix_sources, source_targets
from auditspark.llm.pseudonyms import permute_number, pseudonymise
from auditspark.llm.sentencepiece_codec import Codec, decode_ids, encode_texts


def test_codec_agrees_with_the_library(odd_docs):
    import sentencepiece

    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    # Made-up strings of characters that are hard to encode.
    letters = " ▁ab\n\tcéñ日🎉<0x41>-_=the ing,.\x00　﻿‍"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(2000)]
    codec = Codec(model)
    for text, packed in zip(texts, codec.encode(texts)):
        ids = memoryview(packed).cast("i").tolist()
        assert ids == library.encode(text, add_eos=True)
        assert codec.decode(ids) == library.decode(ids)
    assert codec.corrected == 0
    for row in decode_ids(encode_texts(odd_docs, model), model).join(odd_docs, "doc_id").collect():
        assert row.ids == library.encode(row.text or "", add_eos=True) and row.decoded == (row.text or "")


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal values.
    text = "card 4736 9625 7309 9581, mail ann.34@mail7.example.com on 2024-02-29 from 144.137.247.239, +1 (017) 555-7713"
    rows = [(1, text), (2, f"again: {text}"), (3, "1234567890123456 isn't valid, nor is 2023-02-30"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymise(docs, "key", count_col="n").collect()}
    new = found[1].text
    assert found[1].n == 5 and found[2].text == f"again: {new}"
    digits = [int(c) for c in new[5:24] if c != " "]
    assert len(digits) == 16 and sum(digits[1::2] + [d * 2 - 9 * (d > 4) for d in digits[::2]]) % 10 == 0
    assert not any(old in new for old in ("4736 9625", "ann.34", "2024-02-29", "144.137", "555-7713"))
    assert [found[i].text for i in (3, 4, 5)] == [r[1] for r in rows[2:]]
    days = spark.range(73049).select(permute_number(F.col("id"), 17, 4297, "key").alias("p"))
    assert days.agg(F.countDistinct("p"), F.min("p"), F.max("p")).first()[:] == (73049, 0, 73048)


def test_values_beside_other_numbers(spark):
    # Made-up values; the card numbers are common test numbers.
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005"]
    phone = "+1 (017) 555-7713"
    beside = ["{}", "{} 123", "7 {}", "{} 12/27", "2024 {}", "{} 2024-02-29", "{} 12.50", "12 {} 123", phone + " {}", "+44 20 7946 0958 {}"]
    rows = [(i * 100 + k, form.format(card)) for i, card in enumerate(cards) for k, form in enumerate(beside)]
    rows += [(900, phone), (901, f"{phone} 12"), (902, f"{cards[1]} {cards[3]}")]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key", count_col="n").collect()}
    for i, card in enumerate(cards):
        hidden = found[i * 100].text
        assert hidden != card and len(hidden) == len(card)
        for k in range(len(beside)):
            assert hidden in found[i * 100 + k].text, (beside[k].format(card), found[i * 100 + k].text)
            assert found[i * 100 + k].n == 1 + (k in (5, 8, 9))
    assert found[901].text == f"{found[900].text} 12"
    assert found[902].text == f"{found[100].text} {found[300].text}" and found[902].n == 2


def test_dashed_numbers_and_dates(spark):
    # Made-up values.
    texts = ["call 212-555-0147", "no. 078-05-1120", "born 03/14/1985", "born 1985-03-14", "02/30/1985 and 100-200-3000", "212-555-0147 4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymise(docs, "key", count_col="n").collect()}
    assert [found[i].n for i in range(6)] == [1, 1, 1, 1, 0, 2] and found[4].text == texts[4]
    assert all(found[i].text != texts[i] and len(found[i].text) == len(texts[i]) for i in (0, 1, 2, 3, 5))
    month, day, year = found[2].text[5:].split("/")
    assert found[3].text[5:] == f"{year}-{month}-{day}" and found[0].text[5:] in found[5].text
    other = pseudonymise(docs, "another key").collect()
    assert {r.text for r in other if r.doc_id != 4}.isdisjoint(r.text for r in found.values())


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # All want 1500 words: a stops at 20, then b would take 987 and c 493.
    assert found["a"] == 20 and found[None] == 0
    assert found["b"] == pytest.approx(1480 * 2 / 3) and found["c"] == pytest.approx(1480 / 3)


def test_mixture_meets_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"),
    )
    rows = mix_sources(docs).collect()
    assert len(rows) == 3000 and {r.copies for r in rows} <= {0, 1, 2}
    taken: dict = {}
    for r in rows:
        taken.setdefault((r.source, r.target), []).append(r.copies * r["size"])
    assert all(abs(sum(words) - target) <= 80 for (_, target), words in taken.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_pipeline_keeps_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).where("size(ids) > 0").count() > 500


def test_empty_tables(no_docs):
    model = piece_model()
    assert encode_texts(no_docs, model).count() == pseudonymise(no_docs, "key").count() == mix_sources(no_docs).count() == 0


def test_pseudonyms_read_very_long_rows(spark):
    # Made-up texts on which a pattern that keeps a stack for each repeat would fail.
    card = "4736 9625 7309 9581 "
    texts = ["7 " * 100_000, "9" * 100_000, "12-" * 50_000 + "1.5", "x@" + "a." * 50_000 + "com", card * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymise(docs, "key", count_col="n").collect()}
    assert [found[i].n for i in range(5)] == [0, 0, 0, 1, 200]
    assert all(found[i].text == texts[i] for i in range(3)) and card not in found[4].text
    assert all(len(found[i].text) == len(text) for i, text in enumerate(texts))
