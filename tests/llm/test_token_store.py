"""Token files hold exactly the ids that the tokenizers library gives, and give access to any of them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditspark.llm.jobs import word_vocabulary
from auditspark.llm.token_store import TokenFile, pack_tokens, read_tokens, write_tokens
from auditspark.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, start long, tokens string"
END = 1


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_any_stretch_is_read_directly(size):
    draw = np.random.default_rng(size)
    ids = draw.choice(np.array([0, 5, 255, 256, 65535, 65536, 2**32 - 1], dtype=np.uint32), size)
    file = TokenFile(pack_tokens([7, None], np.array([size // 2, size]), ids))
    assert (len(file), file.doc_ids) == (size, [7, None])
    assert file.tokens(0, size).tolist() == ids.tolist()
    assert np.concatenate([file.document(0), file.document(1)]).tolist() == ids.tolist()
    for _ in range(100 if size else 0):
        start = int(draw.integers(size))
        end = int(draw.integers(start, size + 1))
        assert file.tokens(start, end).tolist() == ids[start:end].tolist()
        assert file.token(start) == ids[start]


def test_stored_ids_equal_the_library(spark, monkeypatch):
    from tokenizers import Tokenizer

    # Small files, so that documents are spread over many.
    monkeypatch.setattr("auditspark.llm.token_store.FILE_TOKENS", 300)
    draw = random.Random(5)
    # Made-up texts of characters that are lower-cased, composed, split or taken for white space in odd ways.
    signs = [*"aAbsS'’lÉΣσİǅ́ \t\n\r\x0b\x1c\x85\xa0　12<|>.漢🙂", "'ll", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(300)]
    rows = [(i, text, 0, "") for i, text in zip(draw.sample(range(-500, 5000), 300), texts)]
    rows += [(6000, None, 1, None), (6001, "", 1, None), (6002, "word " * 50_000, 1, None), (None, "no id", 1, None)]
    rows += [(6003, "same id b", 1, None), (6003, "same id a", 1, None), (6003, "same id a", 1, None)]

    vocabulary = word_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        want.append((doc_id, start, len(ids), np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    files = write_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary, END, Workspace(spark, "test"))
    got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.tokens)) for r in read_tokens(files).where("doc_id is not null").collect())
    assert got == sorted(row for row in want if row[0] is not None)
    assert read_tokens(files).where("doc_id is null").select("start").collect() == [(0,)]
    assert files.agg(F.sum("n_tokens"), F.sum("n_docs")).first() == (start, len(rows))


def test_no_documents_give_no_files(spark):
    files = write_tokens(spark.createDataFrame([], SCHEMA), word_vocabulary(), END, Workspace(spark, "test"))
    assert files.count() == 0 and read_tokens(files).count() == 0
