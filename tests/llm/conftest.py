"""A table of odd documents, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, score double"


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty and blank ones, copies, near copies, shared passages, one word repeated, a long one."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, base = prose(40), prose(120)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "a " * 60, "x" * 400, " ".join(base)]
    for _ in range(12):
        near = list(base)
        near[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [" ".join(prose(30) + passage + prose(30)) for _ in range(6)]
    texts += [texts[8], texts[8], "\n".join([" ".join(prose(9))] * 4), " ".join(prose(4000)), "# $ % " * 20]
    return texts + [" ".join(prose(80)) for _ in range(10)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, [None, "a", "b", ""][i % 4], 1.0) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
