"""Score texts for toxicity with two class-conditional Kneser-Ney models of words and word pairs.

One model is counted from toxic documents, one from ordinary ones. A text's score
starts from the difference of its two log-likelihoods over all its words,
normalised by its length; a logistic curve, fitted on labelled documents that the
counts leave out, turns that into a probability.

Each model smooths in three steps. The chance of a word after the word before it
is its discounted count, with the rest given to the word alone; that is again a
discounted count, with the rest given to counts that both classes share: in how
many of all documents of the corpus a word occurs. As usual for such backoff,
different places count, not repeats. Counts count documents throughout.

A class departs from the backoff only for expressions that the classes use
differently beyond chance (a likelihood-ratio test). Otherwise the many words
seen once or twice would drown the few that tell the classes apart. A pair has to
tell more than either of its words does.

The class counts come from a bounded sample of labelled documents, ``sample`` rows
with the lowest hashes of their ids, so the model fits the driver and every task.

Words are runs of letters in lower case. Defined results: null and empty texts get
the score of a text without words; without labels, or with one class only, every
score is the share of toxic labels, or 0; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.words import SPACE, mix, span_hashes, text_blocks
from auditspark.llm.workspace import Workspace, extended

SAMPLE = 8000
CURVE_SHARE = 5
DISCOUNT = 0.75
# Likelihood-ratio statistics; far more pairs than words are tested, so chance needs a higher bar there.
TELLING_WORD = 12.0
TELLING_PAIR = 20.0
FEATURES = 4
CLASSES = ("toxic", "ordinary")

# Bytes of lower-case letters: a to z and all of longer characters.
LETTER = np.zeros_like(SPACE)
LETTER[97:123] = LETTER[128:] = True


def letter_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts, each word's row in the column, its hash, and that of the word before it (0 for a first word)."""
    for block in text_blocks(pc.utf8_lower(column)):
        starts, ends, row = block.words(~LETTER)
        word = span_hashes(block.byte_hashes(), starts, ends)
        before = np.zeros_like(word)
        before[1:] = np.where(row[1:] == row[:-1], word[:-1], 0)
        yield row + block.first, word, before


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def _once(row: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct combinations of a row and its values."""
    order = np.lexsort((*columns, row))
    found = [x[order] for x in (row, *columns)]
    new = np.ones(len(row), dtype=bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in found], axis=0)
    return tuple(x[new] for x in found)


def shared_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): in how many documents of the whole corpus each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [_once(row, word)[1] for row, word, _ in letter_words(batch.column(0))]
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_counts(texts: DataFrame) -> DataFrame:
    """(before, word, toxic, ordinary): how many texts (text, toxic) of each class hold a pair.

    Single words have no ``before``; the row without a ``word`` counts the texts.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            none = pa.nulls(len(toxic), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(toxic)], names=["before", "word", "toxic"])
            for row, word, before in letter_words(batch.column(0)):
                alone = _once(row, word)
                inside = before != 0
                row, before, word = _once(row[inside], before[inside], word[inside])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([pa.nulls(len(alone[0]), pa.int64()), pa.array(before.view(np.int64))]),
                        pa.array(np.concatenate([alone[1], word]).view(np.int64)),
                        pa.array(toxic[np.concatenate([alone[0], row])]),
                    ],
                    names=["before", "word", "toxic"],
                )

    found = texts.select("text", "toxic").mapInArrow(find, "before long, word long, toxic int")
    return found.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))


def surprise(toxic: Column, ordinary: Column, share: Column) -> Column:
    """Likelihood-ratio statistic of two counts where ``share`` of them was expected to be toxic."""
    n = toxic + ordinary

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(toxic, n * share) + part(ordinary, n * (1 - share)))


@dataclass
class Ratios:
    """Log-likelihood ratios by hash; ``other`` for hashes not listed."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    other: float = 0.0

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, other: float = 0.0) -> Ratios:
        order = np.argsort(keys)
        return cls(keys[order], values[order], other)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each key, and whether it is listed."""
        if not len(self.keys):
            return np.full(len(keys), self.other), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.values[at], self.other), known


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of words, of pairs, and of what is left after a word with pairs; and the logistic curve."""

    words: Ratios = field(default_factory=Ratios)
    pairs: Ratios = field(default_factory=Ratios)
    after: Ratios = field(default_factory=Ratios)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))

    def log_ratios(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its number of words and how much likelier it is as a toxic text, as a logarithm."""
        n, total = np.zeros(len(column)), np.zeros(len(column))
        for row, word, before in letter_words(column):
            pair, known = self.pairs.find(pair_key(before, word))
            ratio = np.where(known, pair, self.words.find(word)[0] + self.after.find(before)[0])
            n += np.bincount(row, minlength=len(column))
            total += np.bincount(row, ratio, minlength=len(column))
        return n, total

    def features(self, column: pa.Array) -> np.ndarray:
        """The ratio by length and by its root (chance adds up like the root), the length's logarithm, and 1."""
        n, total = self.log_ratios(column)
        length = np.maximum(n, 1)
        return np.stack([total / length, total / np.sqrt(length), np.log1p(n), np.ones(len(n))], axis=1)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.weights, -30, 30)))


def class_chances(counts: np.ndarray, total: np.ndarray, left: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Chances in both classes: discounted counts, and what is ``left`` spread as the chances ``below``."""
    return np.maximum(counts - DISCOUNT, 0) / total + left * below


def count_models(texts: DataFrame, docs: DataFrame, text_col: str = "text") -> ToxicityModel:
    """Both models from labelled ``texts`` (text, toxic 0 or 1) and the shared counts of all ``docs``."""
    space = Workspace(docs.sparkSession, "toxicity")
    counts = space.save(class_counts(texts), "classes")
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    size = counts.where("word is null").first()
    words = counts.where("before is null and word is not null").select("word", *CLASSES)
    total = words.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if size is None or not size["toxic"] or not size["ordinary"] or not total[0] or not total[1]:
        return ToxicityModel()
    share = F.lit(size["toxic"] / (size["toxic"] + size["ordinary"]))

    shared = space.save(shared_counts(docs, text_col), "shared")
    everywhere = shared.agg(F.sum("n")).first()[0]
    telling = words.where(surprise(toxic, ordinary, share) >= TELLING_WORD)

    # Pairs that tell more than each of their words, with the counts of all pairs that start alike.
    pairs = counts.where("before is not null")
    rates = words.select("word", ((toxic + share) / (toxic + ordinary + 1)).alias("rate"))
    firsts = rates.select(F.col("word").alias("before"), F.col("rate").alias("first_rate"))
    starts = pairs.groupBy("before").agg(F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"))
    pairs = (
        pairs.where(surprise(toxic, ordinary, share) >= TELLING_PAIR)
        .join(rates, "word")
        .join(firsts, "before")
        .where(surprise(toxic, ordinary, F.col("rate")) >= TELLING_PAIR)
        .where(surprise(toxic, ordinary, F.col("first_rate")) >= TELLING_PAIR)
        .join(starts, "before")
        .join(telling.select("word", toxic.alias("word_toxic"), ordinary.alias("word_ordinary")), "word", "left")
        .join(shared, "word")
    )
    return smooth(telling.join(shared, "word").toPandas(), pairs.fillna(0).toPandas(), np.array(total, dtype=float), everywhere)


def smooth(words: pd.DataFrame, pairs: pd.DataFrame, total: np.ndarray, everywhere: int) -> ToxicityModel:
    """The ratios of telling words and pairs from their counts; ``total`` and ``everywhere`` sum the counts of all words."""

    def both(table: pd.DataFrame, prefix: str = "") -> np.ndarray:
        return table[[prefix + c for c in CLASSES]].to_numpy(float)

    def keys(column: pd.Series) -> np.ndarray:
        return column.to_numpy(np.int64).view(np.uint64)

    def ratio(chances: np.ndarray) -> np.ndarray:
        return np.log(chances[..., 0] / chances[..., 1])

    def shared(table: pd.DataFrame) -> np.ndarray:
        return table["n"].to_numpy(float)[:, None] / everywhere

    left = 1 - class_chances(both(words), total, 0, 0).sum(axis=0)
    model = ToxicityModel(Ratios.of(keys(words["word"]), ratio(class_chances(both(words), total, left, shared(words))), ratio(left)))
    if len(pairs):
        first, at = np.unique(keys(pairs["before"]), return_inverse=True)
        own = class_chances(both(pairs), np.maximum(both(pairs, "all_"), 1), 0, 0)
        rest = 1 - np.stack([np.bincount(at, column) for column in own.T], axis=1)
        alone = class_chances(both(pairs, "word_"), total, left, shared(pairs))
        found = ratio(own + rest[at] * alone)
        model.pairs = Ratios.of(pair_key(keys(pairs["before"]), keys(pairs["word"])), found)
        model.after = Ratios.of(first, ratio(rest))
    return model


def fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.001) -> np.ndarray:
    """Weights of a logistic curve by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - ridge * weights
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Fit on documents with a label (id, ``toxic`` 0 or 1); one in ``CURVE_SHARE`` fits the curve, the rest is counted."""
    known = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    curve = F.pmod(F.xxhash64(F.lit("curve"), "text"), F.lit(CURVE_SHARE)) == 0
    # Copies of a text count once.
    model = count_models(texts.where(~curve).select("text", "toxic").distinct(), docs, text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist())], names=["toxic", "features"])

    held = texts.where(curve).select("toxic", "text").mapInArrow(measure, "toxic int, features array<double>").toArrow()
    toxic = np.array(held.column("toxic").to_pylist(), dtype=float)
    if len(set(toxic)) == 2:
        model.weights = fit_curve(np.array(held.column("features").to_pylist()), toxic)
    else:
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-9), 1 - 1e-9)
        model.weights[-1] = math.log(share / (1 - share))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score``, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, extended(docs.select(id_col), "score double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.less(pa.array(model.score(batch.column(place))), threshold))

    return docs.mapInArrow(run, docs.schema)
