"""Exact ranked search of texts by rare shared terms, pruned by ball trees.

Each document becomes a sparse vector over the query terms it holds, so that a
query's score is an inner product. Tasks cut their documents into chunks and
each chunk into a tree of balls: every node has a centre and, for each term, the
radius that covers its documents. No document of a ball scores above the query's
product with centre plus radius; this bound is rounded up, so leaving out a ball
never loses a result. Per query, the most promising ball is
opened first, and search ends once no bound reaches the ten best scores so far.
Scores of documents in leaves are computed in whole numbers.

Terms are longest runs of ASCII letters and digits and of characters beyond
ASCII, with A-Z lower-cased. They are told apart by 64-bit hashes and lengths.

Defined results: null and empty texts have no terms and never match; queries
without terms, or whose terms no document holds, give no rows; equal scores are
ordered by ascending document id, missing ids last; repeated queries and
documents each count; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.llm.words import LOWER, TextBlock, span_hashes, text_blocks
from auditspark.llm.workspace import Workspace

TERM = np.zeros(256, dtype=bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True
QUERIES_AT_ONCE = 500
CHUNK_DOCS = 4096
CHUNK_ENTRIES = 1 << 20
LEAF_DOCS = 16
BLOCK_BYTES = 1 << 19
NO_ID = np.iinfo(np.int64).max


def term_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every term of a block."""
    solid = np.zeros(len(block.data) + 2, dtype=bool)
    solid[1:-1] = TERM[block.data]
    edge = np.zeros(len(block.data) + 1, dtype=bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return span_hashes(block.byte_hashes(lower=True), starts, ends), np.searchsorted(block.offsets, starts, side="right") - 1


def terms_of(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each text's terms, in order."""
    found = []
    for block in text_blocks(pa.array(texts, pa.string())):
        hashes, text_of = term_runs(block)
        found += np.split(hashes, np.searchsorted(text_of, np.arange(1, len(block))))
    return found


def term_counts(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per document with a term: its id, ``n`` terms, and the places in ``vocabulary`` (sorted) and counts of those it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                hashes, text_of = term_runs(block)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                keys, counts = np.unique(text_of[hit] * len(vocabulary) + at[hit], return_counts=True)
                sizes = np.bincount(text_of, minlength=len(block))
                offsets = pa.array(np.searchsorted(keys, np.arange(len(block) + 1) * len(vocabulary)), pa.int32())
                columns = [
                    batch.column(0).slice(block.first, len(block)),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"]).filter(pa.array(sizes > 0))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class BallTree:
    """Balls around sparse documents: each node's centre and, term by term, its radius.

    ``sizes`` tells how many of the entries (``terms``, ``values``) each document
    has. A leaf is a stretch of ``order``.
    """

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self._ends, self._terms, self._values, self._width = np.cumsum(sizes), terms, values, width
        self._starts = self._ends - sizes
        self._lengths = np.add.reduceat(values * values, self._starts)
        self.order = np.arange(len(sizes))
        self.spans, self.kids, self.tops = [], [], []
        self._grow(0, len(sizes))
        self.tops = np.array(self.tops)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of some documents' entries, and where each document's begin among them."""
        sizes = (self._ends - self._starts)[docs]
        ends = np.cumsum(sizes)
        return np.arange(ends[-1]) + np.repeat(self._starts[docs] - (ends - sizes), sizes), ends - sizes

    def _grow(self, start: int, end: int) -> int:
        node, docs = len(self.spans), self.order[start:end]
        at, begins = self.entries(docs)
        terms, values = self._terms[at], self._values[at]
        centre = np.bincount(terms, values, minlength=self._width) / len(docs)
        farthest = np.zeros(self._width)
        np.maximum.at(farthest, terms, values)
        radius = farthest - centre
        # Rounded up by far more than these sums and a query's product with them can lose.
        self.tops.append((centre + radius) * (1 + 1e-9))
        self.spans.append((start, end))
        self.kids.append(())
        if end - start > LEAF_DOCS:

            def distances(point: np.ndarray) -> np.ndarray:
                return self._lengths[docs] - 2 * np.add.reduceat(values * point[terms], begins) + point @ point

            def place(doc: int) -> np.ndarray:
                own, point = slice(self._starts[doc], self._ends[doc]), np.zeros(self._width)
                point[self._terms[own]] = self._values[own]
                return point

            from_one = distances(place(docs[distances(centre).argmax()]))
            nearer = np.argsort(from_one - distances(place(docs[from_one.argmax()])), kind="stable")
            self.order[start:end] = docs[nearer]
            middle = (start + end) // 2
            self.kids[node] = (self._grow(start, middle), self._grow(middle, end))
        return node


class Best:
    """The best documents of one query so far."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """The lowest score that may still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        new = scores >= self.least()
        if new.any():
            scores, ids = np.concatenate([self.scores, scores[new]]), np.concatenate([self.ids, ids[new]])
            first = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[first], ids[first]


def search_chunk(
    ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray, best: list[Best],
) -> None:
    """Search some documents, each with ``sizes`` entries (term and value), for all queries."""
    used, column = np.unique(terms, return_inverse=True)
    # The root of a term's weight goes to either side, so common terms hardly matter for where a document lies.
    root = np.sqrt(weights[used].astype(np.float64))
    tree = BallTree(sizes, column, values * root[column], len(used))
    at, begins = tree.entries(tree.order)
    ids, column, values, begins = ids[tree.order], column[at], values[at], np.append(begins, len(at))

    factors = np.zeros((len(queries), len(used)), dtype=np.int64)
    for q, (wanted, times) in enumerate(queries):
        place = np.minimum(np.searchsorted(used, wanted), len(used) - 1)
        held = used[place] == wanted
        factors[q, place[held]] = times[held] * weights[wanted[held]]
    with np.errstate(divide="ignore", invalid="ignore"):
        bounds = np.where(root > 0, factors / root, 0) @ tree.tops.T + 1
    for q, (found, reach, factor) in enumerate(zip(best, bounds, factors)):
        agenda = [(-reach[0], 0)]
        while agenda and -agenda[0][0] >= found.least():
            _, node = heappop(agenda)
            if tree.kids[node]:
                for kid in tree.kids[node]:
                    heappush(agenda, (-reach[kid], kid))
            else:
                start, end = tree.spans[node]
                part = slice(begins[start], begins[end])
                found.add(np.add.reduceat(values[part] * factor[column[part]], begins[start:end] - part.start), ids[start:end])


def rank_texts(
    docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` highest-scoring documents of every query: ``query_col``, ``rank``, ``doc_id`` and ``score``.

    Queries are taken in blocks of bounded size, each of which is compared with all documents.
    """
    space = Workspace(docs.sparkSession, "ranked-search")
    schema = f"query int, `{query_col}` {queries.schema[query_col].dataType.simpleString()}, doc_id long, score long"
    asked = queries.select(query_col, query_text_col).toLocalIterator(prefetchPartitions=False)
    found = docs.sparkSession.createDataFrame([], schema)
    for number, some in enumerate(batched(asked, QUERIES_AT_ONCE)):
        found = found.unionByName(_search_block(docs, [tuple(row) for row in some], top, id_col, text_col, schema, space, number))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(query_col, "rank", "doc_id", "score")


def _search_block(
    docs: DataFrame, asked: list[tuple], top: int, id_col: str, text_col: str, schema: str, space: Workspace, number: int
) -> DataFrame:
    held = terms_of([text for _, text in asked])
    vocabulary = np.unique(np.concatenate(held))
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    counted = space.save(term_counts(docs, vocabulary, id_col, text_col), f"term-counts-{number}")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each term of these queries at most.
    spread = Counter(dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array([
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[k] + 1))) for k in range(len(vocabulary))
    ], dtype=np.int64)
    queries = [np.unique(np.searchsorted(vocabulary, terms), return_counts=True) for terms in held]
    names = [query for query, _ in asked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for batch in batches:
            sizes, counts = batch.column(1).to_numpy(), batch.column(3).flatten().to_numpy()
            ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
            starts, terms = np.concatenate([[0], ends[:-1]]), batch.column(2).flatten().to_numpy()
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            long = 25 + 75 * sizes * n_docs // n_terms
            values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(long, ends - starts))
            i = 0
            while i < len(ids):
                j = min(i + CHUNK_DOCS, max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_ENTRIES))))
                part = slice(starts[i], ends[j - 1])
                search_chunk(ids[i:j], (ends - starts)[i:j], terms[part], values[part], queries, weights, best)
                i = j
        rows = [
            {"query": number * QUERIES_AT_ONCE + q, query_name: names[q], "doc_id": None if i == NO_ID else i, "score": s}
            for q, found in enumerate(best) for i, s in zip(found.ids.tolist(), found.scores.tolist())
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=shape)

    from pyspark.sql.pandas.types import to_arrow_schema

    found_schema = docs.sparkSession.createDataFrame([], schema).schema
    query_name, shape = found_schema.names[1], to_arrow_schema(found_schema)
    return space.save(counted.where("size(terms) > 0").mapInArrow(run, found_schema), f"found-{number}")
