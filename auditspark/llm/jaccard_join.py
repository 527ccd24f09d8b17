"""Join documents whose sets of word n-grams overlap, by adaptive multi-match prefixes.

A set similar to one of ``n`` shingles differs from it in a bounded number ``d``
of them. Sets of about one size deal their shingles by hash into the same parts,
more than ``d`` of them, so similar sets have a whole part in common. A
document's prefix is its ``d`` + 1 parts that are expected to draw the fewest
candidates, by counts gathered over all documents: where shingles are frequent,
it takes fuller parts, all of whose shingles must be shared. Both sets order
equal parts alike, so similar sets always meet in their prefixes. The counts'
table has a fixed size; collisions there change the cost only.

Documents that meet form neighbourhoods. Those with the same smallest key in
their prefixes have met there, so they count as one node and only nodes are
linked: copies don't repeat a link for each further part they share. Inside
neighbourhoods, whole sets are compared exactly. Equal sets are one entry. Neighbourhoods beyond ``CELL``
shingles or ``CELL_SETS`` sets are split into blocks that meet pairwise, so
tasks stay small and no pair is missed. A part that many documents hold travels
once per few megabytes of input.

Defined results: a text with fewer words than a shingle has them all as its only
one; null, empty and blank texts have none and are linked with nothing; rows
with equal ids count as one document; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.components import connected_components, link_labels
from auditspark.llm.repeats import parts_for
from auditspark.llm.words import TextBlock, mix, prefix_hashes, span_hashes, text_blocks, windows
from auditspark.llm.workspace import Workspace

SLOTS = 1 << 22
PIECES = 64
MOST_COUNTED = 65_535
BAND = 1.5
CELL = 1_500_000
CELL_SETS = 700
GROUP = 2_000_000
FILTER_SLOTS = 1 << 25


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, by text."""
    starts, ends, text = block.words()
    words = span_hashes(block.byte_hashes(lower=True), starts, ends)
    at, hashes = windows(words, text, width)
    count = np.bincount(text, minlength=len(block))
    few = np.flatnonzero((count > 0) & (count < width))
    first = np.searchsorted(text, few)
    whole = span_hashes(prefix_hashes(words), first, first + count[few])
    of, hashes = np.concatenate([text[at], few]), np.concatenate([hashes, whole])
    order = np.argsort(hashes)
    order = order[np.argsort(of[order], kind="stable")]
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """For each slot of shingle hashes, how often it occurs in all documents, up to ``MOST_COUNTED``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            slots = [
                (shingle_sets(block, width)[1] % np.uint64(SLOTS)).astype(np.int64) for block in text_blocks(batch.column(1))
            ]
            total += np.bincount(np.concatenate(slots or [np.zeros(0, np.int64)]), minlength=SLOTS)
        parts = [x.tobytes() for x in np.split(np.minimum(total, MOST_COUNTED).astype(np.uint16), PIECES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(parts)], names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint16).astype(np.int64) for x in table.column("counts").to_pylist())
        return pa.table(
            {"piece": table.column("piece")[:1], "counts": [np.minimum(total, MOST_COUNTED).astype(np.uint16).tobytes()]}
        )

    kind = "piece int, counts binary"
    rows = docs.mapInArrow(count, kind).groupBy("piece").applyInArrow(add, kind).collect()
    found = {row["piece"]: np.frombuffer(row["counts"], np.uint16) for row in rows}
    return np.concatenate([found.get(i, np.zeros(SLOTS // PIECES, np.uint16)) for i in range(PIECES)])


def size_band(size: np.ndarray, percent: int) -> np.ndarray:
    """Sets of one band deal their shingles into equally many parts; similar ones are in the same band or the next."""
    return np.floor(np.log(np.maximum(size, 1)) / np.log(max(BAND, 110 / percent))).astype(np.int64)


def prefixes(
    of: np.ndarray, hashes: np.ndarray, often: np.ndarray, size: np.ndarray, band: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the parts in each set's prefix, as sets of the given bands have them.

    Shingles come by text; ``often`` says how many candidates each one draws.
    """
    differ = size * (100 - percent) // percent
    widest = max(BAND, 110 / percent) ** (band + 1)
    parts = np.where(size > 0, (widest * (100 - percent) / percent * 1.2).astype(np.int64) + 1, 0)
    begin = np.cumsum(parts) - parts
    part = begin[of] + ((hashes >> np.uint64(24)) % parts[of].astype(np.uint64)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    count = np.bincount(part, minlength=parts.sum())
    edges = np.concatenate([[0], np.cumsum(count)])
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes[order]))])
    sums = prefix[edges[1:]] - prefix[edges[:-1]]
    # The rarest shingle bounds the candidates; each further one is taken to halve them.
    draws = np.full(len(count), 40, dtype=np.int64)
    filled = np.flatnonzero(count)
    if len(filled):
        rarest = np.minimum.reduceat(often[order], edges[:-1][filled])
        draws[filled] = np.log2(np.maximum(rarest, 1)).astype(np.int64) - np.minimum(count[filled], 20)
    text = np.repeat(np.arange(len(size)), parts)
    number = np.arange(len(text)) - begin[text]
    ranked = np.argsort((text << 40) + ((draws + 20) << 32) + number)
    first = ranked[number < (differ + 1)[text]]
    name = (band[text[first]] << 32) + number[first]
    return text[first], mix(sums[first] ^ mix(name.astype(np.uint64)))


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose ``doc`` isn't among those wanted, before their texts are shuffled.

    Looks ids up in a bitmap of ``FILTER_SLOTS`` bits (4 MB), whatever the input; the
    fuller it is, the more other rows stay. No wanted row is lost.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(FILTER_SLOTS))
    bits = wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = F.expr("cast(pow(2, position % 8) as int)").bitwiseAND(byte) != 0
    placed = docs.withColumns({"bucket": F.bitmap_bucket_number(slot), "position": F.bitmap_bit_position(slot)})
    return placed.join(F.broadcast(bits), "bucket").where(found).select(docs.columns)


def join_similar(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link if their sets' intersection is at least ``percent`` per
    cent of their union.
    """
    space = Workspace(docs.sparkSession, "similar")
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    frequency = shingle_frequencies(docs, width)
    usual = int(np.median(frequency))
    parts = parts_for(docs, "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                of, hashes = shingle_sets(block, width)
                size = np.bincount(of, minlength=len(block))
                begin = np.cumsum(size) - size
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(k)))]) for k in (1, 2)]
                digests = [pa.array((s[begin + size] - s[begin]).view(np.int64)) for s in sums]
                often = frequency[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(np.int64) - usual
                own, largest = size_band(size, percent), size_band(size * 100 // percent, percent)
                text, keys = prefixes(of, hashes, often, size, own, percent)
                # Sets near the end of their band also meet those of the next one.
                beyond = np.where(largest > own, size, 0)
                some = beyond[of] > 0
                text2, keys2 = prefixes(of[some], hashes[some], often[some], beyond, largest, percent)
                text, keys = np.concatenate([text, text2]), np.concatenate([keys, keys2])
                cuts = np.cumsum(np.bincount(text, minlength=len(block)))
                keys = keys[np.lexsort((keys, text))]
                found = np.split(keys, cuts[:-1])
                node = np.zeros(len(block), np.uint64)
                node[size > 0] = keys[np.concatenate([[0], cuts[:-1]])[size > 0]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(size), *digests]
                    + [pa.array(node.view(np.int64)), pa.array([x.tobytes() for x in found], pa.binary())],
                    names=["doc", "size", "digest", "digest2", "node", "prefix"],
                )

    described = "doc long, size long, digest long, digest2 long, node long, prefix binary"
    sets = space.save(docs.mapInArrow(describe, described), "sets")

    def meet(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links from nodes to the smallest one with the same key, and the rows of the smallest."""
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        least = node[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(key) else node
        links = np.unique(np.stack([node[node != least], least[node != least]], axis=1), axis=0)
        return links[:, 0], links[:, 1], order[new]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            key = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
            counts = np.asarray(pc.binary_length(column), dtype=np.int64) // 8
            node = np.repeat(np.asarray(batch.column(0)), counts)
            a, b, first = meet(key, node)
            key, node = key[first], node[first]
            part = (key >> np.uint64(30)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            filled, first = np.unique(part[order], return_index=True)
            pieces = np.split(order, first)[1:]
            # Links need no grouping: each batch sends its own to some part, so no part gets those of the whole corpus.
            to = mix(a[:1].view(np.uint64)) % np.uint64(parts)
            none = [b""] * len(pieces)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([filled, to]).astype(np.int32)),
                    *(pa.array([x[at].tobytes() for at in pieces] + [b""] * len(to), pa.binary()) for x in (key, node)),
                    *(pa.array(none + [x.tobytes()] * len(to), pa.binary()) for x in (a, b)),
                ],
                names=["part", "key", "node", "a", "b"],
            )

    def gather(table: pa.Table) -> pa.Table:
        joined = {n: b"".join(table.column(n).to_pylist()) for n in ("key", "node", "a", "b")}
        a, b, _ = meet(np.frombuffer(joined["key"], np.uint64), np.frombuffer(joined["node"], np.int64))
        return pa.table(
            {
                "a": np.concatenate([a, np.frombuffer(joined["a"], np.int64)]),
                "b": np.concatenate([b, np.frombuffer(joined["b"], np.int64)]),
            }
        )

    packed = sets.where("size > 0").select("node", "prefix").mapInArrow(
        send, "part int, key binary, node binary, a binary, b binary"
    )
    near = connected_components(packed.groupBy("part").applyInArrow(gather, "a long, b long"), space)

    # Entries: one document for each distinct set; only neighbourhoods with two of them are compared.
    entries = sets.where("size > 0").groupBy("digest", "digest2", "size").agg(
        F.min("doc").alias("entry"), F.min("node").alias("node")
    )
    entries = space.save(entries, "entries")

    def place(near: DataFrame) -> tuple[DataFrame, int]:
        """The cells where each entry meets others of its neighbourhood, and the number of groups to deal them into."""
        # Similar sets are about equally large: each is compared in its own band of sizes and in the next one.
        band = F.floor(F.log("size") / (np.log(100 / percent) * (1 + 1e-9) or 1.0))
        own = F.struct(band.alias("band"), F.lit(False).alias("lower"))
        lower = F.struct((band + 1).alias("band"), F.lit(True).alias("lower"))
        placed = (
            entries.where("entry is not null").select(F.col("entry").alias("id"), "size", "node")
            .join(near.withColumnRenamed("id", "node"), "node", "left")
            .select("id", "size", F.coalesce("component", "node").alias("component"), F.inline(F.array(own, lower)))
            .withColumn("near", F.xxhash64("component", "band"))
        )
        sums = placed.groupBy("near").agg(
            F.sum("size").alias("total"), F.count("*").alias("n"), F.min("lower").alias("all_lower")
        )
        sums = sums.where("n > 1 and not all_lower").select("near", "total", "n")
        blocks = F.ceil(F.greatest(F.col("total") / CELL, F.col("n") / CELL_SETS)).cast("int")
        # Each set travels once for every block of its neighbourhood.
        sent = sums.agg(F.sum(F.col("total") * blocks)).first()[0]
        cell = F.struct("near", "lower", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
        placed = placed.join(sums, "near").groupBy(F.col("id").alias("doc")).agg(F.collect_list(cell).alias("cells"))
        return space.save(placed, "placed"), 1 + (sent or 0) // GROUP

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                of, hashes = shingle_sets(block, width)
                cuts = np.searchsorted(of, np.arange(1, len(block)))
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), pa.array([x.tobytes() for x in np.split(hashes, cuts)])],
                    names=["doc", "cells", "shingles"],
                )

    def verify(table: pa.Table) -> pa.Table:
        doc, cell, block = (np.asarray(table.column(c)) for c in ("doc", "cell", "block"))
        split, lower = np.asarray(table.column("split")), np.asarray(table.column("lower"))
        shingles = table.column("shingles")
        order = np.lexsort((doc, cell))
        edges = np.flatnonzero(np.concatenate([[True], cell[order][1:] != cell[order][:-1], [True]]))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for low, high in zip(edges[:-1], edges[1:]):
            at = order[low:high]
            if high - low < 2:
                continue
            sets = [np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in at]
            both, size = _intersections(sets), np.array([len(s) for s in sets])
            linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
            if split[at[0]]:
                linked &= block[at][:, None] != block[at][None, :]
            linked &= ~(lower[at][:, None] & lower[at][None, :])
            np.fill_diagonal(linked, False)
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                found.append((doc[at][some], doc[at][some][link_labels(linked[np.ix_(some, some)])]))
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *(f[0] for f in found)]), "b": np.concatenate([none, *(f[1] for f in found)])})

    def links(rows: DataFrame, groups: int) -> DataFrame:
        cells = rows.select("doc", "shingles", F.inline("cells"))
        cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "doc", "block", "lower", "shingles",
            (F.col("block") != F.col("other")).alias("split"),
            F.xxhash64("near", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        )
        return cells.withColumn("group", F.pmod("cell", F.lit(groups))).groupBy("group").applyInArrow(verify, "a long, b long")

    placed, groups = place(near)
    kind = f"doc long, cells {placed.schema['cells'].dataType.simpleString()}, shingles binary"
    whole = likely_among(docs, placed).join(placed, "doc").select("doc", "text", "cells").mapInArrow(load, kind)
    joined = connected_components(space.save(links(whole, groups), "links"), space)
    entries = entries.join(joined.withColumnRenamed("id", "entry"), "entry", "left")
    keys = ["digest", "digest2", "size"]
    return sets.join(entries.select(*keys, "entry", "component"), keys, "left").select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "entry", "doc").alias("component_id"),
    )


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of some sets share."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    values, of = values[order], of[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    count = np.bincount(column)
    often = count[column] > 1
    renumbered = np.cumsum(count > 1) - 1
    of, column = of[often], renumbered[column[often]]
    out, step = np.zeros((len(sets), len(sets)), dtype=np.float32), 4096
    for low in range(0, int((count > 1).sum()), step):
        some = slice(*np.searchsorted(column, [low, low + step]))
        held = np.zeros((len(sets), step), dtype=np.float32)
        held[of[some], column[some] - low] = 1
        out += held @ held.T
    return out.astype(np.int64)
