"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of the first turns of one or more conversations.
A conversation's turns may lie in several tasks; running sums over ranges of
rows give each turn its depth and the hash of all turns up to it, so equal
openings meet whatever their length and no task holds a whole conversation.

Totals over subtrees come from parallel tree contraction. Rounds alternately
rake the tree (leaves hand their totals to their parents) and compress it
(nodes with one child leave their chains, no two neighbours at once), so deep
chains take a number of rounds that grows with the logarithm of their length.
Nodes that left a chain then get their totals from their child's, last ones first.

Defined results: a null role or text counts as empty; turns are ordered by
number, null first, equal numbers by their content; repeated rows are turns of
their own; rows without a conversation id are left out; other columns are
ignored; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.llm.workspace import Workspace

NO_MEMBERS = hashlib.sha256().hexdigest()
# Parents with more than this share of all nodes as children are at most its inverse in number.
CROWDED = 0.001
ROOT = "struct(0L as a, 0L as b)"


def running_sums(ranged: DataFrame, group: str, order: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Add running sums, each row's own value included, over groups that may span tasks.

    ``ranged`` was dealt out by ranges of group and order, and ``_part`` holds the
    number of each row's range. Only a group that goes on in the next range needs a
    carry, so there is at most one a range.
    """
    own = ranged.select("*", *(value.alias(f"_own_{name}") for name, value in sums.items()))
    last = F.broadcast(ranged.groupBy("_part").agg(F.max(group).alias(group)).select(group).distinct())
    parts = own.join(last, group, "left_semi").groupBy(group, "_part").agg(*(F.sum(f"_own_{name}").alias(f"_{name}") for name in sums))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select(group, "_part", *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums))
    so_far = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = own.join(F.broadcast(carry), [group, "_part"], "left")
    return found.select(
        *ranged.columns,
        *((F.sum(f"_own_{name}").over(so_far) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums),
    )


def prefixes(turns: DataFrame, space: Workspace, id_col: str = "conv_id") -> DataFrame:
    """One row per turn: conversation, ``depth``, the ``node`` it leads to, that node's ``parent``, and ``size``, its text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), "turn", F.length(text).cast("long").alias("size"),
        *(F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("xy")),
    )
    order = ["turn", "x", "y"]
    ranged = space.save(hashed.repartitionByRange("conv_id", *order).withColumn("_part", F.spark_partition_id()), "turns")
    placed = space.save(running_sums(ranged, "conv_id", order, {"depth": F.lit(1).cast("long")}), "placed-turns")

    # A prefix is the sum of its turns' hashes, each salted with its depth; halves of 32 bits can't overflow.
    halves = {
        f"{name}{half}": F.shiftrightunsigned(F.xxhash64("depth", name), 32 * half).bitwiseAND(0xFFFFFFFF)
        for name in "xy" for half in (0, 1)
    }
    summed = running_sums(placed, "conv_id", ["depth"], halves)

    def node(depth: Column, less: bool) -> Column:
        ends = [[F.col(half) - halves[half] if less else F.col(half) for half in halves if half[0] == name] for name in "xy"]
        return F.struct(F.xxhash64(depth, *ends[0]).alias("a"), F.xxhash64(depth, *ends[1]).alias("b"))

    parent = F.when(F.col("depth") == 1, F.expr(ROOT)).otherwise(node(F.col("depth") - 1, True))
    return space.save(summed.select("conv_id", "depth", "size", node(F.col("depth"), False).alias("node"), parent.alias("parent")), "prefixes")


def member_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids stream through a task in order; it keeps the state of one digest, not the ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, done = None, None, []
        for batch in batches:
            for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != now:
                    if digest is not None:
                        done.append({"node": now, "ends_sha256": digest.hexdigest()})
                    now, digest = node, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=shape)
                done = []
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"node": now, "ends_sha256": digest.hexdigest()}], schema=shape)

    shape = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(run, "node struct<a: long, b: long>, ends_sha256 string")


def subtree_totals(tree: DataFrame, sums: Sequence[str], space: Workspace) -> DataFrame:
    """Per node of a tree (``node``, ``parent``; the root's is null), the totals of some columns over its subtree.

    A live node holds its own sums and those of raked children; its edge holds the
    sums of nodes that were compressed away between it and its present parent.
    """
    live = tree.select("node", "parent", *sums, *(F.lit(0).cast("long").alias(f"edge_{c}") for c in sums))
    live, turn, raked, compressed = space.save(live, "live-0"), 0, [], []
    while True:
        turn += 1
        kids = live.where("parent is not null").groupBy(F.col("parent").alias("_parent")).agg(
            F.count(F.lit(1)).alias("kids"), F.min("node").alias("child")
        )
        marked = space.save(live.join(kids, F.col("node") == F.col("_parent"), "left").drop("_parent"), f"marked-{turn}")
        if turn % 2:
            leaves = marked.where("kids is null")
            raked.append(leaves.select("node", *sums))
            gained = leaves.where("parent is not null").groupBy(F.col("parent").alias("_parent")).agg(
                *(F.sum(F.col(c) + F.col(f"edge_{c}")).alias(f"_{c}") for c in sums)
            )
            rest = marked.where("kids is not null").join(gained, F.col("node") == F.col("_parent"), "left")
            rest = rest.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in sums})
        else:
            # A node leaves its chain if its hash is above those of its neighbours.
            rank, above, below = (F.xxhash64(c, F.lit(turn)) for c in ("node", "parent", "child"))
            leaving = (F.col("kids") == 1) & F.col("parent").isNotNull() & (rank > above) & (rank > below)
            gone = marked.where(leaving)
            passed = gone.select(
                F.col("child").alias("_child"), F.col("parent").alias("_up"), F.col("node").alias("_gone"),
                *(F.col(c).alias(f"_{c}") for c in sums), *((F.col(c) + F.col(f"edge_{c}")).alias(f"_edge_{c}") for c in sums),
            )
            rest = marked.where(~F.coalesce(leaving, F.lit(False))).join(passed, F.col("node") == F.col("_child"), "left")
            # What a leaving node has beyond its child's total: its own sums and its child's edge.
            beyond = rest.where("_gone is not null").select(
                F.col("_gone").alias("node"), F.col("node").alias("child"),
                *((F.col(f"_{c}") + F.col(f"edge_{c}")).alias(c) for c in sums),
            )
            compressed.append(space.save(beyond, f"compressed-{turn}"))
            rest = rest.withColumns(
                {f"edge_{c}": F.col(f"edge_{c}") + F.coalesce(f"_edge_{c}", F.lit(0)) for c in sums}
                | {"parent": F.coalesce("_up", "parent")}
            )
        live = space.save(rest.select(live.columns), f"live-{turn}")
        space.drop(f"live-{turn - 1}")
        if live.isEmpty():
            break

    found = raked[-1]
    # Rounds alternate from a rake on: after the last one come, backwards, a compression and the rake before it.
    for turn, beyond in reversed(list(enumerate(compressed))):
        known = found.select(F.col("node").alias("child"), *(F.col(c).alias(f"_{c}") for c in sums))
        grown = beyond.join(known, "child").select("node", *((F.col(c) + F.col(f"_{c}")).alias(c) for c in sums))
        found = space.save(found.unionByName(grown).unionByName(raked[turn]), f"found-{turn}")
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """All nodes of the trie of ``turns`` (``id_col``, ``turn``, ``role``, ``text``), the textless root included.

    ``conversations`` names all conversations, where some have no turns. Per node:
    ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, its
    members; ``n_children``; ``n_leaves`` below it; ``saved_tokens``, characters that a
    shared store of its subtree saves; ``ends_sha256``, which conversations end there.
    """
    space = Workspace(turns.sparkSession, "prefix-trie")
    rows = prefixes(turns, space, id_col)
    named = (turns if conversations is None else conversations).select(F.col(id_col).alias("conv_id"))
    lasts = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    members = space.save(
        named.where("conv_id is not null").distinct().join(lasts, "conv_id", "left")
        .select("conv_id", F.coalesce("node", F.expr(ROOT)).alias("node")), "members",
    )
    count, smallest = F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    top = members.agg(smallest, count).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("size"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"),
    )
    below = rows.groupBy("node").agg(smallest, count, *(F.first(c).alias(c) for c in ("depth", "size", "parent")))
    nodes = space.save(top.unionByName(below), "nodes")

    kids = space.save(
        nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")), "children"
    )
    nodes = space.save(nodes.join(kids, "node", "left").na.fill(0, ["n_children"]), "counted-nodes")
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
    totals = subtree_totals(
        nodes.select("node", "parent", leaf.alias("n_leaves"), saved.alias("saved_tokens")), ["n_leaves", "saved_tokens"], space
    )

    # Parents of many nodes are few and looked up from a broadcast; the others meet their children in a shuffle.
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.col("n_children") > CROWDED * nodes.count()
    known = nodes.join(F.broadcast(parents.where(crowded).drop("n_children")), "parent", "left")
    others = known.where("parent_conv_id is null and parent is not null").drop("parent_conv_id")
    placed = known.where("parent_conv_id is not null or parent is null").unionByName(
        others.join(parents.where(~crowded).drop("n_children"), "parent")
    )
    return placed.join(totals, "node").join(member_digests(members), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
