"""The trie of conversations equals one that is built from nested dictionaries."""

from __future__ import annotations

import hashlib
import random

from auditspark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    kids: dict[tuple, list[tuple]] = {}
    for node in nodes:
        if node:
            kids.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        below = kids.get(node, [])
        leaves[node] = sum(leaves[kid] for kid in below) or 1
        own = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[kid] for kid in below)
    ends = {
        node: hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest()
        for node, ids in nodes.items()
    }
    return {
        (min(ids), len(node), min(nodes[node[:-1]]) if node else None, len(ids), len(kids.get(node, [])), leaves[node], saved[node], ends[node])
        for node, ids in nodes.items()
    }


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    rows = [(i, t, role, text, "x", 9) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    want = plain_trie(conversations)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_shared_openings_deep_chains_and_many_copies(spark):
    draw = random.Random(3)
    # Made-up turns of few words, so that many openings are shared.
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "yes", "no", "ünd")]
    conversations = {i: draw.choices(turns, k=draw.randrange(7)) for i in range(-20, 150)}
    long = draw.choices(turns, k=50)
    conversations |= {1000: long, 1001: long[:30], 1002: long[:30] + turns[:30]}
    conversations |= {i: turns[:3] for i in range(2000, 2100)}
    check(spark, conversations)


def test_odd_rows(spark):
    # Null numbers come first, null roles and texts are empty, and repeated rows are turns of their own.
    rows = [(1, 5, None, "b", "", 0), (1, None, "user", None, "", 0), (2, 0, "user", "", "", 0), (2, 1, "", "b", "", 0),
            (2, 1, "", "b", "", 0), (None, 1, "user", "lost", "", 0)]
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
