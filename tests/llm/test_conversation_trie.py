"""The tree of shared conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, path string, node int"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        found.add((ids[0], len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                   saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def nodes(found) -> set[tuple]:
    rows = found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                        "ends_sha256").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("block", [1, 150, 1 << 23])
def test_equals_tree_built_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "_SLICE", block)
    draw = random.Random(7)
    # Made-up chats: a common start, many copies, and turns of few kinds, so that beginnings often agree.
    chats = {i: [(draw.choice("ua"), draw.choice(["", "é", "hi", "longer text"])) for _ in range(draw.randrange(6))]
             for i in range(-20, 200)}
    chats |= {1000 + i: [("u", "common"), ("a", "same"), *([("u", f"x{i}")] * (i % 4))] for i in range(120)}
    rows = [(c, t, r, x, "p", 1) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert nodes(trie.shared_beginnings(turns, ids)) == by_hand(chats)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (2, 0, "u", "a"), (2, None, "", ""), (None, 0, "u", "a"),
            (3, 5, "ua", ""), (4, 5, "u", "a"), (5, 5, "u", "a" * 100_000), (6, 1, "u", "b"), (6, 1, "u", "b")]
    turns = spark.createDataFrame([(*r, "p", 1) for r in rows], TURNS)
    empty, same = ("", ""), ("u", "a")
    assert nodes(trie.shared_beginnings(turns)) == by_hand({
        1: [empty, same], 2: [empty, same], 3: [("ua", "")], 4: [same], 5: [("u", "a" * 100_000)], 6: [("u", "b")] * 2})
    assert trie.shared_beginnings(turns.limit(0)).count() == 0
    only = trie.shared_beginnings(turns.limit(0), spark.range(3).select(F.col("id").alias("conv_id")))
    assert nodes(only) == by_hand({0: [], 1: [], 2: []})
