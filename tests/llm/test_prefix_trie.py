"""The trie of conversations against one that holds every beginning in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from keyledger.llm.prefix_trie import Node, insert, ordered_turns, prefix_trie

FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(trie) -> list[tuple]:
    return sorted((tuple(r[f] for f in FIELDS) for r in trie.collect()), key=repr)


def test_equals_a_plain_trie_however_the_keys_are_divided(spark):
    draw = random.Random(5)
    conversations = {
        c: [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "ü", "long text " * 9])) for _ in range(draw.randrange(7))]
        for c in range(400)}
    conversations |= {c: conversations[7] for c in range(5_000, 5_300)} | {9_999: [("user", str(i)) for i in range(300)]}
    rows = [(c, i if i else None, r, t, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"))
    empty = spark.createDataFrame([(c, None) for c, t in conversations.items() if not t], "conv_id long, turns array<string>")
    for partitions in ("1", "37"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert found(prefix_trie(turns.union(empty))) == plain_trie(conversations)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    odd = [(1, None, None, None), (1, 2, "user", "x"), (1, 2, "user", "x"), (None, 1, "user", "y")]
    got = found(prefix_trie(ordered_turns(spark.createDataFrame(odd, schema))))
    assert got == plain_trie({1: [("", ""), ("user", "x"), ("user", "x")]})
    assert found(prefix_trie(ordered_turns(spark.createDataFrame([], schema)))) == []


def test_branchings_grow_to_a_full_table():
    root = Node(b"", 0)
    for i in range(256):
        insert(root, bytes([i * 7 % 256]) * 16, (1, i, ""))
        assert all(root.child(j * 7 % 256).ends[1] == j for j in range(i + 1))
        assert all(root.child(j * 7 % 256) is None for j in range(i + 1, 256))
