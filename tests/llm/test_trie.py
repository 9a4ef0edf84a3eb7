"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from marquee.llm import trie


def plain_nodes(conversations: dict[int, tuple]) -> Counter:
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    nodes, leaves, saved = Counter(), {}, {}
    for path in sorted(members, key=len, reverse=True):
        ids, above = members[path], members[path[:-1]] if path else [None]
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(ids) - 1) * (len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes[min(ids), len(path), min(above) if path else None, len(ids), len(below[path]), leaves[path], saved[path], digest] += 1
        if path:
            below[path[:-1]].append(path)
    return nodes


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_nodes_whatever_the_shards(spark, monkeypatch, shards):
    """Made-up conversations of few different turns, so nodes reach over several shards; a third of them are copies."""
    monkeypatch.setattr(trie, "ROWS", 7)
    rng = random.Random(shards)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "ccc"]))
    conversations = {i: tuple(turn() for _ in range(rng.randint(0, 4))) for i in range(-20, 300)}
    conversations |= {i: (("user", "copy"), ("assistant", "copy")) for i in range(300, 450)}
    conversations[500] = tuple(("user", str(i)) for i in range(300))
    rows = [(c, i, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's", "x"))
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = Counter(tuple(r) for r in trie.conversation_trie(chats, ids).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == plain_nodes(conversations)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    chats = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a"), (2, 5, "", ""), (2, 5, "", "")], schema)
    assert Counter(tuple(r) for r in trie.conversation_trie(chats).collect()) == plain_nodes({1: (("", ""), ("user", "a")), 2: (("", ""), ("", ""))})
    assert trie.conversation_trie(chats.limit(0)).collect() == []
