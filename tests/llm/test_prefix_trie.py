"""The trie of conversation beginnings against one built with plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tablemend.llm import prefix_trie as trie


def brute_force(turns: list[tuple], ids: set[int]) -> set[tuple]:
    sequences = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            sequences[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv in sorted(ids | set(sequences)):
        path = tuple(t[2:] for t in sorted(sequences[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(n[:-1] == node for n in members if n),
                sum(n not in parents for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
            )
        )
    return rows


def made_up_turns() -> list[tuple]:
    """Short chats of few distinct turns, made up for the test, with null fields, gaps and repeated conversations."""
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(7)):
            text = rng.choice(["hello", "hello", "hé", None, ""])
            rows.append((conv * 700, turn * 3 if turn else None, rng.choice(["user", None]), text))
    return [*rows, (None, 1, "user", "no conversation")]


@pytest.mark.parametrize(("shard", "block"), [(1000, 1 << 16), (3, 1 << 16), (5, 2)])
def test_trie_equals_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(trie, "BLOCK", block)
    rows = made_up_turns()
    ids = {conv * 700 for conv in range(60)}
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, key1 string")
    got = trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(rows, ids)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(empty).collect() == []
