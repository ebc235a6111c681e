"""The conversation trie against one built in plain Python from the rebuilt texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from watchfloor.llm.conversation_trie import conversation_trie
from watchfloor.llm.session import prepare

SCHEMA = "conv_id long, turn long, role string, text string, depth string, owner string"
BASE = "conv_id - conv_id % 5"
HEAD = "crc32(CAST(conv_id AS STRING)) % 9"


def head_turns(conv_id: int) -> int:
    return zlib.crc32(str(conv_id).encode()) % 9


def brute_force(rows: list[tuple]) -> set[tuple]:
    """All nodes, from every prefix of every rebuilt conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    rebuilt = {c: tuple(original.get(c - c % 5, [])[:head_turns(c)] + own[head_turns(c):]) for c, own in original.items()}
    members = defaultdict(list)
    for conv_id, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(
        min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
        hashlib.sha256(",".join(str(c) for c in sorted(members[n]) if rebuilt[c] == n).encode()).hexdigest(),
    ) for n in members}


def made_up_conversations(seed: int) -> list[tuple]:
    """Short made-up chats with copies, common openings, gaps in the ids and a long one."""
    rng = random.Random(seed)
    rows, known = [], []
    for conv_id in rng.sample(range(300), 150):
        chat = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None, f"text {rng.random()}"]))
                for _ in range(rng.choice([1, 2, 4, 9, 12]))]
        if known and rng.random() < 0.5:
            other = rng.choice(known)
            chat = other[:rng.randint(1, len(other))] + rng.choice([[], chat])
        known.append(chat)
        numbers = [None, *range(1, len(chat))] if rng.random() < 0.2 else range(-2, len(chat) - 2)
        rows += [(conv_id, number, *turn, "x", "y") for number, turn in zip(numbers, chat, strict=True)]
    rows += [(777, 3 * i, "user", f"long {i % 7}", None, None) for i in range(60)]
    rng.shuffle(rows)
    return [*rows, (None, 1, "user", "belongs to none", None, None)]


@pytest.mark.parametrize(("seed", "options"), [(1, {}), (2, {"chunk_turns": 4}), (3, {"chunk_turns": 5, "prime": 251})])
def test_nodes_match_brute_force(spark, seed, options):
    prepare(spark)
    rows = made_up_conversations(seed)
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), BASE, HEAD, **options).collect()
    expected = brute_force(rows)
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_empty_table_and_repeated_rows(spark):
    prepare(spark)
    assert conversation_trie(spark.createDataFrame([], SCHEMA), BASE, HEAD).collect() == []
    rows = [(5, 1, "user", "again", None, None)] * 3
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), BASE, "0").collect()
    assert sorted((r.depth, r.n_children, r.n_leaves) for r in found) == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 1)]
