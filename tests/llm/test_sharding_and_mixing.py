"""Sharding and mixing on small tables with odd rows, against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest

from watchfloor.llm.mixing import mix_sources
from watchfloor.llm.session import prepare
from watchfloor.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, text string, source string, size string"


def made_up_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    hot = "copy " * 40
    rows = [(i, rng.choice([hot, "é " * rng.randint(0, 300), "a b\tc"]), rng.choice(["a", "a", "b", "é", None]), "x")
            for i in range(count)]
    return [*rows, (None, None, None, None), (1, "twice", "a", "x"), (1, "twice", "a", "x"), (2, "", "empty", "x")]


def test_shards_are_even_and_gapless(spark):
    prepare(spark)
    rows = made_up_rows(1, 600)
    found = shard_by_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected = sorted((str(r[0]), len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == expected
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in found:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r.size for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard_unless_they_are_many(spark):
    prepare(spark)
    rng = random.Random(5)
    texts = [f"text {i} " * rng.randint(1, 40) for i in range(900)]
    rows = [(i, text, "a", None) for i, text in enumerate([*texts, *texts, "many copies of one text " * 10, *["copied often " * 20] * 2500])]
    found = shard_by_bytes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for row in found:
        shards[rows[row.doc_id][1]].add(row.shard)
        sizes[row.shard] += row.size
    assert {text for text, found_in in shards.items() if len(found_in) > 1} == {"copied often " * 20}
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def expected_targets(sizes: dict, share: float = 1.5) -> dict:
    """Share by weight, cap at twice the source, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        level = left / sum(weight[s] for s in rest)
        above = [s for s in rest if level * weight[s] >= 2 * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in rest}
        for s in above:
            full[s] = 2 * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_targets(spark, seed):
    prepare(spark)
    rows = made_up_rows(seed, 900)
    documents = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(documents.repartition(4)).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    assert sorted((str(r.doc_id), str(r.source), r.size) for r in found) == sorted(
        (str(r[0]), str(r[2]), n) for r, n in zip(rows, words, strict=True))
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        assert row.taken <= 2 * row.size and row.taken % max(row.size, 1) == 0
    targets = expected_targets(sizes)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(words)
    again = mix_sources(documents.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_empty_tables(spark):
    prepare(spark)
    empty = spark.createDataFrame([], SCHEMA)
    assert shard_by_bytes(empty).collect() == []
    assert mix_sources(empty).collect() == []
