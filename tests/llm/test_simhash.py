"""SimHash fingerprints and groups against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from watchfloor.llm.session import prepare
from watchfloor.llm.simhash import close_pairs, near_copies_by_simhash


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(rows: list[tuple]) -> list[tuple]:
    prints = [fingerprint(text) for _, text, _ in rows]
    groups = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and groups[i] != groups[j]:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    least = {g: min((r[0] for r, h in zip(rows, groups, strict=True) if h == g and r[0] is not None), default=None) for g in groups}
    return sorted((str(r[0]), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, groups, strict=True))


def made_up_documents(seed: int) -> list[tuple]:
    """Made-up texts with small edits, copies and texts of few or no words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(50)] + ["É", "ABC", "🙂"]
    texts = [None, "", " \n", "one", "One", "one two", "one\ttwo three", "a b c d"]
    for _ in range(60):
        text = rng.choices(words, k=rng.randint(1, 400))
        for _ in range(rng.choice([1, 1, 8])):
            texts.append(rng.choice([" ", "\n ", "  "]).join(text))
            text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    return [*((i, t, "x") for i, t in enumerate(texts)), (3, "a b c d", "x"), (None, "alone in its group", "x"), (None, "one", "x")]


@pytest.mark.parametrize(("seed", "block_size"), [(1, 4096), (2, 4)])
def test_groups_match_brute_force(spark, seed, block_size):
    prepare(spark)
    rows = made_up_documents(seed)
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    found = near_copies_by_simhash(documents, block_size=block_size).collect()
    assert sorted(tuple(map(str, r)) for r in found) == brute_force(rows)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_close_pairs_match_brute_force(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (5, 400), np.uint64)
    near = rng.choice(prints, 400) ^ np.bitwise_or.reduce(flips * (rng.random((5, 400)) < 0.4), axis=0)
    prints = np.unique(np.append(prints, near))
    found = {tuple(sorted(p)) for p in zip(*(side.tolist() for side in close_pairs(prints, radius)), strict=True)}
    plain = prints.tolist()
    assert found == {(i, j) for j, b in enumerate(plain) for i, a in enumerate(plain[:j]) if (a ^ b).bit_count() <= radius}
    assert len(found) > 100


def test_long_text_and_empty_table(spark):
    prepare(spark)
    schema = "doc_id long, text string"
    assert near_copies_by_simhash(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(str(i % 977) for i in range(300_000))
    [row] = near_copies_by_simhash(spark.createDataFrame([(1, text)], schema)).collect()
    assert row.fingerprint == f"{fingerprint(text):016x}"
