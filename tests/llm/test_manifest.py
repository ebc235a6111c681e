"""The manifest against a Merkle tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from watchfloor.llm.manifest import folded, merkle_proofs, proof_hash, row_hash
from watchfloor.llm.session import prepare

SCHEMA = "doc_id long, source string, text string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some leaves, and the siblings of each from its level up."""
    places, siblings, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for leaf, place in enumerate(places):
            first = place - place % 3
            siblings[leaf] += [level[i] for i in range(first, min(first + 3, len(level))) if i != place]
            places[leaf] = place // 3
        level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], siblings


def brute_force(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for doc_id, source, text, _ in rows:
        leaf = sha(framed(doc_id) + framed(source) + framed(text))
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return sorted(
        (doc_id if known else -1, leaf, trees[s][0], root, sha("".join(siblings + above[i])))
        for i, s in enumerate(order) for (known, doc_id, leaf), siblings in zip(sorted(sources[s]), trees[s][1], strict=True)
    )


def made_up_rows(count: int, spread: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = ["a", "a", "a", "é", "B", "", None, "z", "lone"]
    return [(i, "lone" if i == ids[0] else rng.choice(sources[:-1]), rng.choice([None, "", "x\ny", f"t{i}"]), "x")
            for ids in [rng.sample(range(-spread, spread), count)] for i in ids]


@pytest.mark.parametrize("rows", [
    made_up_rows(1500, 1000, 1), made_up_rows(300, 1 << 60, 2), [(7, "only", "one", None)],
    [*made_up_rows(40, 30, 3), (3, "a", "again", None), (3, "a", "again", None), (3, "a", "other", None),
     (None, "a", "no id", None), (None, "a", "x", None), (None, None, None, None)],
], ids=["dense", "sparse", "single", "repeated and missing ids"])
def test_roots_and_proofs_match_brute_force(spark, rows):
    prepare(spark)
    leaf = row_hash(F.col("doc_id"), F.col("source"), F.col("text"))
    proved = merkle_proofs(spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("leaf", leaf))
    found = proved.select(
        F.coalesce("row.doc_id", F.lit(-1)), "row.leaf", "subroot", "root", proof_hash(F.col("proof")),
        folded(F.col("row.leaf"), F.col("proof")).alias("again"), folded(F.sha2(F.lit("forged"), 256), F.col("proof")).alias("forged"),
    ).collect()
    assert sorted(tuple(r)[:5] for r in found) == brute_force(rows)
    assert all(r.again == r.root != r.forged for r in found)


def test_empty_table(spark):
    prepare(spark)
    assert merkle_proofs(spark.createDataFrame([], SCHEMA + ", leaf string")).collect() == []
