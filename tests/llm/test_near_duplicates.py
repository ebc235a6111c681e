"""The near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from watchfloor.llm import near_duplicates
from watchfloor.llm.near_duplicates import near_duplicate_groups
from watchfloor.llm.session import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    group = {doc_id: doc_id for doc_id, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(s), group[doc_id]) for doc_id, s in sets}


def made_up_documents(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with chains of edits, exact copies and a passage that many of them hold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three", "one two three four five"]
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(5, 120))
        if rng.random() < 0.5:
            text += passage.split()
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 0, 2, 8])):
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(text))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_match_brute_force(spark, seed):
    prepare(spark)
    rows = made_up_documents(seed)
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    found = near_duplicate_groups(documents.repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    prepare(spark)
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b"), (5, "a b"), (5, "c d"), (None, "a b"), (None, "alone"), (7, "A  B"), (None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 1, 5), (5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 1, None), (7, 1, 5), (None, 0, None)], key=str
    )


def test_documents_that_only_share_a_phrase_are_not_compared(spark, monkeypatch):
    prepare(spark)
    # Without a list of frequent shingles, those of the phrase are taken for rare ones.
    monkeypatch.setattr(near_duplicates, "FREQUENT_SIZE", 0)
    compared = []
    similar = near_duplicates._similar

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    rows = [(i, " ".join([*(f"w{i}x{j}" for j in range(80)), "the phrase that all of these documents share"])) for i in range(40)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert compared and sum(compared) == 0


def test_copies_in_many_partitions_are_compared_once(spark):
    prepare(spark)
    texts = ["the same dozen words stand in each partition of this little table", "and a second text of some words as well"]
    rows = [(i, texts[i % 2]) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    sets = documents.mapInArrow(lambda batches: near_duplicates._describe(batches, 5), "doc_id bigint, n int, node bigint, sketch array<bigint>")
    segments = near_duplicates._segments(documents, sets.select("node"), 5, 16).collect()
    assert len(segments) == len({(s.node, s.fragment) for s in segments})
    assert sum(len(s.part) for s in segments) == sum(len(shingles(text)) for text in texts)
