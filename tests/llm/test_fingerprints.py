"""Fingerprints of small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import random

from watchfloor.llm.fingerprints import fingerprint_documents
from watchfloor.llm.session import prepare

SCHEMA = "doc_id long, text string, tree string"


def test_edited_texts_and_likeness(spark):
    prepare(spark)
    rng = random.Random(3)
    words = ["alpha", "béta", "🙂", "gamma.", "delta", "x", "end!"]
    rows = [(i * 7, rng.choice([" ", "\n", "\n\n"]).join(rng.choices(words, k=rng.randint(1, 90))), None) for i in range(300)]
    rows += [(-3, None, None), (-5, "", None), (9999, "one", None), (None, "last", None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = {r.doc_id: r for r in fingerprint_documents(documents).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    prints: dict[str, str] = {}
    for row, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following = row[1] or "", after[1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        got = found[row[0]]
        assert got.n_chars == len(text)
        assert got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got.near_next <= 1 and 0 <= got.near_edited <= 1
        assert (got.near_edited == 1) == (edited == text)
        for value, print_ in ((text, got.fingerprint), (edited, got.edited_fingerprint)):
            assert prints.setdefault(value, print_) == print_
    assert len(set(prints.values())) == len(prints)


def test_texts_that_differ_in_blank_lines_only(spark):
    prepare(spark)
    texts = ["one two.\n\nthree.", "one two.\n \nthree.", "one two.\n\n\nthree.", "one two.\n\t\r\nthree.", "one two.\nthree.", "one two. three.",
             "one two.\n\nthree.\n\n", "\n\none two.\n\nthree.", "one two.\n\nthree.\n", "one two.\n\nthree. "]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    found = fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.fingerprint for r in found}) == len(texts)
    assert all(r.near_next < 1 for r in found)


def test_an_edit_shows_in_its_paragraph(spark):
    prepare(spark)
    text = "\n".join(f"Paragraph {i} says one thing and then another." for i in range(20))
    rows = [(2, text, None), (1, "Other words entirely, from another text. " * 30, None)]
    first = next(r for r in fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.doc_id == 2)
    assert first.edited_from == text[:len(text) - len(text) // 2].count("\n") + 1
    assert 0.4 < first.near_edited < 0.7 and first.near_next < 0.1


def test_empty_single_and_repeated_rows(spark):
    prepare(spark)
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    one = fingerprint_documents(spark.createDataFrame([(1, "ab", None)], SCHEMA)).collect()
    assert [(r.n_chars, r.near_next) for r in one] == [(2, 1.0)]
    twice = fingerprint_documents(spark.createDataFrame([(1, "ab", None)] * 2 + [(1, "c d", None)], SCHEMA)).collect()
    assert len(twice) == 3
