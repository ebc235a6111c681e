"""Quality measures against plain Python, and verdicts on clean and junk texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from watchfloor.llm.quality_rules import LineRules, apply_quality_rules, clean
from watchfloor.llm.session import prepare


def measures(text: str | None) -> tuple:
    """The measures by their definition."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), failed)


def prose(rng: random.Random, count: int) -> str:
    """Made-up sentences."""
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "é", "ino", "oru", "est")]
    return "\n".join(" ".join(rng.choices(words, k=14)).capitalize() + "." for _ in range(count))


def test_lines_that_go_and_lines_that_stay():
    """Made-up lines of a web page around some prose."""
    prose_lines = ["The committee met on Monday.", "Dr. Who", "Nobody knew why the new privacy policy took the board so long to write down.",
                   "This line was wrapped by an old mail program and", "goes on here until the sentence ends.", "会議は月曜日に開かれた。"]
    menu = ["Home", "About us", "", "Our products", "Contact"]
    notices = ["Latest news from around the world", "Please read our privacy policy", "© 2024 Example. All rights reserved."]
    text = "\n".join([*prose_lines[:1], *menu, *prose_lines[2:], *notices, "Short end"])
    assert clean(text, LineRules()).text == "\n".join([prose_lines[0], "", *prose_lines[2:], "Short end"])


def test_measures_and_verdicts(spark):
    prepare(spark)
    rng = random.Random(2)
    good = [prose(rng, rng.randint(5, 40)) for _ in range(60)]
    junk = [" | ".join(prose(rng, 8).split()) for _ in range(10)]
    junk += [" ".join(f"{w.upper()}!!" for w in prose(rng, 8).split()) for _ in range(10)]
    junk += [" ".join(f"{w}***" for w in prose(rng, 8).split()) for _ in range(10)]
    odd = [None, "", " \n\n ", "a b a b a b a b", "x\ny\nx\nx", "tab\tand\vmore\f# | <", "z" * 10_000, good[0], good[0]]
    texts = good + junk + odd
    rows = [(i, text, i, "n") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words long, kept string").repartition(3)
    found = {r["row"].doc_id: r for r in apply_quality_rules(documents).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        r = found[i]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert got == measures(text), (i, text)
        assert r["row"].text == text
        if i < len(good):
            assert r["kept"] and r["clean_text"] == text
        elif i < len(good) + len(junk):
            assert not r["kept"]
    assert apply_quality_rules(documents.limit(0)).collect() == []
