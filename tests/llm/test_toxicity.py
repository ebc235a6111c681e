"""Held-out accuracy of the toxicity score on made-up insults, and odd rows."""

from __future__ import annotations

import random
import zlib

from watchfloor.llm.session import prepare, table
from watchfloor.llm.toxicity import Scorer, fold, score_toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("rn", "lst", "mp", "x")]
INSULTS = ["zorgak", "vrumpel", "snikwit"]


def test_folding():
    assert fold("Іdiоt, 1D10T!\n«$TUPID»") == " idiot idioti stupid "
    assert fold(None) == fold("") == "  "


def test_phrases_make_their_words_harmless():
    scorer = Scorer({" trash ": 1.0, " clown ": 1.0}, ("trash can", "circus clown"))
    assert scorer.features("a trash can, a circus clown")[0] == 0
    assert scorer.features("trash, clown; the circus clown")[0] == scorer.features("clown trash")[0] > 0
    # A long text takes one pass, however many words and phrases it holds.
    assert scorer.features("trash can " * 200_000)[0] == 0


def test_held_out_accuracy(spark):
    prepare(spark)
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        toxic = int(rng.random() < 0.3)
        words = rng.choices(WORDS, k=rng.randint(3, 300))
        for _ in range(toxic * (2 + len(words) // 60)):
            insult = rng.choice(INSULTS) + rng.choice(["", "s", "ing", "ö"])
            words.insert(rng.randrange(len(words)), insult.replace("i", "1") if rng.random() < 0.3 else insult.upper())
        rows.append((i, " ".join(words), 1))
        labels.append((i, toxic, 0.5))
    odd = [(None, "words", 1), (9000, None, 1), (9001, "", 1), (0, rows[0][1], 1)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int").repartition(4)
    known = spark.createDataFrame(labels, "doc_id long, toxic int, score double")
    found = score_toxicity(documents, known).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: toxic for i, toxic, _ in labels}
    held_out = [r for r in found if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) >= 0.98 * len(held_out) > 200
    assert all(r.score < 0.5 for r in found if r.doc_id not in truth)
    assert score_toxicity(documents.limit(0), known).collect() == []
    assert all(r.score < 0.01 for r in score_toxicity(documents, known.limit(0)).collect())


def test_given_documents(spark, mid_dir):
    prepare(spark)
    labels = table(spark, mid_dir, "labels")
    scores = score_toxicity(table(spark, mid_dir, "documents"), labels).where("held_out")
    found = scores.join(labels, "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.95 * len(found)
