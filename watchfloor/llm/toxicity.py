"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters and digits that stand for letters
become plain ones.  An Aho-Corasick automaton then finds all lexicon terms in
one pass, except inside harmless phrases.  The weights are learned from
labelled documents, and the score sets their sum against the text's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters that look like Latin ones, and digits and signs used in their place.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјαβεικνορτυχ", "abeikmhopctyxsjabeikvoptux", strict=True))
SUBSTITUTES = dict(zip("013457@$!", "oieastasi", strict=True))
PUNCTUATION = "\t\n\v\f\r\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…¡¿–—"
FOLDING = str.maketrans(LOOK_ALIKES | SUBSTITUTES | dict.fromkeys(PUNCTUATION, " "))
# Phrases in which a word of the lexicon is meant literally.
HARMLESS = ("trash can", "trash bin", "take out the trash", "clown fish", "rodeo clown", "circus clown")
# Lengths of word beginnings that can be terms, for insults with many endings.
STEMS = (4, 5, 6)
# Labelled documents to learn from, at most about this many, and terms in the lexicon.
TRAINING_ROWS = 10_000
LEXICON_SIZE = 5_000
LEAST_DOCUMENTS = 5


def fold(text: str | None) -> str:
    """Lower-case words with plain letters, a space before and after each."""
    return f" {' '.join((text or '').lower().translate(FOLDING).split())} "


def terms(folded: str) -> set[str]:
    """The distinct words of a folded text, and the beginnings of longer ones."""
    words = {word for word in folded.split() if len(word) >= STEMS[0]}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if n < len(w)}


@dataclass(frozen=True)
class Model:
    """Weights of the terms, and how their sum and the number of words make a score."""

    weights: dict[str, float]
    coefficients: tuple[float, float, float]


class Scorer:
    """Finds the terms of a lexicon in texts."""

    def __init__(self, weights: dict[str, float], harmless: tuple[str, ...]) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in harmless:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        """The summed weight of the words found, one term for each, and the number of words; both as logarithms."""
        folded = fold(text)
        found: dict[int, float] = {}
        quiet: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(folded):
                start = end - length + 1
                if weight:
                    found[start] = max(weight, found.get(start, 0.0))
                else:
                    quiet.append((start, end))
        total, covered, quiet = 0.0, -1, sorted(quiet, reverse=True)
        for start, weight in sorted(found.items()):
            while quiet and quiet[-1][0] <= start:
                covered = max(covered, quiet.pop()[1])
            if start >= covered:
                total += weight
        return float(np.log1p(total)), float(np.log1p(folded.count(" ") - 1))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their label: a bounded sample of the labelled documents that are not held out."""
    labels = labels.where(F.col("toxic").isNotNull() & ~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term and label, summed within the task; the empty term counts all documents."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(terms(fold(text)))
            counts[toxic][""] += 1
    found = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), *[pa.array([c[t] for t in found], pa.int64()) for c in counts]],
        ["term", "clean", "toxic"],
    )


def learn(documents: DataFrame, labels: DataFrame, harmless: tuple[str, ...] = HARMLESS) -> Model:
    """Fit the lexicon and the score on labelled documents that are not held out.

    A term's weight is the logarithm of how much likelier toxic documents
    are to have it.  The score is a logistic regression on what
    ``Scorer.features`` gives.  At most ``TRAINING_ROWS`` small rows and
    ``LEXICON_SIZE`` terms reach Spark's driver.
    """
    rows = _training_rows(documents, labels)
    counts = rows.mapInArrow(_count_terms, "term string, clean bigint, toxic bigint").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    often = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > F.col("clean")) | (F.col("term") == ""))
    top = {r.term: (r.clean, r.toxic) for r in often.orderBy(
        F.col("term") != "", (F.col("clean") + 1) / (F.col("toxic") + 1), "term").limit(LEXICON_SIZE + 1).collect()}
    clean, toxic = top.pop("", (0, 0))
    if not clean or not toxic:
        return Model({}, (0.0, 0.0, -10.0 if clean or not toxic else 10.0))
    weights = {t: float(np.log((b + 0.5) / (toxic + 1)) - np.log((a + 0.5) / (clean + 1))) for t, (a, b) in top.items()}
    weights = {t: w for t, w in weights.items() if w > 1}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(weights, harmless)
        for batch in batches:
            found = np.array([scorer.features(t) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch["toxic"]], ["total", "length", "toxic"])

    fitted = rows.mapInArrow(measure, "total double, length double, toxic int").toArrow()
    x = np.column_stack([fitted["total"], fitted["length"], np.ones(len(fitted))])
    return Model(weights, _logistic_regression(x, fitted["toxic"].to_numpy().astype(float)))


def _logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, float, float]:
    """Newton's method with a small penalty, for separable labels."""
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ b)
        slope = x.T @ (y - p) - penalty * b
        b = b + np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(b)), slope)
    return tuple(map(float, b))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_toxicity(documents: DataFrame, labels: DataFrame, harmless: tuple[str, ...] = HARMLESS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on) of every document.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``toxic`` (0 or 1).  A fifth of all ids, by their CRC-32, is held out:
    their labels are never used.  Scores depend on the text alone.

    NULL and empty texts score like texts without any term.  Where no
    document is labelled toxic, all scores are near 0.  Repeated rows get
    equal scores; an empty table gives no rows.
    """
    model = learn(documents, labels, harmless)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.weights, harmless)
        for batch in batches:
            found = np.array([(*scorer.features(t), 1.0) for t in batch["text"].to_pylist()]).reshape(-1, 3)
            scores = _sigmoid(found @ np.array(model.coefficients))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return documents.select("doc_id", "text", _held_out().alias("held_out")).mapInArrow(
        score, "doc_id bigint, held_out boolean, score double, predicted int"
    )
