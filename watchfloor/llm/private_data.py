"""Personal data and credentials in texts.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
formats and are always reported.  So are credentials that a telling name or
their issuer's form puts beyond doubt.  For the others no format is certain:
generators propose many overlapping spans, boosted trees judge their form and
context, and spans above a calibrated threshold are reported, too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from watchfloor.session import stored

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

# What may be a credential: long unbroken runs, their parts, values after a telling name, and issued keys.
LONG_RUN = re.compile(r"(?<!\S)\S{12,}")
PARTS = re.compile(r"[^\s=:\"'<>,;()]{8,}")
SEPARATORS = frozenset("=:\"'<>,;()")
FROM_DIGIT = re.compile(r"[0-9][^\s=:\"'<>,;()]*+")
CREDENTIAL_WORD = re.compile(r"(?:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key|credential)s?\W{0,4}$", re.IGNORECASE)
# Keys whose issuers give them a fixed beginning.
ISSUED_KEY = re.compile(
    r"(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,})(?![0-9A-Za-z])"
)
# Longer runs are proposed in parts only.
LONGEST_RUN = 512
CONTEXT = 24

# Documents whose spans a task adds up before it hands on the counts.
TRAINING_DOCUMENTS = 4_000
LEAST_PRECISION = 0.98
SCORE_STEPS = 1_000
# Shares are rounded to this part, so that spans of like form are counted together.
SHARE_STEPS = 16

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def formatted_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans with a fixed format, as (kind, start, end), leftmost and without overlap for each kind."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(DIGITS.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _named_values(text: str) -> Iterator[Span]:
    """Values of any length that hold a digit and follow a telling name."""
    last = 0
    for m in FROM_DIGIT.finditer(text):
        start, end = m.span()
        while start > last and text[start - 1] not in SEPARATORS and not text[start - 1].isspace():
            start -= 1
        last = end
        if CREDENTIAL_WORD.search(text, max(0, start - CONTEXT), start):
            yield start, end


def proposals(text: str) -> list[Span]:
    """Spans that may be credentials: long runs with a digit, parts of runs, values after a telling name, issued keys."""
    found = {*_named_values(text), *(m.span() for m in ISSUED_KEY.finditer(text))}
    for run in LONG_RUN.finditer(text):
        start, end = run.span()
        if DIGITS.search(text, start, end):
            if end - start <= LONGEST_RUN:
                found.add((start, end))
            found.update(m.span() for m in PARTS.finditer(text, start, end))
    return sorted(found)


def describe(text: str, span: Span) -> list[float]:
    """Form and context of a span as numbers, rounded so that spans of like form have equal ones."""
    value, before = text[span[0]:span[1]], text[max(0, span[0] - CONTEXT):span[0]]
    n = len(value)
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "." for c in value]
    shares = [
        kinds.count("0") / n, kinds.count("A") / n, kinds.count(".") / n, len(set(value)) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        sum(c in "0123456789abcdef" for c in value) / n,
    ]
    return [
        float(n if n < 32 else 1 << n.bit_length() - 1), *(round(share * SHARE_STEPS) / SHARE_STEPS for share in shares),
        float(CREDENTIAL_WORD.search(before) is not None),
        float(CREDENTIAL_WORD.search(value[:CONTEXT].partition("=")[0]) is not None), float("@" in value),
    ]


def is_certain(text: str, span: Span) -> bool:
    """Whether a span is a credential beyond doubt: it is assigned to a telling name or has an issuer's form.

    Values of 4 to 7 characters need an equals sign or colon after the name,
    and a letter if the name is "token", since numbers of tokens are no secret.
    """
    value = text[span[0]:span[1]]
    if ISSUED_KEY.fullmatch(value):
        return True
    assigned = CREDENTIAL_WORD.search(text[max(0, span[0] - CONTEXT):span[0]])
    if assigned is None or DIGITS.search(value) is None:
        return False
    if len(value) >= 8:
        return PARTS.fullmatch(value) is not None
    signed = "=" in assigned[0] or ":" in assigned[0]
    return len(value) >= 4 and signed and (not assigned[0].lower().startswith("token") or any(map(str.isalpha, value)))


@dataclass(frozen=True)
class Trees:
    """Boosted trees as plain tuples, and the score from which a span is reported."""

    trees: tuple
    weights: tuple[float, ...]
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """A number from 0 to 1 for every row of features."""
        total = sum(w * _follow(tree, rows) for tree, w in zip(self.trees, self.weights, strict=True))
        return 1 / (1 + np.exp(-2 * total))


def _follow(tree: tuple, rows: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, _follow(low, rows), _follow(high, rows))


def _as_tuples(node) -> tuple:
    """A fitted tree's node as (feature, limit, low, high), or (prediction,) for a leaf."""
    if node.subtreeDepth() == 0:
        return (node.prediction(),)
    split = node.split()
    return split.featureIndex(), split.threshold(), _as_tuples(node.leftChild()), _as_tuples(node.rightChild())


def _forms(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    """How many spans of each form the texts hold, added up over ``documents`` texts at a time."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        features = pa.array([f for f, _, _ in counts], pa.list_(pa.float64()))
        labels, halves = pa.array([c for _, c, _ in counts], pa.float64()), pa.array([h for _, _, h in counts], pa.int32())
        return pa.RecordBatch.from_arrays(
            [features, labels, halves, pa.array(counts.values(), pa.int64())], ["features", "label", "half", "spans"])

    held = 0
    for batch in batches:
        for text, half in zip(batch["text"].to_pylist(), batch["half"].to_pylist(), strict=True):
            counts.update((tuple(describe(text, span)), float(is_certain(text, span)), half) for span in proposals(text))
            held += 1
            if held >= documents:
                yield counted()
                counts.clear()
                held = 0
    yield counted()


def learn(documents: DataFrame) -> Trees | None:
    """Fit the trees on the proposals of all documents; None where no span is certain, or every one.

    Spans that are certain by name or issuer teach the form of credentials.
    They weigh as much as all others together, since they are rare.  The
    threshold is the lowest at which ``LEAST_PRECISION`` of the spans reported
    are right.  It also rests on all texts: each half is judged by trees that
    learned from the other.

    Spans of equal form are counted, not listed, so the table to learn from
    grows with the number of forms.
    """
    texts = documents.where("text IS NOT NULL").select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    size = TRAINING_DOCUMENTS
    forms = texts.mapInArrow(lambda batches: _forms(batches, size), "features array<double>, label double, half int, spans long")
    forms = stored(forms.groupBy("features", "label", "half").agg(F.sum("spans").alias("spans")), "private_data")
    trees = _fit(forms.groupBy("features", "label").agg(F.sum("spans").alias("spans")))
    if trees is None:
        return None
    steps: Counter = Counter()
    right: Counter = Counter()
    for half in (0, 1):
        judges = _fit(forms.where(F.col("half") != half))
        if judges:
            for row in _steps(judges, forms.where(F.col("half") == half)):
                steps[row["step"]] += row["spans"]
                right[row["step"]] += row["right"]
    return replace(trees, threshold=_threshold(steps, right))


def _fit(forms: DataFrame) -> Trees | None:
    """Trees that tell certain spans from the others; None where only one kind occurs."""
    totals = {r["label"]: r["spans"] for r in forms.groupBy("label").agg(F.sum("spans").alias("spans")).collect()}
    if len(totals) < 2:
        return None
    weight = F.col("spans") * F.when(F.col("label") == 1, totals[0.0] / totals[1.0]).otherwise(1.0)
    # In one order, so that every run fits the same trees.
    ordered = forms.select("features", "label", weight.alias("weight")).coalesce(1).sortWithinPartitions("features", "label")
    model = GBTClassifier(maxDepth=3, maxIter=10, seed=1, weightCol="weight").fit(
        ordered.select(array_to_vector("features").alias("features"), "label", "weight"))
    return Trees(tuple(_as_tuples(t._java_obj.rootNode()) for t in model.trees), tuple(model.treeWeights), 0.5)


def _steps(trees: Trees, forms: DataFrame) -> list[Row]:
    """The number of spans, and of certain ones, for each step of the score."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trees.score(np.array(batch["features"].to_pylist()).reshape(batch.num_rows, -1)) if batch.num_rows else np.zeros(0)
            steps = pa.array(np.floor(scores * SCORE_STEPS).astype(np.int64))
            yield pa.RecordBatch.from_arrays([steps, batch["label"], batch["spans"]], ["step", "label", "spans"])

    right = F.sum(F.when(F.col("label") == 1, F.col("spans")).otherwise(0))
    return forms.select("features", "label", "spans").mapInArrow(scored, "step long, label double, spans long").groupBy("step").agg(
        right.alias("right"), F.sum("spans").alias("spans")).collect()


def _threshold(steps: Counter, right: Counter) -> float:
    """The lowest score from which ``LEAST_PRECISION`` of the spans are certain; above 1 if there is none."""
    threshold, n_right, n_spans = 1.1, 0, 0
    for step in sorted(steps, reverse=True):
        n_right, n_spans = n_right + right[step], n_spans + steps[step]
        if n_right >= LEAST_PRECISION * n_spans:
            threshold = max(0.5, step / SCORE_STEPS)
    return threshold


def _chosen(
    texts: list[str], taken: list[list[tuple[str, int, int]]], trees: Trees | None
) -> list[list[tuple[str, int, int]]]:
    """The credentials of each text, none overlapping another.

    Certain ones come first and are always reported.  Of the others the best
    are, unless they overlap a formatted span.
    """
    found = [(i, span) for i, text in enumerate(texts) for span in proposals(text)]
    chosen: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not found:
        return chosen
    certain = np.array([is_certain(texts[i], span) for i, span in found])
    scores = np.zeros(len(found))
    if trees:
        scores = np.concatenate([
            trees.score(np.array([describe(texts[i], span) for i, span in some])) for some in batched(found, 10_000)
        ])
    good = certain | (scores >= trees.threshold) if trees else certain
    scores[certain] = 2
    # For every character: 1 in a formatted span, 2 in a chosen one.
    covered = [bytearray(len(text)) for text in texts]
    for cover, spans in zip(covered, taken, strict=True):
        for _, start, end in spans:
            cover[start:end] = b"\1" * (end - start)
    for j in np.lexsort(([span[0] - span[1] for _, span in found], -scores)):
        i, (start, end) = found[j]
        free = covered[i].find(2, start, end) < 0 if certain[j] else covered[i].count(0, start, end) == end - start
        if good[j] and free:
            chosen[i].append(("secret", start, end))
            covered[i][start:end] = b"\2" * (end - start)
    return chosen


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    pieces, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            pieces += [text[last:start], f"[{kind.upper()}]"]
        elif end > last:
            pieces.append(f"[{kind.upper()}]")
        last = max(last, end)
    return "".join([*pieces, text[last:]])


def find_private_data(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` in a struct ``row``, the spans found, and the redacted text.

    ``documents`` needs ``text``.  ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` count the spans with a fixed format and ``base_sha256`` is
    the digest of their list.  ``spans`` lists all spans as
    ``kind:start:end`` by start and kind, in code points, end exclusive.
    ``redacted`` has ``[KIND]`` in place of each span.

    NULL and empty texts have no spans and stay as they are.  Repeated rows
    get equal spans; an empty table stays empty.  Where no text holds a
    certain credential, only formatted spans are reported.
    """
    trees = learn(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["text"].to_pylist()
            texts = [text or "" for text in given]
            base = [sorted(formatted_spans(t), key=lambda s: (s[1], KINDS.index(s[0]))) for t in texts]
            more = _chosen(texts, base, trees)
            spans = [sorted(a + b, key=lambda s: (s[1], KINDS.index(s[0]))) for a, b in zip(base, more, strict=True)]
            added = {
                f"n_{kind}": pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind in KINDS[:4]
            } | {
                "base_sha256": pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b in base], pa.string()),
                "spans": pa.array(map(_joined, spans), pa.string()),
                "redacted": pa.array([t and _redacted(t, s) for t, s in zip(given, spans, strict=True)], pa.string()),
            }
            yield pa.RecordBatch.from_arrays([batch["row"], *added.values()], ["row", *added])

    return documents.selectExpr("struct(*) AS row", "text").mapInArrow(
        find,
        f"row {documents.schema.simpleString()}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string, redacted string",
    )
