"""Line-first quality cleaning.

Every line of a document is judged by itself: navigation bars, menus with an
item per line, lines without any sentence, shouting, symbol noise, stuttering,
punctuation noise and boilerplate fail.  Failing lines are removed, and a document that loses too much of its text is
rejected as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchfloor.llm.words import SPACE, utf8, window_hashes, word_hashes

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = ("|", ">", "»", "·", "•", "/")
# What ends a sentence, or a part of it, in some scripts.
END_MARKS = re.compile(r"[.!?…:;。！？：；؟।](?:[\s\"'”’»)\]]|$)|[。！？；]")
# Lower-case phrases of notices that web pages put around their text.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "cookie policy", "enable javascript", "log in to",
    "privacy policy", "share this", "sign up for our newsletter", "skip to content", "subscribe to our", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, as shares of a line's words unless stated otherwise.

    ``boilerplate_text`` is the share of a line's characters that phrases of
    notices must fill, so that prose about such things stays.  ``menu_lines``
    is how many lines of under ``least_words`` words in a row make a menu.
    """

    separators: float = 0.25
    upper_case: float = 0.8
    symbols: float = 0.3
    repeats: float = 0.3
    marks: float = 0.5
    least_words: int = 4
    boilerplate_words: int = 25
    boilerplate_text: float = 0.35
    menu_lines: int = 4
    copies: int = 2
    lost_text: float = 0.5


@dataclass(frozen=True)
class Report:
    """What cleaning a text gave."""

    text: str
    lost: float
    duplicate_lines: int


def line_fails(line: str, rules: LineRules) -> bool:
    """Whether one line is navigation, noise or boilerplate rather than prose."""
    words = line.split()
    n = len(words)
    if n <= rules.boilerplate_words:
        folded = line.lower()
        if sum(len(phrase) for phrase in BOILERPLATE if phrase in folded) > rules.boilerplate_text * len(line.strip()):
            return True
    if n < rules.least_words:
        return not any(map(str.isalnum, line))
    return (
        sum(map(words.count, SEPARATORS)) >= rules.separators * n
        or sum(map(line.count, SYMBOLS)) >= rules.symbols * n
        or sum(map(str.isupper, words)) >= rules.upper_case * n
        or sum(map(eq, words, words[1:])) >= rules.repeats * n
        or line.count("!!") + line.count("??") >= rules.marks * n
    )


def lines_without_sentences(lines: list[str], rules: LineRules) -> set[int]:
    """The places of lines that are no prose, judged by their ends and their neighbours.

    Longer lines need an end mark, unless the next line goes on in lower case,
    as in wrapped text.  Short ones only fail as part of a menu.
    """
    found: set[int] = set()
    menu: list[int] = []
    for place, line in enumerate(lines):
        n = len(line.split())
        if n == 0:
            continue
        unmarked = not END_MARKS.search(line)
        if unmarked and n < rules.least_words:
            menu.append(place)
            continue
        if len(menu) >= rules.menu_lines:
            found.update(menu)
        menu = []
        if unmarked and not (place + 1 < len(lines) and lines[place + 1].lstrip()[:1].islower()):
            found.add(place)
    if len(menu) >= rules.menu_lines:
        found.update(menu)
    return found


def clean(text: str, rules: LineRules) -> Report:
    """Remove the failing lines of a text; blank lines stay.

    A line that occurs more than ``rules.copies`` times is boilerplate from
    its next copy on.
    """
    lines = text.split("\n")
    seen: Counter[str] = Counter()
    kept, lost, total = [], 0, 0
    no_prose = lines_without_sentences(lines, rules)
    for place, line in enumerate(lines):
        if not line.strip(WHITE_SPACE):
            kept.append(line)
            continue
        seen[line] += 1
        total += len(line)
        if seen[line] > rules.copies or place in no_prose or line_fails(line, rules):
            lost += len(line)
        else:
            kept.append(line)
    return Report("\n".join(kept), lost / total if total else 0.0, seen.total() - len(seen))


def repeated_words(windows: np.ndarray, width: int) -> int:
    """Words inside windows that occur twice or more, given the hashes of all windows of a text."""
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    place = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    edges = np.zeros(len(windows) + width, np.int64)
    found = np.flatnonzero(again[place] == windows)
    edges[found] += 1
    edges[found + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges) > 0))


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Set flags between neighbouring offsets."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _judge(batches: Iterator[pa.RecordBatch], rules: LineRules) -> Iterator[pa.RecordBatch]:
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS.encode())] = True
    for batch in batches:
        given = batch["row"].field("text")
        data, offsets = utf8(given)
        words, first = word_hashes(given)
        windows = window_hashes(words, 3)
        n_words = np.diff(first)
        repeats = np.array(
            [repeated_words(windows[a:b - 2], 3) if b - a > 3 else 0 for a, b in zip(first, first[1:], strict=False)],
            np.int64,
        )
        reports = [clean(text or "", rules) for text in given.to_pylist()]
        failed = (n_words < 50) | (100 * repeats > 50 * n_words)
        kept = ~failed & np.array([r.lost <= rules.lost_text for r in reports], bool)
        added = {
            "n_words": pa.array(n_words.astype(np.int64)),
            "word_chars": pa.array(_count(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)),
            "n_symbols": pa.array(_count(symbols[data], offsets)),
            "n_dup_lines": pa.array([r.duplicate_lines for r in reports], pa.int64()),
            "n_repeat_words": pa.array(repeats),
            "base_failed": pa.array(failed),
            "kept": pa.array(kept),
            "clean_text": pa.array([r.text for r in reports], pa.string()),
        }
        yield pa.RecordBatch.from_arrays([batch["row"], *added.values()], ["row", *added])


def apply_quality_rules(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """All columns of ``documents`` in a struct ``row``, the measures of the whole text, and the verdict.

    ``documents`` needs ``text``.  ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one)
    and ``n_repeat_words`` (words in three-word windows that occur twice or
    more) describe the text as given.  ``base_failed`` marks texts of under
    50 words or with more than half of their words in repeated windows.
    ``kept`` is false for those and for texts losing more than
    ``rules.lost_text`` of their characters to the line rules;
    ``clean_text`` holds what the line rules leave.

    A NULL text counts as empty, so it fails.  Rows are judged one by one:
    repeated rows get equal verdicts, and an empty table stays empty.
    """
    rows = documents.selectExpr("struct(*) AS row")
    kind = documents.schema.simpleString()
    return rows.mapInArrow(
        lambda batches: _judge(batches, rules),
        f"row {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, clean_text string",
    )
