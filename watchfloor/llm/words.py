"""Hashes of words and word windows, computed with numpy over whole Arrow batches.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 4096
_POWERS = np.cumprod(np.full(_LONG_WORD, _FACTOR))
_SLICE_BYTES = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offset of each text; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word."""
    word = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    after = cut.copy()
    after[1:] |= ~word
    before = cut
    before[:-1] |= ~word
    starts = np.flatnonzero(word & after[:-1])
    ends = np.flatnonzero(word & before[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    sums = np.zeros(len(starts), np.uint64)
    short = np.flatnonzero(lengths <= _LONG_WORD)
    total = np.cumsum(lengths[short])
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, _SLICE_BYTES), "right")
    cuts = np.append(cuts, len(short))
    for low, high in zip(cuts, cuts[1:], strict=False):
        part = short[low:high]
        if len(part):
            size = lengths[part]
            first = np.cumsum(size) - size
            place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
            letters = data[place + np.repeat(starts[part], size)]
            sums[part] = np.add.reduceat(letters * _POWERS[place], first)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        sums[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return mix(sums + lengths.astype(np.uint64) * _FACTOR)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word.

    ``fold_case`` treats A-Z as a-z.
    """
    data, offsets = utf8(texts)
    if fold_case:
        data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return _hash_spans(data, starts, ends), first


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row, by the index of the first."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * _FACTOR + words[i : count + i]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    Letters A-Z count as a-z.  A text with fewer words has its whole word
    sequence as its one shingle; a text without words has none.
    """
    words, first = word_hashes(texts, fold_case=True)
    windows = window_hashes(words, width)
    for start, end in zip(first, first[1:], strict=False):
        if end - start >= width:
            yield distinct(windows[start : end - width + 1])
        else:
            yield window_hashes(words[start:end], int(end - start)) if end > start else words[:0]
