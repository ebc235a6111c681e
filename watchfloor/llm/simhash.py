"""Near-duplicate documents by SimHash, compared bit by bit for many at a time.

A text's fingerprint has 64 bits, each the majority vote of its shingles'
hashes.  Two fingerprints within a radius of r bits agree on one of r + 1
parts of their bits, so only fingerprints that share such a part are
compared.  Parts that too many share are cut again: what is left may differ by
r bits at most, so one of r + 1 parts of it is equal, too.

The fingerprints of a block are stored as bit planes: one row of machine words
per bit, with a bit for every fingerprint.  Comparing one with all others
takes an exclusive-or per plane.  Counters held in bit planes themselves add
up the differences with carry-save additions, 64 distances per operation, and
the comparison ends as soon as all distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.words import LOWER, utf8, word_spans
from watchfloor.operators.components import connected_components
from watchfloor.session import stored

BITS = 64
ALL_BITS = (1 << BITS) - 1
SEED = 42
# Shingles of a text hashed before their votes are added up.
SHINGLES_AT_ONCE = 1 << 18
# Fingerprints compared at once: most blocks hold about a quarter of it.
BLOCK_SIZE = 4096
# Fingerprints that are compared with a block together.
ROWS_AT_ONCE = 128


def near_copies_by_simhash(documents: DataFrame, shingle_words: int = 3, radius: int = 2,
                           block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every document with its SimHash and the group of those linked to it.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    A-Z count as a-z.  The shingles are every ``shingle_words`` words in a row,
    repeats included; a text with fewer words is one shingle.  Their hash is
    XXH64 with seed 42 of the words joined by a space.  A bit of the
    fingerprint is 1 if more than half of the hashes have it.  Two documents
    link if their fingerprints differ in at most ``radius`` bits.

    The result has one row per input row: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` reachable by
    links, itself included.  NULL, empty and blank texts have fingerprint 0 and
    link like any other.  A NULL ``doc_id`` gets the id of its group, or NULL
    when the group has no other.
    """
    prints = stored(documents.select("doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words), "doc_id bigint, fingerprint bigint"
    ), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    groups = connected_components(_links(distinct.select("fingerprint"), radius, block_size))
    known = stored(distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    ), "simhash")
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    members = known.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        starts, ends, first = word_spans(data, offsets)
        prints = [simhash(data, starts[a:b], ends[a:b], width) for a, b in zip(first, first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
        )


def simhash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> int:
    """The fingerprint of the words of ``data`` that lie between ``starts`` and ``ends``."""
    if not len(starts):
        return 0
    width = min(width, len(starts))
    count = len(starts) - width + 1
    votes = np.zeros(BITS, np.int64)
    for low in range(0, count, SHINGLES_AT_ONCE):
        high = min(low + SHINGLES_AT_ONCE, count)
        votes += _votes(data, starts[low:high + width - 1], ends[low:high + width - 1], width)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def _votes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """For each bit, how many shingles have it."""
    # Put the words after each other with one space between, so that each shingle is one slice.
    lengths = ends - starts + 1
    places = np.cumsum(lengths) - lengths
    source = np.arange(places[-1] + lengths[-1]) + np.repeat(starts - places, lengths)
    joined = LOWER[data[np.minimum(source, len(data) - 1)]]
    joined[places + lengths - 1] = 32
    joined = joined.tobytes()
    last = places + lengths - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(places.tolist(), last[width - 1:].tolist(), strict=False)], np.uint64)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _parts(free: int, count: int) -> list[int]:
    """The set bits of ``free`` in ``count`` parts of neighbouring bits, of nearly the same size."""
    bits = [1 << i for i in range(BITS) if free >> i & 1]
    return [sum(bits[len(bits) * i // count:len(bits) * (i + 1) // count]) for i in range(count)]


def _signed(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _links(prints: DataFrame, radius: int, block_size: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    A block is given by the bits that its fingerprints share.  The first blocks
    share only some bits of a part, so that they are neither tiny nor full.
    Each round compares all blocks but the crowded ones and cuts those again.
    """
    shared = (4 * prints.count() // block_size).bit_length()
    parts = _parts(ALL_BITS, radius + 1)
    kinds = [(_highest(part, shared), part) for part in parts]
    rows = prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(len(kinds))))).alias("kind"))
    found = None
    while True:
        masks = F.array(*[F.lit(_signed(mask)) for mask, _ in kinds])
        rows = rows.withColumn("block", F.col("fingerprint").bitwiseAND(F.element_at(masks, F.col("kind") + 1)))
        sizes = rows.groupBy("kind", "block").agg(F.count(F.lit(1)).alias("size"))
        crowded = stored(sizes.where(F.col("size") > max(block_size, 1 << radius)).select("kind", "block"), "simhash")
        links = rows.join(crowded, ["kind", "block"], "left_anti").groupBy("kind", "block").applyInPandas(
            lambda block: linked(block["fingerprint"].to_numpy(), radius), "a bigint, b bigint"
        )
        found = links if found is None else found.unionByName(links)
        if crowded.isEmpty():
            return found
        finer, next_kinds = [], []
        for mask, part in kinds:
            cut = [part] if mask != part else [part | more for more in _parts(ALL_BITS & ~part, radius + 1)]
            finer.append(F.array(*map(F.lit, range(len(next_kinds), len(next_kinds) + len(cut)))))
            next_kinds += [(bits, bits) for bits in cut]
        rows = rows.join(crowded, ["kind", "block"], "left_semi").select(
            "fingerprint", F.explode(F.element_at(F.array(*finer), F.col("kind") + 1)).alias("kind")
        )
        rows, kinds = stored(rows, "simhash"), next_kinds


def _highest(part: int, count: int) -> int:
    """The ``count`` highest bits of a part, or all if it has fewer."""
    return sum([1 << i for i in reversed(range(BITS)) if part >> i & 1][:count])


def _planes(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, padded with zeros."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of fingerprints that differ in at most ``radius`` bits."""
    count = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = _planes(bits.T)
    # Bits that are set in about half of the fingerprints tell most.
    order = np.argsort(np.abs(2 * bits.sum(axis=0, dtype=np.int64) - count), kind="stable")
    flips = bits.astype(np.uint64) * np.uint64(ALL_BITS)
    start = (1 << radius.bit_length()) - 1 - radius
    pairs = []
    for low in range(0, count, ROWS_AT_ONCE):
        rows = flips[low:low + ROWS_AT_ONCE]
        others = planes[:, low // 64:]
        # Earlier rows, the row itself and the padding count as too far from the start.
        above = np.arange(others.shape[1] * 64)[None, :]
        far = _planes((above <= np.arange(len(rows))[:, None]) | (above >= count - low))
        # The counters start such that one bit too many makes the highest overflow.
        counters = [np.full(far.shape, ALL_BITS if start >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
        for step, bit in enumerate(order):
            carry = others[bit][None, :] ^ rows[:, bit][:, None]
            for counter in counters:
                both = counter & carry
                counter ^= carry
                carry = both
            far |= carry
            if step % 4 == 3 and (far == ALL_BITS).all():
                break
        else:
            near = np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little")
            one, other = np.nonzero(near)
            pairs.append((one + low, other + low))
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def linked(prints: np.ndarray, radius: int) -> pd.DataFrame:
    """For every fingerprint with a close one, a link to the first of all that it is connected with."""
    one, other = close_pairs(prints.view(np.uint64), radius)
    first = np.arange(len(prints))
    while True:
        least = np.minimum(first[one], first[other])
        after = first.copy()
        for side in (one, other):
            np.minimum.at(after, first[side], least)
        after = after[after]
        if (after == first).all():
            break
        first = after
    moved = np.flatnonzero(first != np.arange(len(prints)))
    return pd.DataFrame({"a": prints[moved], "b": prints[first[moved]]})
