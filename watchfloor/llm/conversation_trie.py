"""The prefix trie of conversations that start with the first turns of another one.

A conversation is stored as its own turns and a reference: its first turns are
replaced by those of a base conversation.  The trie of all rebuilt
conversations shows how much of a corpus a prefix cache saves.

The rebuilt texts are never put together.  Every turn has a digest, and a
sequence of turns the polynomial of its digests.  Such polynomials form a
monoid: that of a head and a rest follows from the two alone.  So every
rebuilt prefix gets its fingerprint from stored parts, equal fingerprints
make a node, and each member of a node is compared with the others by the
turn and the prefix it refers to.

The trie is summed up along chains.  Each node belongs to its smallest
conversation, and the nodes of one conversation are a chain that hangs from a
node of another.  The sums over whole chains follow from pointer doubling,
those of single nodes from running sums along the chain.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.session import stored

PRIME = (1 << 127) - 1
# Turns of one conversation that are handled together.
CHUNK_TURNS = 1 << 16
# Neighbouring ids of conversations that end at one node and are joined as text at once.
ID_BITS = 12

NODE = ["depth", "hi", "lo"]


class _Fingerprints:
    """Polynomials of digests; ``of_rest`` and ``joined`` work on products alone."""

    def __init__(self, seed: int, prime: int) -> None:
        self.prime = prime
        self.base = random.Random(seed).randrange(prime // 2, prime)

    def add(self, value: int, digest: str) -> int:
        return (value * self.base + int(digest, 16) + 1) % self.prime

    def of(self, digests: list[str]) -> int:
        value = 0
        for digest in digests:
            value = self.add(value, digest)
        return value

    def joined(self, head: int, rest: int, length: int) -> int:
        """The product of a head and a rest of ``length`` turns."""
        return (head * pow(self.base, length, self.prime) + rest) % self.prime

    def of_rest(self, whole: int, head: int, length: int) -> int:
        """The product of the last ``length`` turns of a sequence with this head."""
        return (whole - head * pow(self.base, length, self.prime)) % self.prime


def conversation_trie(conversations: DataFrame, base: str, head: str, most_head: int = 8,
                      chunk_turns: int = CHUNK_TURNS, prime: int = PRIME) -> DataFrame:
    """Every node of the prefix trie of the rebuilt conversations.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns follow each other by ``turn``, NULL
    first; turns with the same number by a digest of their content.  NULL
    roles and texts count as empty.  ``base`` and ``head`` are SQL expressions
    over ``conv_id``: the first ``head`` turns (``most_head`` at most) of a
    conversation give way to the first ``head`` turns of conversation
    ``base``, or to none if there is no such conversation.

    One row per node: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (over the subtree, the bytes of each node's last text for
    every member but one) and ``ends_sha256`` (of the comma-joined ids of the
    members that end here).  The root has depth 0 and no parent.

    Repeated rows count as turns of their own, rows without ``conv_id`` belong
    to no conversation, and an empty table has no nodes.  If two different
    prefixes ever get one fingerprint, the trie is made again with another
    polynomial.
    """
    chunks = _chunks(conversations, chunk_turns)
    seed = 0
    while True:
        paths = _paths(chunks, base, head, most_head, _Fingerprints(seed, prime))
        nodes = _nodes(paths)
        if nodes.where("NOT uniform").isEmpty():
            return _summed_up(nodes, _ends(paths), chunk_turns)
        seed, prime = seed + 1, PRIME


def _chunks(conversations: DataFrame, chunk_turns: int) -> DataFrame:
    """The turns of each conversation as digests and sizes, in chunks of neighbouring turn numbers."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    framed = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.floor(F.col("turn") / chunk_turns).alias("chunk"),
        F.struct("turn", F.substring(F.sha2(framed, 256), 1, 32).alias("digest"),
                 F.octet_length(text).cast("long").alias("size")).alias("item"),
    )
    ordered = F.sort_array(F.collect_list("item"))
    return stored(turns.groupBy("conv_id", "chunk").agg(ordered.alias("turns")).select(
        "conv_id", F.coalesce("chunk", F.lit(-1 << 62)).alias("chunk"),
        F.transform("turns", lambda t: t["digest"]).alias("digests"), F.transform("turns", lambda t: t["size"]).alias("sizes"),
    ), "conversation_trie")


def _paths(chunks: DataFrame, base: str, head: str, most_head: int, prints: _Fingerprints) -> DataFrame:
    """A row per conversation and prefix of its rebuilt turns, with fingerprints instead of texts."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [str(prints.of(digests)) for digests in batch["digests"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.string())], [*batch.schema.names, "product"])

    parts = chunks.select("conv_id", "chunk", "digests", F.slice("sizes", 1, most_head).alias("sizes")).mapInArrow(
        products, "conv_id bigint, chunk bigint, digests array<string>, sizes array<bigint>, product string"
    )
    part = F.struct("chunk", F.size("digests").alias("n"), "product", F.slice("digests", 1, most_head).alias("digests"), "sizes")
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def first(field: str) -> Column:
        return F.slice(F.flatten(F.transform("parts", lambda p: p[field])), 1, most_head).alias(f"head_{field}")

    whole = whole.select("*", first("digests"), first("sizes"))
    heads = whole.select(F.col("conv_id").alias("base"), "head_digests", "head_sizes")
    whole = whole.select("conv_id", F.expr(base).alias("base"), F.least(F.expr(head), F.lit(most_head)).cast("int").alias("head"), "parts")

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                skip = row["head"]
                digests, sizes = (row["head_digests"] or [])[:skip], (row["head_sizes"] or [])[:skip]
                value, depth = prints.of(digests), len(digests)
                length = depth + max(0, sum(p["n"] for p in row["parts"]) - skip)
                for number, p in enumerate(row["parts"]):
                    left_out = min(skip, p["n"])
                    skip, rest = skip - left_out, p["n"] - left_out
                    found.append({
                        "conv_id": row["conv_id"], "chunk": p["chunk"], "left_out": left_out, "depth": depth, "length": length,
                        "value": str(value), "head_digests": None if number else digests, "head_sizes": None if number else sizes,
                    })
                    of_rest = prints.of_rest(int(p["product"]), prints.of(p["digests"][:left_out]), rest)
                    value, depth = prints.joined(value, of_rest, rest), depth + rest
            yield pa.RecordBatch.from_pylist(found, STARTS)

    starts_schema = ("conv_id bigint, chunk bigint, left_out bigint, depth bigint, length bigint, value string, "
                     "head_digests array<string>, head_sizes array<bigint>")
    joined = whole.join(heads, "base", "left").mapInArrow(starts, starts_schema).join(chunks, ["conv_id", "chunk"])

    return stored(joined.mapInArrow(
        lambda batches: _path_rows(batches, prints),
        "conv_id bigint, depth bigint, hi bigint, lo bigint, up_hi bigint, up_lo bigint, turn bigint, size bigint, last boolean",
    ), "conversation_trie")


PATHS = pa.schema([*((name, pa.int64()) for name in ("conv_id", "depth", "hi", "lo", "up_hi", "up_lo", "turn", "size")),
                   ("last", pa.bool_())])
STARTS = pa.schema([
    ("conv_id", pa.int64()), ("chunk", pa.int64()), ("left_out", pa.int64()), ("depth", pa.int64()), ("length", pa.int64()),
    ("value", pa.string()), ("head_digests", pa.list_(pa.string())), ("head_sizes", pa.list_(pa.int64())),
])


def _halves(value: int) -> tuple[int, int]:
    """The upper and the lower 64 bits, the latter signed."""
    low = value & (1 << 64) - 1
    return value >> 64, low - (low >> 63 << 64)


def _path_rows(batches: Iterator[pa.RecordBatch], prints: _Fingerprints) -> Iterator[pa.RecordBatch]:
    """For each prefix that ends in a chunk: its fingerprint, that of the prefix before, and its last turn."""
    rows: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PATHS, strict=True)], schema=PATHS
        )

    for batch in batches:
        for row in batch.to_pylist():
            conv_id, depth, length, value = row["conv_id"], row["depth"], row["length"], int(row["value"])
            turns = list(zip(row["digests"], row["sizes"], strict=True))[row["left_out"]:]
            if row["head_digests"] is not None:
                depth = value = 0
                turns = [*zip(row["head_digests"], row["head_sizes"], strict=True), *turns]
                rows.append((conv_id, 0, 0, 0, 0, 0, 0, 0, length == 0))
            before = _halves(value)
            for digest, size in turns:
                value, depth = prints.add(value, digest), depth + 1
                here = _halves(value)
                rows.append((conv_id, depth, *here, *before, int(digest[:15], 16), size, depth == length))
                before = here
            if len(rows) > 50_000:
                yield packed()
                rows.clear()
    if rows:
        yield packed()


def _nodes(paths: DataFrame) -> DataFrame:
    """Equal prefixes as one row; ``uniform`` tells whether its members agree on the last turn and the prefix before."""
    same = F.lit(True)
    for reference in ("turn", "up_hi", "up_lo"):
        same &= F.min(reference) == F.max(reference)
    end = F.min(F.when(F.col("last"), F.col("conv_id")))
    return stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"),
        F.max("up_hi").alias("up_hi"), F.max("up_lo").alias("up_lo"), same.alias("uniform"), end.alias("first_end"),
    ).withColumn("goes_on", ~F.coalesce(F.col("first_end") == F.col("owner"), F.lit(False))).drop("first_end"), "conversation_trie")


def _ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids.

    Neighbouring ids are joined in parallel.  SHA-256 itself is sequential, so
    one task reads these texts in order, one at a time.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    texts = paths.where("last").groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("part")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        found.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(found)
        if node is not None:
            yield _digest_rows([(*node, state.hexdigest())])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.mapInArrow(digests, "depth bigint, hi bigint, lo bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])


def _summed_up(nodes: DataFrame, ends: DataFrame, chunk_turns: int) -> DataFrame:
    """The nodes with their parents, children and the sums over their subtrees."""
    top = F.min(F.struct("depth", "up_hi", "up_lo")).alias("top")
    saved = ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    chains = nodes.groupBy("owner").agg(top, F.max("depth").alias("bottom"), F.sum(saved).alias("saved"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"),
                         F.col("owner").alias("above"))
    chains = stored(chains.select("owner", "top.*", "bottom", "saved").join(above, ["depth", "up_hi", "up_lo"], "left")
                    .select("owner", F.col("depth").alias("top"), "bottom", "saved", "above"), "conversation_trie")

    # A chain ends in a leaf unless another one hangs from its last node.
    lowest = chains.groupBy(F.col("above").alias("owner")).agg(F.max("top").alias("lowest"))
    leaf = F.coalesce(F.col("lowest") <= F.col("bottom"), F.lit(True)).cast("long")
    totals = _chain_totals(chains.join(lowest, "owner", "left").select("owner", "above", leaf.alias("leaves"), "saved"))

    hanging = chains.where("above IS NOT NULL").select("owner", "above", "top").join(totals, "owner").groupBy(
        F.col("above").alias("owner"), (F.col("top") - 1).alias("depth")
    ).agg(F.count(F.lit(1)).alias("hanging"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved_below"))
    tops = chains.select("owner", F.col("top").alias("depth"), "above", F.lit(True).alias("is_top"))
    known = nodes.join(hanging, ["owner", "depth"], "left").join(tops, ["owner", "depth"], "left").join(ends, NODE, "left")
    children = F.coalesce("hanging", F.lit(0)) + F.col("goes_on").cast("long")
    known = known.select(
        "owner", "depth", F.when(F.col("is_top"), F.col("above")).otherwise(F.col("owner")).alias("parent"), "n_convs",
        children.alias("n_children"), (F.coalesce("leaves", F.lit(0)) + (children == 0).cast("long")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size") + F.coalesce("saved_below", F.lit(0))).alias("saved"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        F.floor(F.col("depth") / chunk_turns).alias("part"),
    )

    # Running sums from the end of each chain, in parts of neighbouring depths.
    after = Window.partitionBy("owner").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    later = known.groupBy("owner", "part").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s")).select(
        "owner", "part", F.sum("l").over(after).alias("later_leaves"), F.sum("s").over(after).alias("later_saved")
    ).where("later_leaves IS NOT NULL")
    inside = Window.partitionBy("owner", "part").orderBy(F.desc("depth"))
    return known.join(later, ["owner", "part"], "left").select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        (F.sum("leaves").over(inside) + F.coalesce("later_leaves", F.lit(0))).alias("n_leaves"),
        (F.sum("saved").over(inside) + F.coalesce("later_saved", F.lit(0))).alias("saved_tokens"), "ends_sha256",
    )


def _chain_totals(chains: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` summed over each chain and all that hang below it.

    Every round doubles how far below the sums reach, so the rounds grow with
    the logarithm of the number of chains on the way to the root.
    """
    while not chains.where("above IS NOT NULL").isEmpty():
        below = chains.where("above IS NOT NULL").groupBy(F.col("above").alias("owner")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        further = chains.select(F.col("owner").alias("above"), F.col("above").alias("further"))
        chains = stored(chains.join(below, "owner", "left").join(further, "above", "left").select(
            "owner", F.col("further").alias("above"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
        ), "conversation_trie")
    return chains.select("owner", "leaves", "saved")
