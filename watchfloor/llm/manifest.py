"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

The rows of each source are the leaves of a tree in the order of their ids,
and the roots of the sources are the leaves of the tree on top.  Three
neighbours at a time are hashed into one node.

No sort puts the leaves in order.  The ids of each source form a bitmap of
64-bit words, merged from partial ones, with a directory of how many ids come
before each word.  The place of a leaf is its word's entry in the directory
plus the bits set before its own.  Places then key arrays of slots: each array
is reduced by several levels at once, which gives the slots of the next one,
until a single node is left.  The way back down hands every leaf its siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchfloor.session import stored

RUN = 3
# Levels reduced at once, and the slots of an array for that.
LEVELS = 5
SLOTS = RUN**LEVELS
# Words of a bitmap in one part of the directory, on average.
DIRECTORY_PART = 4096
NO_WORD = -(1 << 62)

def row_hash(*values: Column) -> Column:
    """The SHA-256 of some values, each framed by its length in bytes; NULL differs from any value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_hash(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """Every row with the roots above it and the proof that it belongs to the dataset.

    ``rows`` needs ``doc_id``, ``source`` and ``leaf``, the hash of the row.
    The result has one row per input row: ``row`` (the input row), ``subroot``
    (of its source), ``root`` and ``proof``, the siblings before and after the
    node on each level, from the leaf up.  Sources follow each other in the
    order of their bytes, NULL first.

    Rows that share a source and an id follow each other by ``leaf``, and
    those without an id come first.  A single leaf is its own root.  An empty
    table has no root and no rows.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    word = F.coalesce(F.shiftright(F.col("doc_id").cast("long"), 6), F.lit(NO_WORD))
    rows = stored(rows.select(source.alias("tree"), word.alias("word"), F.struct("*").alias("row")), "manifest")
    trees, roots = _reduced(_placed(rows))
    sources = roots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("slot"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"), "node", F.col("tree").alias("row"),
    )
    top, root = _reduced(sources)
    nothing_above = F.array().cast("array<struct<before: string, after: string>>")
    known = _descended(top, root.select("tree", F.lit(0).cast("long").alias("part"), F.col("node").alias("root"),
                                        nothing_above.alias("proof")))
    # The proofs of the sources' roots are the upper ends of those of their leaves.
    start = known.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("part"), "root", "proof")
    proved = _descended(trees, start).withColumnRenamed("tree", "of")
    subroots = roots.select(F.col("tree").alias("of"), F.col("node").alias("subroot"))
    return proved.join(subroots, "of").select("row", "subroot", "root", "proof")


def _placed(rows: DataFrame) -> DataFrame:
    """The place of every row in its tree, from the bitmap of the ids and its directory."""
    bit = F.col("row.doc_id").cast("long").bitwiseAND(F.lit(63)).cast("int")
    words = stored(rows.groupBy("tree", "word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"), F.count(F.lit(1)).alias("rows")
    ), "manifest")
    low, high, count = words.where(F.col("word") > NO_WORD).agg(F.min("word"), F.max("word"), F.count(F.lit(1))).first()
    width = -(-((high or 0) - (low or 0) + 1) // (count // DIRECTORY_PART + 1))
    part = F.when(F.col("word") > NO_WORD, F.floor((F.col("word") - (low or 0)) / width)).otherwise(-1)
    words = words.withColumn("part", part)

    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = words.groupBy("tree", "part").agg(F.sum("rows").alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("part_before"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("total"),
    )
    inside = Window.partitionBy("tree", "part").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    directory = stored(words.withColumn("inside", F.coalesce(F.sum("rows").over(inside), F.lit(0))).join(
        parts, ["tree", "part"]
    ).select("tree", "word", "bits", "total", (F.col("part_before") + F.col("inside")).alias("before"),
             (F.coalesce(F.bit_count("bits"), F.lit(0)) == F.col("rows")).alias("distinct")), "manifest")

    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    by_bits = F.bit_count(F.col("bits").bitwiseAND(lower))
    among_equals = F.row_number().over(Window.partitionBy("tree", "word").orderBy("row.doc_id", "row.leaf")) - 1
    found = [
        rows.join(directory.where(condition), ["tree", "word"]).select(
            "tree", (F.col("before") + rank).alias("slot"), "total", F.col("row.leaf").alias("node"), "row"
        ) for condition, rank in ((F.col("distinct"), by_bits), (~F.col("distinct"), among_equals))
    ]
    return found[0].unionByName(found[1])


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of an array and of the levels above, down to one node."""
    levels = [nodes]
    while len(levels) <= LEVELS and (total > SLOTS or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return levels


def _in_slots(slots: list[int], nodes: list[str]) -> list[str]:
    array = [""] * len(nodes)
    for slot, node in zip(slots, nodes, strict=True):
        array[slot] = node
    return array


def _reduced(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of slots of every round, the lowest first, and the root of every tree."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch["total"].to_pylist()
            arrays = zip(batch["slots"].to_pylist(), batch["nodes"].to_pylist(), totals, strict=True)
            roots = [_levels(_in_slots(slots, nodes), total)[-1][0] for slots, nodes, total in arrays]
            yield pa.RecordBatch.from_arrays(
                [batch["tree"], batch["part"], pa.array([-(-t // SLOTS) for t in totals], pa.int64()), pa.array(roots, pa.string())],
                ["tree", "slot", "total", "node"],
            )

    rounds = []
    while True:
        item = F.struct((F.col("slot") % SLOTS).cast("int").alias("slot"), "node", *(["row"] if "row" in nodes.columns else []))
        arrays = stored(nodes.groupBy("tree", "total", F.floor(F.col("slot") / SLOTS).alias("part")).agg(
            F.collect_list(item).alias("items")
        ), "manifest")
        rounds.append(arrays)
        bare = arrays.select("tree", "part", "total", F.col("items.slot").alias("slots"), F.col("items.node").alias("nodes"))
        nodes = stored(bare.mapInArrow(reduce, "tree string, slot bigint, total bigint, node string"), "manifest")
        if nodes.where("total > 1").isEmpty():
            return rounds, nodes.select("tree", "node")


def _descended(rounds: list[DataFrame], start: DataFrame) -> DataFrame:
    """The rows of the lowest round with their proofs, from those of the roots in ``start``."""
    known = start
    for number, arrays in reversed(list(enumerate(rounds))):
        below = F.expr(f"transform(items, i -> part * {SLOTS} + i.slot)") if number else F.col("items.row")
        found = arrays.join(known, ["tree", "part"]).select(
            "tree", "total", "root", "proof", F.col("items.slot").alias("slots"), F.col("items.node").alias("nodes"), below.alias("row")
        )
        schema = T.StructType([found.schema["tree"], T.StructField("row", found.schema["row"].dataType.elementType),
                               found.schema["root"], found.schema["proof"]])
        known = found.mapInArrow(_siblings, schema)
        if number:
            known = known.withColumnRenamed("row", "part")
    return known


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every item of an array its own siblings, then those above the array."""
    for batch in batches:
        trees, totals, roots = (batch[c].to_pylist() for c in ("tree", "total", "root"))
        for i, total in enumerate(totals):
            slots, nodes = batch["slots"][i].as_py(), batch["nodes"][i].as_py()
            above = batch["proof"][i].as_py()
            levels = _levels(_in_slots(slots, nodes), total)[:-1]
            before, after = [], []
            for slot in slots:
                for level in levels:
                    first, place = slot - slot % RUN, slot % RUN
                    before.append("".join(level[first:first + place]))
                    after.append("".join(level[first + place + 1:first + RUN]))
                    slot //= RUN
                before += [level["before"] for level in above]
                after += [level["after"] for level in above]
            count, depth = len(slots), len(levels) + len(above)
            pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            offsets = pa.array(range(0, (count + 1) * depth, depth) if depth else [0] * (count + 1), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([trees[i]] * count, pa.string()), batch["row"][i].values, pa.array([roots[i]] * count, pa.string()),
                 pa.ListArray.from_arrays(offsets, pairs)],
                ["tree", "row", "root", "proof"],
            )
