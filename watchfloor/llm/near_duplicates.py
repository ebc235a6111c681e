"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets reach a Jaccard similarity.  The
join follows vertical partitioning: all shingles have one global order, rare
ones first, and the order is cut into fragments.  Documents that can link
share several shingles in the rare fragments, which gives the candidate pairs.
The overlap of a pair is then counted in every fragment by itself and summed.

Groups of near copies are never expanded into all their pairs.  A first
round tests every document against a hub, the most typical set around it,
and merges what links.  The second round tests the nearest of a few random
partners in other groups.  The last round tests every candidate pair whose ends
still lie in different groups, so the groups are exactly those of the full
join.  Small sketches rule out most pairs before: two sets differ by at least
as many shingles as their sketches do in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.words import shingle_sets
from watchfloor.operators.components import connected_components
from watchfloor.session import stored

# Shingles kept by one task, and in all, when looking for the frequent ones.
SUMMARY_SIZE = 100_000
FREQUENT_SIZE = 1 << 18
_SUMMARY_BUFFER = 1 << 20
SKETCH_BITS = 1024
# One in so many shingles is compared beyond those of which linked sets share one.
SPARE = 8
# Bits of the map that tells tasks which sets are needed; more sets only make it less selective.
MARK_BITS = 1 << 24


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 75,
                          fragments: int = 16) -> DataFrame:
    """Every document with the group of near copies that it belongs to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for
    their sets of ``shingle_words``-word shingles (A-Z count as a-z; a text
    with fewer words is one shingle).  The result has one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, itself included.

    NULL, empty and blank texts have no shingles and stay alone.  Rows that
    repeat a ``doc_id`` keep a row each.  A NULL ``doc_id`` gets the id of
    its group, or NULL when the group has no other.  Sets are told apart by a
    64-bit digest.  ``fragments`` is a power of two.
    """
    documents = documents.select("doc_id", "text")
    sets = documents.mapInArrow(
        lambda batches: _describe(batches, shingle_words), "doc_id bigint, n int, node bigint, sketch array<bigint>"
    )
    sets = stored(sets, "near_duplicates")
    frequent = _frequent_shingles(documents, shingle_words)
    shared = stored(_shared_prefixes(documents, shingle_words, percent, frequent), "near_duplicates")

    def linked(pairs: DataFrame) -> DataFrame:
        return _linked(stored(pairs, "near_duplicates"), documents, shingle_words, percent, fragments)

    links = linked(_to_hubs(shared)).checkpoint()
    between = _between(shared, connected_components(links), percent)
    links = links.unionByName(linked(_nearest(_similar(_neighbours(between), sets, percent)))).checkpoint()
    between = _between(between, connected_components(links), percent)
    links = links.unionByName(linked(_similar(_crossing(between, percent), sets, percent).drop("apart")))
    groups = connected_components(links)

    group = F.coalesce("component", "node")
    members = sets.join(groups, "node", "left").select("doc_id", "n", "node", group.alias("_group"))
    smallest = members.where(F.col("node").isNotNull()).groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return members.join(smallest, "_group", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("_least", "doc_id").alias("component_id")
    )


def _node(shingles: np.ndarray) -> int | None:
    """A digest of a shingle set as a signed 64-bit number; None for the empty set."""
    if not len(shingles):
        return None
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` ranges of hashes, whether it holds an odd number of shingles."""
    counts = np.bincount((shingles >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"], width))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int32()), pa.array([_node(s) for s in sets], pa.int64()),
             pa.array([_sketch(s) for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n", "node", "sketch"],
        )


def _prune(shingles: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most ``size`` shingles by lowering all counts alike, by one at least."""
    lower = 1 if len(counts) <= size else max(1, int(np.partition(counts, len(counts) - size - 1)[-size - 1]))
    keep = counts > lower
    return shingles[keep], counts[keep] - lower


def _add(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal shingles."""
    if not len(shingles):
        return shingles, counts
    order = np.argsort(shingles)
    shingles, counts = shingles[order], counts[order]
    first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    return shingles[first], np.add.reduceat(counts, first)


def _summarise(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Frequent shingles of one task, a mergeable summary of fixed size."""
    kept, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []
    held = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        fresh = np.concatenate([kept, *waiting])
        return _prune(*_add(fresh, np.append(counts, np.ones(len(fresh) - len(kept), np.int64))), SUMMARY_SIZE)

    for batch in batches:
        for shingles in shingle_sets(batch["text"], width):
            waiting.append(shingles)
            held += len(shingles)
            if held >= _SUMMARY_BUFFER:
                kept, counts = merged()
                waiting, held = [], 0
    kept, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64)), pa.array(counts)], ["shingle", "count"])


def _frequent_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, sorted, and their counts.

    Every task counts all its shingles and reports those that stand out.  The
    list only shapes the global order, so results never depend on it.  At
    most ``FREQUENT_SIZE`` shingles reach Spark's driver.
    """
    counts = documents.select("text").mapInArrow(
        lambda batches: _summarise(batches, width), "shingle bigint, count bigint"
    ).groupBy("shingle").agg(F.sum("count").alias("count"))
    top = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SIZE).toArrow()
    shingles, counts = top["shingle"].to_numpy().view(np.uint64), top["count"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def _prefix_length(n: int, percent: int) -> int:
    """First shingles of a set of ``n`` that are compared with those of other sets.

    A linked set lacks at most ``n - percent * n / 100`` shingles of this one.
    So the first shingles of two linked sets have at least ``_needed`` in
    common, for the smaller ``n``.  Unrelated sets often share one rare
    shingle by chance, but not that many.
    """
    return n - -(-percent * n // 100) + 1 + n // SPARE


def _needed(n: Column) -> Column:
    return F.floor(n / SPARE) + 1


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray,
              counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first shingles of each distinct set in the global order.

    ``typical`` is higher the more frequent its shingles are on average.
    """
    seen: set[int] = set()
    for batch in batches:
        nodes, sizes, typical, prefixes = [], [], [], []
        for shingles in shingle_sets(batch["text"], width):
            node = _node(shingles)
            if node is None or node in seen:
                continue
            seen.add(node)
            ordered, score = shingles, 0
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                common = frequent[place] == shingles
                times = counts[place[common]]
                last = shingles[common][np.argsort(times, kind="stable")]
                ordered = np.append(shingles[~common], last)
                score = int(10 * np.log(times).sum() / len(shingles))
            nodes.append(node)
            sizes.append(len(shingles))
            typical.append(score)
            prefixes.append(ordered[: _prefix_length(len(shingles), percent)].view(np.int64))
        offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
        values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(typical, pa.int16()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["node", "n", "typical", "prefix"],
        )


def _shared_prefixes(documents: DataFrame, width: int, percent: int,
                     frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Prefix shingles of two sets at least, each with the most typical set that has it if they can link."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent)
    prefixes = documents.select("text").mapInArrow(
        lambda batches: _prefixes(batches, width, percent, *frequent.value),
        "node bigint, n int, typical smallint, prefix array<bigint>",
    )
    # One number holds all that is not random, which halves what the shuffle moves besides the hashes.
    rows = prefixes.select("node", "n", "typical", F.posexplode("prefix").alias("place", "shingle")).select(
        "node", "shingle", F.expr("shiftleft(CAST(typical AS BIGINT), 48) + shiftleft(CAST(n AS BIGINT), 24) + place").alias("key")
    )
    order = Window.partitionBy("shingle").orderBy(F.desc("key"), "node")
    hub = F.first(F.struct("key", "node")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Equal sets of different tasks are neighbours; the last one stays, if any other set has the shingle.
    rows = rows.withColumn("hub", hub).withColumn("after", F.lead("node").over(order)).where(
        F.coalesce(F.col("after"), F.col("hub.node")) != F.col("node")
    )

    def unpacked(key: Column, node: Column) -> Column:
        low = F.lit((1 << 24) - 1)
        return F.struct(F.shiftright(key, 24).bitwiseAND(low).cast("int").alias("n"),
                        key.bitwiseAND(low).cast("int").alias("place"), node.alias("node"))

    rows = rows.select("shingle", unpacked(F.col("key"), F.col("node")).alias("own"),
                       unpacked(F.col("hub.key"), F.col("hub.node")).alias("hub"))
    first, second = F.least("hub", "own"), F.greatest("hub", "own")
    fits = _can_link(percent, first["n"], first["place"], second["n"], second["place"])
    return rows.select("own.*", "shingle", F.when(fits & (F.col("hub.node") != F.col("own.node")), F.col("hub")).alias("hub"))


def _can_link(percent: int, n1: Column, place1: Column, n2: Column, place2: Column) -> Column:
    """Whether sets of ``n1 <= n2`` shingles can link if this is the first shingle that they share."""
    most = F.least(n1 - place1, n2 - place2)
    return (100 * n1 >= percent * n2) & ((100 + percent) * most >= percent * (n1 + n2))


def _to_hubs(shared: DataFrame) -> DataFrame:
    """For each set, the hub that it shares most prefix shingles with."""
    counts = shared.where("hub IS NOT NULL").groupBy(
        F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("hub.node").alias("a"), F.col("hub.n").alias("n_a")
    ).agg(F.count(F.lit(1)).alias("times"))
    best = F.max_by(F.struct("a", "n_a"), F.struct("times", "a")).alias("best")
    return counts.groupBy("b", "n_b").agg(best).select("best.*", "b", "n_b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches differ by no more bits than linked sets may differ by shingles."""
    sketches = sets.where("node IS NOT NULL").groupBy("node").agg(F.first("sketch").alias("sketch"))
    both = pairs.join(sketches.withColumnsRenamed({"node": "a", "sketch": "sketch_a"}), "a").join(
        sketches.withColumnsRenamed({"node": "b", "sketch": "sketch_b"}), "b"
    )
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return both.select(*pairs.columns, apart.alias("apart")).where(
        (100 + percent) * F.col("apart") <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    )


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each end of a pair, the pair that is closest by sketch."""
    pair = F.struct("a", "n_a", "b", "n_b")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"), "apart", pair.alias("pair"))
    return ends.groupBy("node").agg(F.min(F.struct("apart", "pair")).alias("least")).select("least.pair.*").distinct()


def _marks(nodes: DataFrame) -> np.ndarray:
    """A bitmap of ``MARK_BITS`` bits with the places of ``nodes`` set; its size is fixed."""
    place = F.pmod("node", F.lit(MARK_BITS))
    words = nodes.groupBy(F.shiftright(place, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(node, {MARK_BITS}) % 32 AS INT))")).alias("bits")
    ).toArrow()
    marks = np.zeros(MARK_BITS // 32, np.uint32)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return marks


def _segments(documents: DataFrame, nodes: DataFrame, width: int, fragments: int) -> DataFrame:
    """The shingle sets of ``nodes``, and of a few others, cut into fragments.

    A fragment takes the shingles of one range of hashes; the 32 bits after
    the fragment's own tell them apart.  Each set is returned once, however many
    documents have it: a copy more would repeat all of the set's pairs.
    """
    marks = documents.sparkSession.sparkContext.broadcast(_marks(nodes))
    bits = fragments.bit_length() - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(1, fragments, dtype=np.uint64) << np.uint64(64 - bits)
        seen: set[int] = set()
        for batch in batches:
            nodes, numbers, parts = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                node = _node(shingles)
                if node is None or node in seen or not marks.value[node % MARK_BITS // 32] >> (node % 32) & 1:
                    continue
                seen.add(node)
                short = (shingles >> np.uint64(32 - bits)).astype(np.uint32).view(np.int32)
                for number, part in enumerate(np.split(short, np.searchsorted(shingles, bounds))):
                    if len(part):
                        nodes.append(node)
                        numbers.append(number)
                        parts.append(part)
            offsets = pa.array(np.cumsum([0, *map(len, parts)], dtype=np.int32))
            values = pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(offsets, values)],
                ["node", "fragment", "part"],
            )

    segments = documents.select("text").mapInArrow(cut, "node bigint, fragment int, part array<int>")
    return segments.dropDuplicates(["node", "fragment"])


def _linked(pairs: DataFrame, documents: DataFrame, width: int, percent: int, fragments: int) -> DataFrame:
    """The pairs that reach the similarity: overlaps are counted per fragment and summed per pair."""
    left, right = (
        _segments(documents, pairs.select(F.col(end).alias("node")), width, fragments)
        .withColumnsRenamed({"node": end, "part": f"part_{end}"}) for end in ("a", "b")
    )
    pair = ["a", "n_a", "b", "n_b"]
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        *pair, F.size(F.array_intersect("part_a", "part_b")).alias("overlap")
    )
    enough = (100 + percent) * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b"))
    return partial.groupBy(*pair).agg(F.sum("overlap").alias("overlap")).where(enough).select("a", "b")


def _between(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The rows whose shingle occurs in several groups, of sets that may still link with another group.

    ``left`` counts a set's rows from this one on.  From the first shingle that
    two linked sets share, each has at least ``_needed`` rows left.  Sets
    that share fewer shingles with other groups drop out before they meet any.
    """
    rows = rows.select("node", "n", "place", "shingle").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    same = Window.partitionBy("shingle")
    rows = rows.withColumn("least", F.min("component").over(same)).withColumn("most", F.max("component").over(same))
    rows = rows.where("least != most").drop("least", "most")
    own = Window.partitionBy("node")
    rows = rows.withColumn("left", F.row_number().over(own.orderBy(F.desc("place")))).withColumn("all", F.count("left").over(own))
    return stored(rows.where(F.col("all") >= _needed(_least_size(percent))).drop("all"), "near_duplicates")


def _least_size(percent: int) -> Column:
    """The size of the smallest set that can link with one of ``n`` shingles."""
    return F.ceil(percent * F.col("n") / 100)


def _neighbours(rows: DataFrame) -> DataFrame:
    """Pairs of sets of different groups that follow each other in a random order of a shingle's sets."""
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "node"))
    follower = F.lead(F.struct("n", "node", "component")).over(order)
    pairs = rows.withColumn("y", follower).where(F.col("y.component") != F.col("component"))
    return _pairs(pairs, F.struct("n", "node"), F.struct("y.n", "y.node"))


def _pairs(rows: DataFrame, one: Column, two: Column) -> DataFrame:
    """The distinct pairs of two (size, set) each, the smaller set first."""
    ends = rows.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()
    return ends.select(
        F.col("a.node").alias("a"), F.col("a.n").alias("n_a"), F.col("b.node").alias("b"), F.col("b.n").alias("n_b")
    )


def _crossing(rows: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs between different groups.

    The rows of a shingle's most frequent group are only met by the rows of
    its other groups, so a large group of near copies costs no pairs.  Two
    sets that share many shingles need to meet only at the first, so each row
    knows the shingles just before it.
    """
    before = Window.partitionBy("node").orderBy("place").rowsBetween(-8, -1)
    rows = rows.where(F.col("left") >= _needed(_least_size(percent))).withColumn("before", F.collect_list("shingle").over(before))
    counts = rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
    main = counts.groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("main"))
    rows = rows.join(main, "shingle")
    one = rows.where(F.col("component") != F.col("main")).drop("main").alias("x")
    two = rows.alias("y")
    x_first = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    x_fits = _can_link(percent, F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"))
    y_fits = _can_link(percent, F.col("y.n"), F.col("y.place"), F.col("x.n"), F.col("x.place"))
    enough = F.least("x.left", "y.left") >= _needed(F.least("x.n", "y.n"))
    # Where neither set is of the main group, the pair is met from both sides; one is enough.
    once = (F.col("y.component") == F.col("y.main")) | x_first
    met = one.join(two, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & once & enough & ~F.arrays_overlap("x.before", "y.before")
                   & F.when(x_first, x_fits).otherwise(y_fits))
    return _pairs(met, F.struct("x.n", "x.node"), F.struct("y.n", "y.node"))
