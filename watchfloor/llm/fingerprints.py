"""Document fingerprints: a Merkle tree over sections, paragraphs and short runs of words.

Blank lines separate sections and line ends separate paragraphs.  A run is up
to four words of a sentence with the white space around them; runs are the
leaves.  Each branch is the hash of the branches below it, and the root that of
the sections and of what separates them, so equal roots mean equal texts, and edits show as the branches that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.ranges import range_of

# Up to three words that end no sentence and one more, with white space around them.
RUN = r"\s*+(?:[^\s.!?]++\s++){0,3}+(?:\S++\s*+)?+"
SECTION_BREAK = r"\n[ \t\r]*\n"
MOST_RANGES = 4096


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def merkle_tree(text: Column) -> Column:
    """The tree of a text: ``root`` and, per section and paragraph, its ``hash`` and ``leaves``.

    NULL counts as empty text.  Leaves keep 32 bits of their hash; the
    branches above are built from all 64.
    """

    def paragraph(lines: Column) -> Column:
        runs = F.transform(F.regexp_extract_all(lines, F.lit(RUN), F.lit(0)), lambda run: F.xxhash64(run))
        return _let(runs, lambda r: F.struct(
            F.xxhash64(r).alias("hash"), F.transform(r, lambda x: F.shiftright(x, 32).cast("int")).alias("leaves")
        ))

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_BREAK),
        lambda section: F.transform(F.split(section, "\n"), paragraph),
    )

    def with_root(tree: Column) -> Column:
        branches = F.transform(tree, lambda s: F.hex(F.xxhash64(F.transform(s, lambda p: p["hash"]))))
        breaks = F.hex(F.xxhash64(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({SECTION_BREAK})"), F.lit(1))))
        return F.struct(F.md5(F.array_join(F.array_append(branches, breaks), "/").cast("binary")).alias("root"), tree.alias("sections"))

    return _let(sections, with_root)


def fingerprint(tree: Column) -> Column:
    """A tree as text: the root, then the leaves with ``.`` after paragraphs and ``/`` after sections."""
    leaves = F.transform(tree["sections"], lambda section: F.array_join(
        F.transform(section, lambda p: F.array_join(F.transform(
            p["leaves"], lambda leaf: F.lpad(F.lower(F.hex(leaf.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
        ), "")), "."))
    return F.concat(tree["root"], F.lit(":"), F.array_join(leaves, "/"))


def _leaves(tree: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(tree["sections"], lambda s: F.flatten(F.transform(s, lambda p: p["leaves"])))))


def likeness(one: Column, other: Column) -> Column:
    """The share of nodes that two trees have in common, of their roots and leaves; 1 only for equal roots."""
    shared = _let(
        F.struct(_leaves(one).alias("a"), _leaves(other).alias("b")),
        lambda x: 2.0 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"]) + 2),
    )
    return F.when(one["root"] == other["root"], F.lit(1.0)).otherwise(shared)


def first_edit(one: Column, other: Column) -> Column:
    """The number from 1 of the first paragraph whose branch differs; NULL for equal texts."""
    hashes = [F.flatten(F.transform(t["sections"], lambda s: F.transform(s, lambda p: p["hash"]))) for t in (one, other)]
    place = F.array_position(F.zip_with(*hashes, lambda a, b: ~a.eqNullSafe(b)), F.lit(True))
    return F.when(one["root"] != other["root"], F.greatest(place, F.lit(1)))


def with_next_document(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``tree`` of every document, and ``next`` with the two of the next one.

    Documents follow each other by descending ``doc_id``, NULL last, and the
    first follows the last.  Rows with the same id are ordered by their text.
    Quantiles of the ids cut the order into ranges; each range also gets the
    first document of the range after it, so no task sorts more than a range.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
    ranges = min(MOST_RANGES, 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    quantiles = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    splitters = [(q,) for q in sorted(set(quantiles or []))]
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(range_of([F.col("doc_id")], splitters))
    rows = rows.withColumn("part", part)

    # The first key of every range, handed to the next higher range as its end.
    key = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "tie")
    firsts = rows.groupBy("part").agg(F.max(key).alias("key"))
    up = Window.orderBy("part")
    ends = firsts.select(
        F.col("part").alias("of"), "key",
        F.coalesce(F.lead("part").over(up), F.min("part").over(Window.partitionBy())).alias("into"),
    )
    edges = rows.join(F.broadcast(ends), (F.col("part") == F.col("of")) & (key == F.col("key"))).groupBy("into").agg(
        F.first("text").alias("text")
    ).select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("tie"),
             F.col("into").alias("part"), F.lit(True).alias("edge"))
    rows = rows.withColumn("edge", F.lit(False)).unionByName(edges).withColumn("tree", merkle_tree(F.col("text")))
    order = Window.partitionBy("part").orderBy("edge", F.col("doc_id").desc_nulls_last(), F.col("tie").desc())
    return rows.withColumn("next", F.lead(F.struct("text", "tree")).over(order)).where(~F.col("edge")).select(
        "doc_id", "text", "tree", "next"
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    The edited text replaces the last half of the code points (rounded down)
    by as many from the start of the next document.  The result has one row
    per input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited and the next text), and
    ``edited_from``, the first paragraph that the edit touches.

    NULL and empty texts share one fingerprint.  Repeated rows follow each
    other.  A lone document is its own next one; an empty table gives no rows.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = with_next_document(documents).withColumn("edited", edited).withColumn("edited_tree", merkle_tree(F.col("edited")))
    tree, edited_tree = F.col("tree"), F.col("edited_tree")
    return rows.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(tree).alias("fingerprint"), fingerprint(edited_tree).alias("edited_fingerprint"),
        likeness(tree, edited_tree).alias("near_edited"), likeness(tree, F.col("next.tree")).alias("near_next"),
        first_edit(tree, edited_tree).alias("edited_from"),
    )
