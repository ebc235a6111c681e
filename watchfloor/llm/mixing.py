"""Mixing sources to target weights by pivotal dependent rounding.

A source's target says how often its documents are repeated on average, say
1.3 times.  Every document then gets one whole copy and a chance of 0.3 for
another.  Pivotal rounding settles these chances in pairs: mass moves at
random from one document to the other until one of them has all or nothing,
and the other carries the rest on.  The words taken stay the same in every
step, so a source misses its target by less than one document.

The pairs form a reduction tree: blocks of documents settle among themselves
and hand one unsettled document each to the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
BLOCK_ROWS = 64


def mix_sources(documents: DataFrame, share: float = 1.5, most_copies: float = 2.0,
                weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Every document with the words that the mix takes from it.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns
    are ignored.  A document's ``size`` is its number of words (NULL: 0).
    Sources in code point order, NULL last, have the ``weights`` in turn and
    share ``share`` times all words; none gets more than ``most_copies``
    times its own words, and the excess goes to the others by weight.  The
    result has one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of the source) and ``taken``, a whole
    multiple of ``size``.

    Draws depend on ids and sizes alone, so reruns agree.  Repeated rows are
    drawn separately.  Documents without words and sources without words
    give nothing; an empty table gives no rows.
    """
    sized = stored(documents.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")
    ), "mixing")
    targets = stored(_targets(sized, share, most_copies, weights), "mixing")
    copies = F.try_divide("target", "source_size")
    same = Window.partitionBy("source", "doc_id").orderBy("size")
    rows = sized.withColumn("copy", F.row_number().over(same)).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    rows = rows.select(
        "number", "doc_id", "copy", "size", F.floor(F.coalesce(copies, F.lit(0.0)) + 1e-12).alias("whole"),
        F.greatest(F.coalesce(copies, F.lit(0.0)) - F.floor(copies + 1e-12), F.lit(0.0)).alias("chance"),
    )
    settled = _settle(rows).withColumn("taken", (F.col("size") * (F.col("whole") + F.round("chance"))).cast("long"))
    return settled.join(targets, "number").select("doc_id", "source", "size", "source_size", "target", "taken")


def _targets(sized: DataFrame, share: float, most_copies: float, weights: tuple[int, ...]) -> DataFrame:
    """Words wanted from each source.

    Sources fill up in the order in which they reach their limit.  Words per
    unit of weight are highest where the first source stays below it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number - 1, F.lit(len(weights))) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", number.alias("number"), weight.alias("weight"),
        (F.col("source_size") * F.lit(most_copies)).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    levels = sources.withColumn("level", (total - full) / open_weight)
    target = F.least("limit", F.col("weight") * F.max("level").over(Window.partitionBy()))
    return levels.select("source", "source_size", "number", target.alias("target"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _meet(state: Column, other: Column) -> Column:
    """Move mass between the carried document and the next one until one of them is settled."""
    one = state["carried"]
    up = F.least((1 - one["chance"]) * one["size"], other["chance"] * other["size"])
    down = F.least(one["chance"] * one["size"], (1 - other["chance"]) * other["size"])
    draw = F.pmod(F.xxhash64(one["doc_id"], one["copy"], other["doc_id"], other["copy"]), F.lit(1 << 40)) / F.lit(1 << 40)

    def moved(sizes: Column) -> Column:
        mass = F.when(sizes["draw"] * (sizes["up"] + sizes["down"]) < sizes["down"], sizes["up"]).otherwise(-sizes["down"])
        return F.struct(
            one.withField("chance", one["chance"] + mass / one["size"]).alias("one"),
            other.withField("chance", other["chance"] - mass / other["size"]).alias("other"),
        )

    def sorted_out(pair: Column) -> Column:
        chance = pair["one"]["chance"]
        done = (chance < 1e-9) | (chance > 1 - 1e-9)
        return F.struct(
            F.when(done, pair["other"]).otherwise(pair["one"]).alias("carried"),
            F.concat(state["settled"], F.array(F.when(done, pair["one"]).otherwise(pair["other"]))).alias("settled"),
        )

    return _let(_let(F.struct(up.alias("up"), down.alias("down"), draw.alias("draw")), moved), sorted_out)


def _settle(rows: DataFrame) -> DataFrame:
    """All rows with ``chance`` settled to 0 or 1, but for one row per source that is close to neither."""
    columns = rows.columns
    certain = (F.col("size") == 0) | (F.col("chance") < 1e-9)
    finished = [rows.where(certain)]
    rows = rows.where(~certain)
    while True:
        counts = rows.groupBy("number").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).alias("blocks"))
        block = F.pmod(F.xxhash64("doc_id", "copy", F.lit(len(finished))), F.col("blocks"))
        item = F.struct("size", *[c for c in columns if c != "size"])
        # Dealt out by block, or else a large source would stay in one task.
        dealt = rows.join(counts, "number").withColumn("block", block).repartition("number", "block")
        blocks = dealt.groupBy("number", "blocks", "block").agg(
            F.sort_array(F.collect_list(item)).alias("items")
        )
        first = F.col("items")[0]
        start = F.struct(first.alias("carried"), F.slice("items", 1, 0).alias("settled"))
        met = F.aggregate(F.slice("items", 2, F.size("items")), start, _meet)
        met = stored(blocks.select("blocks", met.alias("met")), "mixing")
        finished.append(met.select(F.explode("met.settled").alias("row")).select(*[f"row.{c}" for c in columns]))
        rows = met.select("blocks", *[f"met.carried.{c}" for c in columns])
        if (rows.agg(F.max("blocks")).first()[0] or 1) == 1:
            return reduce(DataFrame.unionByName, [*finished, rows.select(*columns)])
        rows = rows.select(*columns)
