"""Shards of nearly equal size by sampled splitters.

Records are ordered by the hash of their text, and all records of one text go
to the same shard unless they are a noticeable part of it.  Splitters drawn
from a size-weighted sample cut that order into ranges of similar size; a text
that fills more than one range is subdivided by document id.  Running sums inside the ranges, together with the
totals of the ranges before, place every record exactly.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.ranges import range_of
from watchfloor.session import stored

# Ranges times this many sampled keys reach Spark's driver.
KEYS_PER_RANGE = 50
MOST_RANGES = 4096
# Equal texts are split between shards only if they hold more than this part of a shard.
LARGE_GROUP = 0.005


def shard_by_bytes(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Every document with its shard, such that all shards hold nearly the same number of bytes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    A record's ``size`` is the UTF-8 length of its text plus one; a NULL text
    has length 0.  The result has one row per input row: ``doc_id``,
    ``size``, ``text_crc32`` (of the UTF-8 bytes), ``shard`` from 0 and
    ``slot``, the gapless place in the shard from 0.  Records of one text share
    a shard if together they hold no more than ``LARGE_GROUP`` of one, or no more
    than the largest record.  The totals of two shards differ by less
    than twice the larger of these sizes.

    Repeated rows and NULL ids get places of their own.  With fewer records
    than shards some shards stay empty; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    records = stored(documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("place"),
        F.xxhash64("doc_id").alias("tie"),
    ), "sharding")
    ranged = records.withColumn("range", range_of([F.col("place"), F.col("tie")], _splitters(records)))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.max("size").alias("largest")).select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"), F.max("largest").over(Window.partitionBy()).alias("largest"),
    )
    inside = Window.partitionBy("range").orderBy("place", "tie", "doc_id")
    same_text = Window.partitionBy("range", "place")
    placed = ranged.withColumns({
        "bytes_inside": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "row": F.row_number().over(inside),
    }).withColumns({
        "group_bytes": F.sum("size").over(same_text), "group_end": F.max("bytes_inside").over(same_text),
    }).join(F.broadcast(ranges), "range")
    small = F.col("group_bytes") <= F.greatest(F.col("largest"), LARGE_GROUP * F.col("total") / shards)
    middle = 2 * F.col("bytes_before") + F.when(small, 2 * F.col("group_end") - F.col("group_bytes")).otherwise(
        2 * F.col("bytes_inside") - F.col("size"))
    placed = stored(placed.select(
        "doc_id", "size", "text_crc32",
        F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("row"),
    ), "sharding")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def _splitters(records: DataFrame) -> list[tuple[int, ...]]:
    """Quantiles of a sample of the keys in which larger records are likelier.

    The sample only shapes the ranges; shards and slots don't depend on it.
    """
    ranges = min(MOST_RANGES, 4 * int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total = records.agg(F.sum("size")).first()[0] or 1
    drawn = records.where(F.rand(0) < F.col("size") * F.lit(ranges * KEYS_PER_RANGE / total)).select("place", "tie")
    sample = sorted(map(tuple, drawn.collect()))
    chosen = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []
    # Only texts that fill a range are cut by their ids; others go to one side as a whole.
    often = Counter(place for place, _ in chosen)
    return [(place, tie if often[place] > 1 else -1 << 63) for place, tie in chosen]
