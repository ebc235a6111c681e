"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Every round replaces the edges by stars: each node hands its larger, then
    its smaller neighbours to the smallest node it knows.  Paths shorten by a
    constant factor, so the rounds grow with the logarithm of the longest
    path.  The loop ends when a round changes no edge; two numbers per round
    reach Spark's driver.  Edges with a NULL end and loops are ignored.
    """
    links = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    )
    links = links.distinct().checkpoint()
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Number of edges and an order-free checksum of them."""
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    row = links.agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum")).first()
    return row["n"], row["checksum"]


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("_min")).select("u", F.least("u", "_min").alias("_min"))
    larger = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return larger.select(F.col("v").alias("u"), F.col("_min").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("_min"))
    others = links.join(smallest, "u").where(F.col("v") != F.col("_min"))
    return smallest.select("u", F.col("_min").alias("v")).unionByName(
        others.select(F.col("v").alias("u"), F.col("_min").alias("v"))
    ).distinct()
