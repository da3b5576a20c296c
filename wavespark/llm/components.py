"""Connected components of a graph given as a table of links, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavespark.llm.frames import stored
from wavespark.llm.groups import join_groups, part, parts_met


def _smallest(links: DataFrame, also_self: bool) -> DataFrame:
    """For each node a, the smallest of its neighbours b (and itself), and the parts of its links."""
    smallest = F.min("b")
    return links.groupBy("a").agg((F.least(smallest, F.col("a")) if also_self else smallest).alias("m"), parts_met())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another; a component is named by its smallest node.

    `links` has two columns of one comparable type; direction, repeats, loops
    and NULLs don't matter. Links are rewired in alternating rounds: first every
    node's larger neighbours, then its smaller ones, are tied to the smallest
    neighbour. The table never grows, and ends as one star per component after a
    number of rounds that grows with the logarithm of the longest path.
    """
    first, second = links.columns
    links = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    digest = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).select("*", part("b"))
        large = (
            join_groups(both, _smallest(both, also_self=True), ["a"])
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct()
            .select("*", part("b"))
        )
        low = _smallest(large, also_self=False)
        small = join_groups(large, low, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
        links = stored(small.where("a != b").distinct())
        now = tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == digest:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", F.col("b").alias("component")).distinct()
            )
        digest = now
