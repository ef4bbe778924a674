"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import staged


def _attached(links: DataFrame) -> DataFrame:
    """Attach the neighbours of every node ``a`` to the least node it is linked with."""
    least = staged(
        links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")), "least-neighbours"
    )
    return links.join(least, F.col("a") == F.col("node")).select(
        "a", "b", F.least("a", "least").alias("root")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long).

    ``root`` is the least node that can be reached. Each round contracts the graph
    twice: nodes hand their larger neighbours, then their smaller ones, to the
    least node they know. The links end up as stars around the roots after a
    number of rounds that grows with the logarithm of the graph's size. Links are
    never gathered; every round works on a written table.
    """
    stars = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = both.agg(F.count_distinct("a")).first()[0]
    # Links are stars around roots when every node but the roots has one link and
    # none of these nodes is a root: only then do links and roots add up to the nodes.
    while sum(stars.agg(F.count("*"), F.count_distinct("b")).first()) != nodes:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _attached(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = staged(larger.distinct(), "links")
        smaller = _attached(larger)
        moved = smaller.select(F.col("b").alias("a"), F.col("root").alias("b"))
        own = smaller.select("a", F.col("root").alias("b"))
        stars = staged(moved.unionByName(own).where("a <> b").distinct(), "links")
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
