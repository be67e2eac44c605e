"""Connected components of a graph given by its links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.staging import staged


def _towards_least(pairs: DataFrame, keep: str) -> DataFrame:
    """Link every neighbour that passes ``keep`` to the least node of the neighbourhood."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return pairs.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b")), least


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the least node reachable) for every node of ``links``, whose columns are ``a`` and ``b``.

    Each round links neighbours to the least node around them, first larger ones, then smaller ones,
    until every component is a star.  Minima are combined before the shuffle, and links of a node
    with many neighbours are joined, never gathered.  Self-links only name a node.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    nodes = links.where("a = b").select("a")
    links = staged(links.where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger, _ = _towards_least(both, "b > a")
        larger = larger.where("a <> b").distinct()
        smaller, least = _towards_least(larger, "b <> least")
        links = staged(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
