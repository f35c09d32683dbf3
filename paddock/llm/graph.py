"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Classes of the nodes that ``links`` (columns ``a``, ``b``) connect.

    Returns ``node`` and ``label``: nodes have equal labels exactly when links connect them.
    Nodes without a link to another node are absent, and so is everything for an empty table.

    Each step merges every node into the neighbour that comes first in a scattered order and
    contracts the links accordingly. A group around one node takes two steps, and the number of
    steps grows with the logarithm of the longest chain. No node's neighbours are gathered.
    """
    links = stored(_between(links), "links")
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("n"))
        merged = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", order("a"))["n"].alias("into")),
            "merged")
        steps.append(merged)
        links = stored(_between(
            links.join(merged.toDF("a", "a2"), "a").join(merged.toDF("b", "b2"), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    follow = lambda labels, step: (
        labels.join(step.toDF("label", "into"), "label", "left")
        .select("node", F.coalesce("into", "label").alias("label")))
    return stored(reduce(follow, steps[1:], steps[0].toDF("node", "label")), "labels")


def _between(links: DataFrame) -> DataFrame:
    """Links between different nodes, each once whatever its direction."""
    return (links.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
