"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    ``links`` has two long columns, ``a`` and ``b``, in any direction, with repeats and self-links
    allowed; links with a null end are ignored. Nodes without a link to another node are not
    returned. An empty table gives an empty table.

    Works by contraction: in each round every node merges into the neighbour with the smallest
    hash (or stays, if its own is smaller), and links are renamed to what their ends merged into.
    Hashes act as fresh random priorities, so the graph shrinks by a constant factor a round and
    long chains need only logarithmically many. xxhash64 maps longs one to one, so the hash itself
    serves as the name of the merged node. A node with very many links only ever meets an
    aggregation with map-side combining and joins that adaptive execution can split.
    """
    rounds: list[DataFrame] = []
    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = written(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.xxhash64("b")).alias("best"))
            .select("node", F.least("best", F.xxhash64("node")).alias("into")),
            "merged",
        )
        rounds.append(merged)
        renamed = (
            links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("into_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("into_b")), "b")
            .where("into_a <> into_b")
        )
        links = written(
            renamed.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(found: DataFrame, step: tuple[int, DataFrame]) -> DataFrame:
        level, merged = step
        nxt = merged.select(F.col("node").alias("name"), F.col("into").alias("next"))
        return found.join(nxt, "name", "left").select(
            "node",
            F.coalesce("next", "name").alias("name"),
            F.when(F.col("next").isNotNull(), level).otherwise(F.col("level")).alias("level"),
        )

    first = rounds[0].select("node", F.col("into").alias("name"), F.lit(0).alias("level"))
    found = reduce(follow, enumerate(rounds[1:], 1), first)
    if len(rounds) > 1:
        found = written(found, "found")
    smallest = written(found.groupBy("level", "name").agg(F.min("node").alias("component")), "smallest")
    return found.join(smallest, ["level", "name"]).select("node", "component")
