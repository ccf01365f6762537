"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Links every neighbour of a node to the lowest among the node and its neighbours.

    ``pairs`` (node, other). The lowest number is aggregated before the join, so a node
    with very many neighbours is never gathered in one place.
    """
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    return pairs.join(lowest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its lowest node.

    Alternates two steps until nothing changes: link the higher neighbours of each node
    to its lowest neighbour, then do the same with the lower ones. Both keep the
    components intact and the number of links from growing, and the number of rounds
    grows with the logarithm of the longest path. Each round is written to the work
    folder, so a lost executor costs one round at most.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        high = _to_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        high = high.where("node <> other").distinct()
        low = _to_lowest(high)
        links = materialize(
            low.where("other <> lowest")
            .select(F.col("other").alias("a"), F.col("lowest").alias("b"))
            .union(low.select("node", "lowest"))
            .distinct(),
            "links",
        )
