"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_scratch


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    ``links`` holds (a, b). The minimum is aggregated before it is joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(low, "a")
    if larger_only:
        return joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = low.select("a", F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns a, b): the smallest node it reaches.

    Alternates two steps, one that ties larger neighbours to the smallest one around a node
    and one that ties smaller neighbours together, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Each round is checkpointed to the
    shared folder. Links of a node to itself are ignored; no links give no rows.
    """
    shared_scratch(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter(F.col("a") > F.col("b")).distinct().checkpoint())
    before = None
    while True:
        size = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size[0] == 0 or size == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())
        before = size
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = _to_smallest(both, larger_only=True).filter(F.col("a") > F.col("b")).distinct()
        links = _to_smallest(spread, larger_only=False).filter(F.col("a") > F.col("b")).distinct().checkpoint()
