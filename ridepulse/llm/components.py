"""Connected components of a graph given as links between ids.

Links are rewired in two alternating steps until every node links to the
smallest id it can reach: first each node's larger neighbours are linked to its
smallest one, then its smaller neighbours. The number of links never grows,
and few steps are needed even for long chains. A node with very many links is
only ever summed up, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import written


def _rewire(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upwards else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if upwards:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked id, the component being its smallest id.

    ``links`` has two integer columns ``a, b`` without nulls; direction,
    repeated links and links to oneself don't matter.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    seen = None
    while True:
        mark = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if mark == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = mark
        links = written(_rewire(_rewire(links, True), False), "links")
