"""Connected components of large graphs by joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each node of `links`, which has a and b; the component is its smallest id.

    Each round hangs a node and its larger neighbours onto the smallest neighbour, first from the
    larger side of each link, then from the smaller one, until every node hangs on the smallest of its
    component. The number of rounds grows with the logarithm of the longest path. Every round's links
    are checkpointed, so a lost executor costs one round.
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _hang(both, F.col("b") > F.col("a"))
        now = checkpoint(_hang(hung, F.lit(True)))
        if now.count() == links.count() and not now.join(links, ["a", "b"], "left_anti").take(1):
            break
        links = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _hang(links: DataFrame, moved) -> DataFrame:
    """Link the neighbours b of each a that `moved` selects, and a itself, to the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    hung = links.join(least, "a")
    neighbours = hung.where(moved).select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
    return neighbours.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
