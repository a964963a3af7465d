"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id that is not itself the smallest: (id, component).

    ``links`` has columns a and b.  Every round links each node's larger neighbours to
    its smallest one, then the smaller neighbours as well, until the graph consists of
    stars.  The rounds grow with the logarithm of the graph's size and never add links.
    Each round is stored, and the smallest neighbour of a node with many links is
    found before the shuffle.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        outward = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(outward.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).distinct(), "links")
