"""Reachability and ranks over a directed graph held as an edge frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.operators.keys import positional_id
from starmart.session import checkpoint_root

# Steps of the rank iteration that share one plan before the ranks are stored.
STEPS = 5


def reach_summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per node with an outgoing edge: nodes reachable and the largest shortest hop count.

    Every node holds the nodes reached so far as bitmaps, itself included.  A round
    merges in the bitmaps of its direct successors, so after round k a node knows
    everything within k hops, and the last round in which its bitmaps grew gives
    ``max_hops`` (null if it reaches no other node).  Rounds are checkpointed; the search
    ends with the first one that changes nothing.  Numbering the nodes takes one task, so
    use this on graphs whose node set is bounded, such as airports.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        "a is not null and b is not null").distinct().checkpoint()
    nodes = positional_id(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
                          "number", ["node"])
    reached = nodes.groupBy("node", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")).select(
        "node", "bucket", "bits", F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("hops"))
    hops, grown = 0, True
    while grown:
        hops += 1
        successors = links.join(reached, F.col("b") == F.col("node")).select(
            F.col("a").alias("node"), "bucket", "bits", F.lit(0).cast("bigint").alias("size"),
            F.lit(0).alias("hops"))
        merged = reached.union(successors).groupBy("node", "bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.max("size").alias("before"),
            F.max("hops").alias("hops"))
        size = F.bitmap_count("bits")
        reached = merged.select(
            "node", "bucket", "bits", size.alias("size"),
            F.when(size > F.col("before"), F.lit(hops)).otherwise(F.col("hops")).alias("hops")
        ).checkpoint()
        grown = not reached.where(F.col("hops") == hops).isEmpty()
    origins = links.select(F.col("a").alias("node")).distinct()
    return reached.join(origins, "node", "left_semi").groupBy("node").agg(
        (F.sum("size") - 1).alias("reachable"),
        F.nullif(F.max("hops"), F.lit(0)).alias("max_hops"))


def link_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Rank nodes by the rank of the nodes that link to them: (node, rank), summing to 1.

    ``links`` has columns src, dst and weight; a node passes ``damping`` of its rank on,
    split by weight, and the rest is spread over all nodes evenly, as is everything from
    nodes without links.  Spreading evenly only scales the solution, so the iteration
    leaves it out and the ranks are scaled at the end.  It stops once no rank changes by
    more than ``tolerance`` of itself.
    """
    checkpoint_root(links.sparkSession)
    weights = links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    totals = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = weights.join(totals, "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    base = shares.select(F.explode(F.array("src", "dst")).alias("node")).distinct().select(
        "node", F.lit(1 - damping).alias("rank")).checkpoint()
    shares = bounded_broadcast(shares)
    ranks, change = base.withColumn("rank", F.lit(1.0)), 1.0
    while change > tolerance:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(STEPS):
            passed = ranks.join(shares, F.col("node") == F.col("src")).select(
                F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = base.union(passed).groupBy("node").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        change = ranks.join(before, "node").agg(
            F.max(F.abs(1 - F.col("before") / F.col("rank")))).first()[0] or 0.0
    total = ranks.agg(F.sum("rank").alias("total"))
    return ranks.join(F.broadcast(total)).select("node", (F.col("rank") / F.col("total")).alias("rank"))
