"""Mixing sources to target weights by Poisson replication.

Every source has a mean number of repetitions that brings its share of the text to
the target.  A document's own count is drawn by inverting the Poisson distribution of
that mean at a number hashed from its id, so any rerun repeats the same documents.
The copies are then dealt out and ordered by a hash, which shuffles the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import shuffle_partitions, stored, text_or_empty
from starmart.operators.joins import bounded_broadcast

# A larger mean is drawn as the sum of several draws of at most this mean, which
# keeps the tabulated distribution short and its first term far from underflow.
DRAW_MEAN = 8.0
DRAW_TERMS = 48     # the terms beyond have a total probability under 1e-20
UNIT = float(2**53)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     temperature: float = 0.5, size: float = 1.0) -> DataFrame:
    """Mean repetitions per source: (source, characters, rate).

    ``weights`` maps sources to target shares of the mixed text (any positive scale);
    sources it leaves out get none.  Without it a source's target is its share of the
    text raised to ``temperature``, which lifts small sources.  ``size`` is the mixed
    text's expected length over the input's.
    """
    spark = docs.sparkSession
    sizes = stored(docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty()).cast("double")).alias("characters")), "source-sizes")
    if weights is None:
        target = F.pow(F.col("characters"), F.lit(temperature))
        sizes = sizes.withColumn("target", target)
    else:
        given = spark.createDataFrame(list(weights.items()), "key string, target double")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("key")), "left").drop("key")
    total = sizes.agg(F.sum("characters").alias("all_characters"),
                      F.sum(F.when(F.col("characters") > 0, F.col("target"))).alias("all_targets"))
    rate = (F.col("target") / F.col("all_targets") * F.col("all_characters") * size
            / F.nullif(F.col("characters"), F.lit(0.0)))
    return sizes.join(F.broadcast(total)).select(
        "source", "characters", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(UNIT)


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events of a Poisson distribution."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(DRAW_TERMS)), start,
        lambda acc, k: F.struct(
            (acc["term"] * mean / k).alias("term"),
            F.concat(acc["sums"], F.array(
                F.element_at(acc["sums"], -1) + acc["term"] * mean / k)).alias("sums")),
        lambda acc: acc["sums"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                temperature: float = 0.5, size: float = 1.0, seed: int = 17,
                partitions: int | None = None) -> DataFrame:
    """Repeat and drop documents so that the sources reach their target weights.

    Returns the columns of ``docs`` plus ``copy`` (0, 1, ... per document; columns of
    that name are replaced), in an order shuffled over the whole corpus.  Rows that
    repeat a doc_id share one count.  A null source is a source of its own; a source
    without any text cannot reach a weight and is left out.
    """
    spark = docs.sparkSession
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1))
    rates = stored(repetition_rates(docs, weights, temperature, size).select(
        F.col("source").alias("rated_source"), draws.cast("int").alias("draws"),
        _cumulative(F.col("rate") / draws).alias("cumulative")), "source-rates")
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda acc, k: acc + F.size(F.filter(
            "cumulative", lambda p: p <= _uniform(F.lit(seed), F.col("row.doc_id"), k))))
    rows = docs.drop("copy").select(F.struct("*").alias("row"))     # its columns may have any names
    copies = (rows.join(bounded_broadcast(rates),
                        F.col("row.source").eqNullSafe(F.col("rated_source")))
              .withColumn("copies", count).where("copies > 0")
              .select("row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return (copies.repartition(partitions or shuffle_partitions(spark), place)
            .sortWithinPartitions(place))
