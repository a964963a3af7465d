"""Surrogate keys: positional ids for small dimensions and a distributed running id."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def positional_id(df: DataFrame, name: str, order_by: list[str]) -> DataFrame:
    """Number rows 1..n in ``order_by`` order (ties broken by the other columns).

    Uses a single global window, so only call it on a dimension whose size is
    bounded (a lookup list or a calendar), never on the fact.
    """
    tie_break = [c for c in df.columns if c not in order_by]
    window = Window.orderBy(*order_by, *tie_break)
    return df.withColumn(name, F.row_number().over(window).cast(T.IntegerType()))


def running_id(df: DataFrame, name: str, order_by: list[str],
               partitions: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Number all rows 1..n in ``order_by`` order without a single-task window.

    Rows with equal order keys get consecutive numbers in an unspecified (but
    repeatable) order.  With one integral order column the numbering needs no
    extra write (``range_running_id``; ``bounds_from`` may name a cheaper frame
    with a similar key distribution to sample range bounds from); otherwise the
    ranged rows are checkpointed once (``checkpointed_running_id``).
    """
    n_ranges = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, _INTEGRAL):
        return range_running_id(df, name, order_by[0], n_ranges, bounds_from=bounds_from)
    return checkpointed_running_id(df, name, order_by, n_ranges)


def _range_splits(quantiles: list[float]) -> tuple[list[float], dict[float, int]]:
    """Bucket splits from sampled quantiles, and the values to spread over sub-buckets.

    A value the quantiles repeat holds at least about one range's share of all
    rows.  It gets a bucket of its own, [v, v + 1), whose rows all share the
    key, so they can be spread over as many sub-buckets as the value repeats.
    """
    repeats = Counter(quantiles)
    heavy = {v: c for v, c in repeats.items() if c > 1 and v + 1 > v}
    points = set(repeats) | {v + 1 for v in heavy}
    return [float("-inf"), *sorted(points), float("inf")], heavy


def range_running_id(df: DataFrame, name: str, key: str, ranges: int,
                     relative_error: float | None = None,
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Running id over one integral column, in one shuffle and no extra write.

    1. Range bounds: ``approxQuantile`` of ``key`` (``ranges - 1`` values to
       the driver), from ``df`` or from ``bounds_from``.  The bounds only
       balance the work; correctness does not depend on their accuracy.
    2. Every row gets a bucket by binary search over the bounds (a
       deterministic function of its key, so separate passes agree), plus a
       sub-bucket: 0, or for a heavy value's own bucket its scan position
       hashed over that value's sub-buckets.  A key shared by a third of all
       rows is therefore spread over about a third of the ranges.
    3. Rows per (bucket, sub-bucket) are counted with map-side combining; the
       running sum of these counts (at most about ``2 * ranges`` rows, so the
       broadcast is bounded) gives each group's offset.
    4. A window clustered on (bucket, sub-bucket) numbers the rows of each
       group by (key, scan position): the only shuffle of the rows.
    """
    seq, kd, b, s = "__rid_seq", "__rid_kd", "__rid_b", "__rid_s"
    err = relative_error if relative_error is not None else 1.0 / (10 * max(ranges, 1))
    sample = (bounds_from if bounds_from is not None else df).select(key)
    quantiles = sample.approxQuantile(key, [i / ranges for i in range(1, ranges)], err) if ranges > 1 else []
    splits, heavy = _range_splits(quantiles)
    keyed = df.withColumn(seq, F.monotonically_increasing_id())
    if len(splits) > 2:
        bucketizer = Bucketizer(splits=splits, inputCol=kd, outputCol=b, handleInvalid="keep")
        keyed = bucketizer.transform(keyed.withColumn(kd, F.col(key).cast(T.DoubleType()))).drop(kd)
    else:
        keyed = keyed.withColumn(b, F.lit(0.0))
    bucket = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.col(b).cast(T.IntegerType()))
    if heavy:
        fan_out = F.create_map(*[x for v, c in heavy.items()
                                 for x in (F.lit(splits.index(v)), F.lit(c))])
        width = F.coalesce(F.try_element_at(fan_out, bucket), F.lit(1))
        sub = F.pmod(F.xxhash64(F.col(seq)), width.cast(T.LongType())).cast(T.IntegerType())
    else:
        sub = F.lit(0)
    grouped = keyed.withColumn(b, bucket).withColumn(s, sub)

    counts = grouped.groupBy(b, s).agg(F.count(F.lit(1)).alias("__rid_n"))
    offsets = counts.select(
        b, s, (F.sum("__rid_n").over(Window.orderBy(b, s)) - F.col("__rid_n")).alias("__rid_offset"))
    within = Window.partitionBy(b, s).orderBy(F.col(key).asc_nulls_first(), F.col(seq))
    numbered = (grouped.withColumn("__rid_rn", F.row_number().over(within))
                       .join(F.broadcast(offsets), [b, s], "inner"))
    return (numbered.withColumn(name, (F.col("__rid_offset") + F.col("__rid_rn")).cast(T.LongType()))
                    .drop(seq, b, s, "__rid_rn", "__rid_offset"))


def checkpointed_running_id(df: DataFrame, name: str, order_by: list[str],
                            ranges: int) -> DataFrame:
    """Running id over any order columns, through one checkpoint of the ranged rows.

    Rows get a unique tie-breaker from their scan position, are range-partitioned
    on (order keys, tie-breaker) and sorted within each range.  A row's number is
    its index within its range plus the number of rows in all earlier ranges
    (one row per range, so the broadcast is bounded by ``ranges``).  Spark
    samples range bounds afresh for every plan holding the exchange, so the
    ranged rows are checkpointed (reliably, in the shared checkpoint folder)
    and both the counts and the positions are read from that one copy.
    """
    spark = df.sparkSession
    seq, pos, part, offset = "__rid_seq", "__rid_pos", "__rid_part", "__rid_offset"
    ranged = (df.withColumn(seq, F.monotonically_increasing_id())
                .repartitionByRange(ranges, *order_by, seq)
                .sortWithinPartitions(*order_by, seq)
                .withColumn(pos, F.monotonically_increasing_id())
                .withColumn(part, F.shiftright(F.col(pos), _PART_BITS)))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("__rid_n"))
    offsets = counts.select(
        part, (F.sum("__rid_n").over(Window.orderBy(part)) - F.col("__rid_n")).alias(offset))
    index = F.col(pos).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    numbered = ranged.join(F.broadcast(offsets), part, "inner")
    return (numbered.withColumn(name, (F.col(offset) + index + F.lit(1)).cast(T.LongType()))
                    .drop(seq, pos, part, offset))
