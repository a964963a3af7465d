"""Profiles of raw columns: value frequencies and fixed-range histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.measures import present


def value_frequencies(df: DataFrame, column: str, value_name: str,
                      count_name: str = "flights") -> DataFrame:
    """Rows per distinct non-null value, busiest first, then by value.

    The grouping is a two-phase hash aggregate, so a value held by a third of
    all rows is combined inside each task before the shuffle.
    """
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias(value_name))
              .agg(F.count(F.lit(1)).alias(count_name))
              .orderBy(F.desc(count_name), F.asc(value_name)))


def histogram_bin(column: str, low: float, high: float, bins: int) -> Column:
    """The bin of a value among equal bins over [low, high]; null outside, for null and NaN.

    Bins are half-open except the last, which also holds ``high``.
    """
    value = F.col(column)
    place = F.floor((value - F.lit(low)) / F.lit((high - low) / bins))
    return F.when(present(value) & value.between(low, high),
                  F.least(place, F.lit(bins - 1)).cast(T.IntegerType()))


def histogram_counts(df: DataFrame, column: str, low: float, high: float, bins: int,
                     count_name: str = "flights") -> DataFrame:
    """Rows per non-empty bin of ``histogram_bin``; also runs over a stream."""
    return (df.select(histogram_bin(column, low, high, bins).alias("bin")).where("bin IS NOT NULL")
              .groupBy("bin").agg(F.count(F.lit(1)).cast(T.LongType()).alias(count_name)))


def all_bins(counts: DataFrame, low: float, high: float, bins: int,
             count_name: str = "flights") -> DataFrame:
    """Every bin with its bounds and count, empty ones with 0, from ``histogram_counts``."""
    width = (high - low) / bins
    numbers = counts.sparkSession.range(bins).select(F.col("id").cast(T.IntegerType()).alias("bin"))
    return (numbers.join(F.broadcast(counts), "bin", "left")
                   .select("bin",
                           (F.lit(low) + F.col("bin") * F.lit(width)).cast(T.DoubleType()).alias("bin_start"),
                           (F.lit(low) + (F.col("bin") + 1) * F.lit(width)).cast(T.DoubleType()).alias("bin_end"),
                           F.coalesce(F.col(count_name), F.lit(0)).cast(T.LongType()).alias(count_name))
                   .orderBy("bin"))


def fixed_histogram(df: DataFrame, column: str, low: float, high: float, bins: int,
                    count_name: str = "flights") -> DataFrame:
    """Histogram over [low, high] in ``bins`` equal bins; every bin is returned.

    Values outside the range, null or NaN are left out.
    """
    return all_bins(histogram_counts(df, column, low, high, bins, count_name), low, high, bins, count_name)
