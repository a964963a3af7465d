"""Measure expressions: presence, whole-minute truncation and rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(column: Column | str, floating: bool = True) -> Column:
    """Value is neither null nor (for floating columns) NaN.

    A plain ``isNotNull`` conjunct lets Catalyst push the filter into the
    Parquet scan and turn the lookups' outer joins into inner ones.
    """
    c = _col(column)
    return c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()


def whole_minutes(column: Column | str) -> Column:
    """Truncate toward zero to an int (-2.7 gives -2)."""
    return _col(column).cast(T.IntegerType())


def mean_4dp(column: Column | str) -> Column:
    """Mean of an integer column rounded to 4 decimals, half away from zero.

    Averaging a ``decimal(10,0)`` yields ``decimal(14,4)`` with exact
    half-up rounding, the way a relational database averages integers; the
    result is then returned as a double.
    """
    return F.avg(_col(column).cast(T.DecimalType(10, 0))).cast(T.DoubleType())


def ratio_4dp(total: Column | str, count: Column | str) -> Column:
    """``mean_4dp`` from a whole sum and a count; null if the count is 0."""
    n = _col(count)
    mean = _col(total).cast(T.DecimalType(20, 0)) / F.when(n != 0, n).cast(T.DecimalType(14, 0))
    return F.round(mean, 4).cast(T.DoubleType())
