"""Property tests of the core column logic against brute force computed here."""

from __future__ import annotations

import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.measures import mean_4dp
from starmart.operators.profile import fixed_histogram

values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([-60.0, 180.0, -60.25, 180.25, 179.75, -58.0, 0.0]),
    st.integers(-100, 250).map(float),
    st.floats(-80, 200, allow_nan=False).map(lambda x: round(x * 4) / 4),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(values, max_size=40))
def test_histogram_matches_brute_force(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = {r.bin: r.flights for r in fixed_histogram(df, "v", -60.0, 180.0, 120).collect()}
    want = {b: 0 for b in range(120)}
    for x in xs:
        if x is None or math.isnan(x) or not -60 <= x <= 180:
            continue
        want[min(int((x + 60) // 2), 119)] += 1
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-500, 2000), min_size=1, max_size=30))
def test_mean_rounds_half_away_from_zero(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v int")
    got = df.agg(mean_4dp("v").alias("m")).first().m
    exact = decimal.Decimal(sum(xs)) / decimal.Decimal(len(xs))
    want = float(exact.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP))
    assert got == want


def test_truncation_and_ties(spark):
    df = spark.createDataFrame([(-2.7,), (-1.5,), (1.5,), (2.7,)], "v double")
    assert [r.t for r in df.select(F.col("v").cast("int").alias("t")).collect()] == [-2, -1, 1, 2]
    ties = spark.createDataFrame([(1,), (2,)] + [(0,)] * 6, "v int")  # mean 0.375 exactly
    assert ties.agg(mean_4dp("v").alias("m")).first().m == 0.375
    neg = spark.createDataFrame([(-1,)] + [(0,)] * 15999, "v int")  # -0.0000625
    assert neg.agg(mean_4dp("v").alias("m")).first().m == -0.0001
