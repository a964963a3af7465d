"""The distributed running id equals a single-task row_number, whatever the layout."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import (_range_splits, checkpointed_running_id, positional_id,
                                     running_id)


def _numbered(df, partitions):
    rows = running_id(df, "rid", ["k"], partitions).collect()
    return sorted((r.rid, r.k) for r in rows)


@pytest.mark.parametrize("partitions", [1, 3, 7])
@pytest.mark.parametrize("input_parts", [1, 5])
def test_matches_row_number_with_a_hot_key(spark, partitions, input_parts):
    # one key holds a third of the rows, plus nulls-free ordinary keys with gaps
    base = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") * 7).alias("k"))
    df = base.repartition(input_parts)
    got = _numbered(df, partitions)
    assert [rid for rid, _ in got] == list(range(1, 3001))
    keys = [k for _, k in got]
    assert keys == sorted(keys)
    want = sorted((r.rid, r.k) for r in df.select(
        "k", F.row_number().over(Window.orderBy("k")).alias("rid")).collect())
    assert [k for _, k in got] == [k for _, k in want]


def test_empty_frame(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert running_id(df, "rid", ["k"], 4).count() == 0


def test_positional_id_breaks_ties_by_other_columns(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (1, "a")], "pos int, v string")
    rows = positional_id(df, "id", ["pos"]).orderBy("id").collect()
    assert [(r.id, r.pos, r.v) for r in rows] == [(1, 1, "a"), (2, 1, "z"), (3, 2, "b")]


@pytest.mark.parametrize("partitions", [1, 4])
def test_checkpointed_numbering_over_two_columns(spark, partitions):
    df = spark.range(500).select((F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"))
    rows = checkpointed_running_id(df, "rid", ["a", "b"], partitions).collect()
    got = sorted((r.rid, r.a, r.b) for r in rows)
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(a, b) for _, a, b in got] == sorted((a, b) for _, a, b in got)


def test_null_keys_come_first(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (None,), (2,)], "k long")
    got = sorted((r.rid, r.k) for r in running_id(df, "rid", ["k"], 3).collect())
    assert [k for _, k in got] == [None, None, 1, 2, 3]


def test_repeated_quantiles_get_their_own_spread_bucket():
    splits, heavy = _range_splits([10.0, 500.0, 500.0, 500.0, 900.0])
    assert splits == [float("-inf"), 10.0, 500.0, 501.0, 900.0, float("inf")]
    assert heavy == {500.0: 3}


def test_hot_key_is_spread_over_several_tasks(spark):
    base = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") * 7).alias("k"))
    numbered = running_id(base, "rid", ["k"], 6)
    per_task = numbered.where("k = 500").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) >= 2


def test_keys_beyond_double_precision(spark):
    # keys above 2**53 share doubles; buckets stay ordered, so numbering stays exact
    base = 2 ** 60
    rows = [(base + 3 * (i % 500),) for i in range(2000)] + [(base + 1,)] * 700
    df = spark.createDataFrame(rows, "k long").repartition(4)
    got = sorted((r.rid, r.k) for r in running_id(df, "rid", ["k"], 6).collect())
    assert [rid for rid, _ in got] == list(range(1, len(rows) + 1))
    assert [k for _, k in got] == sorted(k for (k,) in rows)
