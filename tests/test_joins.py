"""Lookups: exact matching, and a broadcast only within a checked size."""

from __future__ import annotations

import pytest

from starmart.operators.joins import lookup


@pytest.fixture
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _frames(spark):
    fact = spark.createDataFrame(
        [("AA", 1), ("aa", 2), ("AA ", 3), (None, 4), ("BB", 5), ("ZZ", 6)], "code string, v int")
    dim = spark.createDataFrame([(f"{c}{d}", i) for i, (c, d) in enumerate(
        [(a, b) for a in "ABCDEFGHIJ" for b in "ABCDEFGHIJ"], start=1)], "key string, id int")
    return fact, dim


def test_exact_matching_and_misses(spark):
    fact, dim = _frames(spark)
    got = {r.v: r.id for r in lookup(fact, dim, "code", "key", {"id": "id"}, "left").collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None, 5: 12, 6: None}
    inner = sorted(r.v for r in lookup(fact, dim, "code", "key", {"id": "id"}, "inner").collect())
    assert inner == [1, 5]


def test_checked_broadcast_within_the_bound(spark, no_auto_broadcast, capsys):
    fact, dim = _frames(spark)
    joined = lookup(fact, dim, "code", "key", {"id": "id"}, "left", checked=True, max_rows=100)
    assert "BroadcastHashJoin" in _plan(joined, capsys)


def test_shuffle_join_beyond_the_bound(spark, no_auto_broadcast, capsys):
    fact, dim = _frames(spark)
    joined = lookup(fact, dim, "code", "key", {"id": "id"}, "left", checked=True, max_rows=99)
    text = _plan(joined, capsys)
    assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text
    got = {r.v: r.id for r in joined.collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None, 5: 12, 6: None}
