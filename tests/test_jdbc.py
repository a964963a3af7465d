"""The database sink's write order, batching and failure handling, with a recording writer."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from starmart.plans.star import build_star
from starmart.sources import jdbc
from starmart.sources.tables import read_sources


@pytest.fixture
def recorded(monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.append((table, dict(properties or {}), url))
        if table == "boom":
            raise RuntimeError("connection reset")

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    return calls


def test_dimensions_first_fact_in_batches(spark, small_dir, recorded):
    star = build_star(read_sources(spark, small_dir))
    # connection settings come from the caller; these are made up for the test
    props = {"user": "loader", "password": "not-a-real-secret", "driver": "org.example.Driver"}
    written = jdbc.write_star_jdbc(star.tables(), "jdbc:example://db/flights", props)
    assert written == ["d_airlines", "d_airports", "d_time", "f_flights"]
    assert [c[0] for c in recorded] == written
    assert recorded[-1][1]["batchsize"] == "50000"
    assert all("batchsize" not in c[1] for c in recorded[:-1])
    assert all(c[1]["password"] == "not-a-real-secret" for c in recorded)


def test_failure_names_the_table_and_keeps_earlier_ones(spark, small_dir, recorded, monkeypatch):
    star = build_star(read_sources(spark, small_dir))
    tables = dict(star.tables())

    def failing(self, url, table, mode=None, properties=None):
        recorded.append((table, dict(properties or {}), url))
        if table == "d_time":
            raise RuntimeError("connection reset")

    monkeypatch.setattr(DataFrameWriter, "jdbc", failing)
    with pytest.raises(jdbc.DatabaseLoadError, match="d_time.*d_airlines.*d_airports"):
        jdbc.write_star_jdbc(tables, "jdbc:example://db/flights", {"user": "u"})
    assert [c[0] for c in recorded] == ["d_airlines", "d_airports", "d_time"]


def test_table_read_is_split_by_id_range(spark, monkeypatch):
    from pyspark.sql import DataFrameReader
    calls = []

    def fake_read(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append((table, column, lowerBound, upperBound, numPartitions))
        if table.startswith("(SELECT MIN"):
            return spark.createDataFrame([(1, 1000)], "lo long, hi long")
        return spark.range(3)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read)
    jdbc.read_table_jdbc(spark, "jdbc:example://db/flights", {"user": "u"}, "f_flights", partitions=4)
    assert calls[-1] == ("f_flights", "flight_id", 1, 1001, 4)
