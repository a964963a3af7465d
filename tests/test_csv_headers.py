"""Flight CSV files: columns in different orders, and lines numbered across many splits."""

from __future__ import annotations

import pytest

from starmart import schemas
from starmart.sources.csv import MissingColumns, read_flights_csv


def _write(folder, name: str, columns: list[str], values: dict) -> None:
    (folder / name).write_text(",".join(columns) + "\n"
                               + ",".join(str(values.get(c, 1)) for c in columns) + "\n")


@pytest.mark.parametrize("numbered", [True, False])
def test_each_file_is_read_by_its_own_header(spark, tmp_path, numbered):
    columns = [f.name for f in schemas.FLIGHTS_SOURCE.fields if numbered or f.name != "ROW_NUM"]
    values = {"ORIGIN_AIRPORT": "AAA", "DESTINATION_AIRPORT": "BBB", "DEPARTURE_DELAY": 5,
              "ARRIVAL_DELAY": 7, "RECEIVED_AT": "2015-01-02 00:00:00", "ROW_NUM": 1}
    _write(tmp_path, "a b.csv", columns, values)
    _write(tmp_path, "c.csv", columns[::-1], values | {"ROW_NUM": 2})
    rows = read_flights_csv(spark, str(tmp_path)).orderBy("ROW_NUM").collect()
    assert [(r.ROW_NUM, r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT, r.DEPARTURE_DELAY, r.ARRIVAL_DELAY)
            for r in rows] == [(1, "AAA", "BBB", 5, 7), (2, "AAA", "BBB", 5, 7)]


def test_a_file_without_a_needed_column_is_refused(spark, tmp_path):
    columns = [f.name for f in schemas.FLIGHTS_SOURCE.fields]
    _write(tmp_path, "a.csv", columns, {})
    _write(tmp_path, "b.csv", columns[:-1], {})
    with pytest.raises(MissingColumns):
        read_flights_csv(spark, str(tmp_path))


def test_lines_are_numbered_without_moving_them(spark, tmp_path):
    columns = [f.name for f in schemas.FLIGHTS_SOURCE.fields if f.name != "ROW_NUM"]
    number = 0
    for name, lines in (("a.csv", 900), ("b.csv", 1), ("c.csv", 0), ("d.csv", 400)):
        rows = [",".join("1" if c != "DISTANCE" else str(number + i + 1) for c in columns) for i in range(lines)]
        (tmp_path / name).write_text("\n".join([",".join(columns), *rows]) + "\n")
        number += lines
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        flights = read_flights_csv(spark, str(tmp_path))
        assert flights.rdd.getNumPartitions() > 5
        assert [(r.ROW_NUM, r.DISTANCE) for r in flights.orderBy("ROW_NUM").collect()] == [
            (i, i) for i in range(1, number + 1)]
        plan = flights._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" in plan and "Exchange hash" not in plan and "Exchange range" not in plan
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        with pytest.raises(Exception, match="split anew"):
            flights.where("DISTANCE > 0").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
