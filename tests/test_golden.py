"""The hand-made fixture end to end: every expected value worked out by hand."""

from __future__ import annotations

import decimal

import pytest

from starmart.plans import audits, reports, star
from starmart.sources.csv import read_csv_sources
from tests.fixtures import write_fixture


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    paths = write_fixture(str(tmp_path_factory.mktemp("golden")))
    return read_csv_sources(spark, paths["flights"], paths["airlines"], paths["airports"])


@pytest.fixture(scope="module")
def loaded(sources):
    return star.loaded_flights(sources)


def test_dimension_ids_follow_file_order(sources):
    airlines = {r.IATA_CODE: r.airline_id for r in star.dim_airlines(sources.airlines).collect()}
    assert airlines == {"ZB": 1, "AB": 2, "MB": 3, "ZC": 4}
    airports = {r.IATA_CODE: r for r in star.dim_airports(sources.airports).collect()}
    assert {k: v.airport_id for k, v in airports.items()} == {"PXA": 1, "BXB": 2, "CXC": 3}
    assert airports["CXC"].LATITUDE == decimal.Decimal("61.12345679")
    assert airports["CXC"].AIRPORT == 'Charlie "North" Strip'
    assert airports["PXA"].AIRPORT == "Port Alpha, Intl"
    assert airports["BXB"].LATITUDE is None


def test_calendar(sources):
    rows = [(r.time_id, r.date.day, r.day_of_week, r.is_weekend)
            for r in star.dim_time(sources.flights).orderBy("time_id").collect()]
    assert rows == [(1, 2, 4, False), (2, 3, 5, True), (3, 4, 6, True), (4, 5, 0, False),
                    (5, 9, 4, False)]


def test_reject_counts_and_orphans(sources):
    r = audits.reject_counts(sources).first()
    assert (r.raw_rows, r.missing_measures, r.rejected_rows, r.loaded_rows) == (13, 3, 4, 6)
    o = audits.orphan_airport_audit(sources.flights, sources.airports).first()
    assert (o.orphan_origin, o.orphan_destination, o.orphan_records) == (2, 2, 3)


def test_profiles(sources):
    freq = [(r.airline_code, r.flights) for r in audits.airline_frequencies(sources.flights).collect()]
    assert freq == [("ZB", 6), ("AB", 3), ("MB", 1), ("QQ", 1), ("ZC", 1)]
    hist = audits.delay_histogram(sources.flights).collect()
    assert len(hist) == 120
    assert {r.bin: r.flights for r in hist if r.flights} == {0: 1, 29: 1, 30: 1, 31: 2, 34: 1,
                                                             40: 2, 119: 1}


def test_reports(loaded):
    assert [tuple(r) for r in reports.top_airlines_by_delay(loaded).collect()] == [
        ("Aurora Lines", 90.0), ("Zephyr Air", 40.0)]
    assert [tuple(r) for r in reports.top_airports_with_counts(loaded, min_flights=1).collect()] == [
        ("Bravo Field", 2, 86.5), ("Port Alpha, Intl", 4, 46.25)]
    assert [r.airport_name for r in reports.top_airports_by_delay(loaded, min_flights=2).collect()] == [
        "Port Alpha, Intl"]
    assert reports.top_airports_by_delay(loaded).count() == 0
    assert [(r.day_type, r.average_arrival_delay)
            for r in reports.weekday_weekend_delay(loaded).collect()] == [
        ("Weekday", 40.0), ("Weekend", 73.3333)]


def test_fact_rows(sources):
    rows = [tuple(r) for r in star.fact_flights(sources).orderBy("flight_id").collect()]
    assert rows == [
        (1, 2, 1, 1, 2, 10, 20, 100.0, 700, 0, 0),
        (2, 1, 1, 1, 3, -5, -60, 200.0, 1500, 0, 0),
        (3, 3, 4, 1, 2, 170, 180, 95.0, 700, 0, 0),
        (4, 4, 2, 2, 1, -2, -1, 90.5, 700, 0, 0),
        (5, 4, 2, 2, 1, 175, 181, 91.0, 700, 0, 0),
        (6, 2, 1, 1, 2, 10, 20, 100.0, 700, 0, 0),
    ]


def test_impossible_date_raises(spark, tmp_path):
    bad = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY," \
          "AIR_TIME,DISTANCE,CANCELLED,DIVERTED\n2015,2,30,ZB,PXA,BXB,1,1,1,1,0,0\n"
    paths = write_fixture(str(tmp_path), flights=bad)
    sources = read_csv_sources(spark, paths["flights"], paths["airlines"], paths["airports"])
    with pytest.raises(Exception, match="(?i)date|DATETIME"):
        star.dim_time(sources.flights).collect()


def test_missing_file_fails_before_any_job(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_csv_sources(spark, str(tmp_path / "nope.csv"), str(tmp_path / "a.csv"),
                         str(tmp_path / "b.csv"))


def test_collated_grouping_merges_case_and_accent_variants(spark):
    # made-up carriers: two spellings of one name, differing in case and accent
    from pyspark.sql import Row
    loaded = spark.createDataFrame([
        Row(airline_name="Compañía Air", ARRIVAL_DELAY=10),
        Row(airline_name="COMPANIA air", ARRIVAL_DELAY=20),
        Row(airline_name="Other ", ARRIVAL_DELAY=5),
    ])
    exact = reports.airline_delay_all(loaded.withColumn("DEPARTURE_DELAY", loaded.ARRIVAL_DELAY))
    assert exact.count() == 3
    folded = reports.top_airlines_by_delay(loaded, collation="UNICODE_CI_AI").collect()
    assert [tuple(r) for r in folded] == [("COMPANIA air", 15.0), ("Other ", 5.0)]
