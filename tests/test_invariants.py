"""Laws that tie the jobs together, on the odd tables (nulls, repeats, odd codes)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import catalog
from starmart.plans import star
from starmart.sources.tables import read_sources


@pytest.fixture(scope="module")
def rejects(spark, odd_dir):
    return catalog.reject_counts(spark, odd_dir).first()


def test_rows_are_loaded_or_rejected_once(rejects):
    assert rejects.raw_rows == rejects.missing_measures + rejects.rejected_rows + rejects.loaded_rows


def test_per_date_and_per_airport_counts_add_up(spark, odd_dir, rejects):
    daily = catalog.daily_flight_volume(spark, odd_dir).agg(
        F.sum("flights").alias("f"), F.sum("raw_flights").alias("r")).first()
    assert (daily.f, daily.r) == (rejects.loaded_rows, rejects.raw_rows)
    traffic = catalog.airport_traffic(spark, odd_dir).agg(
        F.sum("departures").alias("d"), F.sum("arrivals").alias("a")).first()
    assert traffic.d == traffic.a == rejects.loaded_rows
    assert catalog.dim_time(spark, odd_dir).count() == catalog.daily_flight_volume(spark, odd_dir).count()


def test_orphan_codes_add_up_to_the_audit(spark, odd_dir):
    audit = catalog.orphan_airport_audit(spark, odd_dir).first()
    per_role = {r.role: r.n for r in catalog.orphan_airport_codes(spark, odd_dir)
                .groupBy("role").agg(F.sum("flights").alias("n")).collect()}
    assert per_role == {"origin": audit.orphan_origin, "destination": audit.orphan_destination}
    by_month = catalog.orphan_records_by_month(spark, odd_dir).agg(F.sum("orphan_records")).first()[0]
    assert by_month == audit.orphan_records <= audit.orphan_origin + audit.orphan_destination


def test_frequencies_cover_every_coded_row(spark, odd_dir):
    flights = read_sources(spark, odd_dir).flights
    total = catalog.airline_frequencies(spark, odd_dir).agg(F.sum("flights")).first()[0]
    assert total == flights.where(F.col("AIRLINE").isNotNull()).count()


def test_fact_ids_are_dense_and_independent_of_layout(spark, odd_dir, rejects):
    sources = read_sources(spark, odd_dir)
    layouts = []
    for partitions in (1, 5, 13):
        rows = star.fact_flights(sources, partitions).collect()
        assert sorted(r.flight_id for r in rows) == list(range(1, rejects.loaded_rows + 1))
        layouts.append(sorted(tuple(r) for r in rows))
    assert layouts[0] == layouts[1] == layouts[2]


def test_reports_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in catalog.route_delays(spark, odd_dir).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
