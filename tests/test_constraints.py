"""Each constraint check catches its injected fault, and a faulty star is never stored."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import checks, load
from starmart.plans.star import Star, build_star
from starmart.sources.csv import read_csv_sources
from starmart.sources.store import path_exists
from tests.fixtures import write_fixture


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    paths = write_fixture(str(tmp_path_factory.mktemp("constraints")))
    return build_star(read_csv_sources(spark, paths["flights"], paths["airlines"], paths["airports"]))


def violations(frame) -> dict[tuple[str, str], int]:
    return {(r.table_name, r.column_name): r.violations for r in frame.collect()}


def replace(star: Star, **tables) -> Star:
    return Star(**{**star.tables(), **tables})


def test_clean_star_has_no_violations(clean):
    assert {r.violations for r in checks.all_checks(clean).collect()} == {0}
    assert checks.all_checks(clean).count() == 7 + 13 + 4 + 14
    assert len(violations(checks.check_unique_keys(clean))) == 7
    assert len(violations(checks.check_not_null(clean))) == 13
    assert len(violations(checks.check_foreign_keys(clean))) == 4
    assert len(violations(checks.check_domains(clean))) == 14


def test_repeated_fact_row_breaks_primary_key(clean):
    bad = replace(clean, f_flights=clean.f_flights.unionByName(clean.f_flights.where("flight_id = 3")))
    v = violations(checks.check_unique_keys(bad))
    assert v[("f_flights", "flight_id")] == 1
    assert sum(v.values()) == 1


def test_second_code_breaks_natural_key(clean):
    extra = clean.d_airlines.where("IATA_CODE = 'ZB'").withColumn("airline_id", F.lit(5))
    v = violations(checks.check_unique_keys(replace(clean, d_airlines=clean.d_airlines.unionByName(extra))))
    assert v[("d_airlines", "IATA_CODE")] == 1 and v[("d_airlines", "airline_id")] == 0


def test_blank_name_breaks_required_column(clean):
    bad = clean.d_airports.withColumn(
        "AIRPORT", F.when(F.col("IATA_CODE") == "BXB", F.lit(None)).otherwise(F.col("AIRPORT")))
    v = violations(checks.check_not_null(replace(clean, d_airports=bad)))
    assert v[("d_airports", "AIRPORT")] == 1 and sum(v.values()) == 1


def test_empty_string_is_not_null(clean):
    bad = clean.d_airports.withColumn("AIRPORT", F.lit(""))
    assert sum(violations(checks.check_not_null(replace(clean, d_airports=bad))).values()) == 0


def test_unknown_id_breaks_foreign_key(clean):
    bad = clean.f_flights.withColumn(
        "airline_id", F.when(F.col("flight_id") == 2, F.lit(99)).otherwise(F.col("airline_id")))
    v = violations(checks.check_foreign_keys(replace(clean, f_flights=bad)))
    assert v == {("f_flights", "time_id"): 0, ("f_flights", "airline_id"): 1,
                 ("f_flights", "origin_airport_id"): 0, ("f_flights", "destination_airport_id"): 0}


def test_domain_faults(clean):
    airports = (clean.d_airports
                .withColumn("STATE", F.when(F.col("IATA_CODE") == "PXA", F.lit("ABC")).otherwise(F.col("STATE")))
                .withColumn("LATITUDE", F.when(F.col("IATA_CODE") == "PXA", F.lit(1000.5))
                                         .when(F.col("IATA_CODE") == "CXC", F.lit(999.999999996))
                                         .otherwise(F.col("LATITUDE"))))
    fact = clean.f_flights.withColumn(
        "CANCELLED", F.when(F.col("flight_id") == 1, F.lit(200)).otherwise(F.col("CANCELLED")))
    v = violations(checks.check_domains(replace(clean, d_airports=airports, f_flights=fact)))
    assert v[("d_airports", "STATE")] == 1
    assert v[("d_airports", "LATITUDE")] == 2  # 1000.5, and 999.999999996 rounds to 1000
    assert v[("f_flights", "CANCELLED")] == 1
    assert sum(v.values()) == 4


def test_faulty_star_is_never_stored(clean, tmp_path):
    extra = clean.d_airlines.where("IATA_CODE = 'ZB'").withColumn("airline_id", F.lit(5))
    bad = replace(clean, d_airlines=clean.d_airlines.unionByName(extra))
    out = str(tmp_path / "star")
    with pytest.raises(checks.ConstraintViolation, match="d_airlines.IATA_CODE"):
        load.refresh(bad, out)
    assert not os.path.exists(out)
    assert not path_exists(clean.d_airlines.sparkSession, out)


def test_whole_job_on_faulty_sources_writes_nothing(spark, tmp_path):
    from starmart.plans import job
    # made-up lookup with one carrier code listed twice, which breaks its natural key
    (tmp_path / "src").mkdir()
    paths = write_fixture(str(tmp_path / "src"))
    with open(paths["airlines"], "a", encoding="utf-8") as fh:
        fh.write("ZB,Zephyr Again\n")
    sources = read_csv_sources(spark, paths["flights"], paths["airlines"], paths["airports"])
    out = str(tmp_path / "star")
    with pytest.raises(checks.ConstraintViolation, match="d_airlines.IATA_CODE"):
        job.run(spark, sources, out, "refresh")
    assert not os.path.exists(out)
