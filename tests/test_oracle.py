"""Every job with answer SQL gives DuckDB's answer, on clean and on odd data."""

from __future__ import annotations

import pytest

from starmart import catalog
from starmart.plans import audits, checks, repair, reports, star
from tests.oracle import assert_same

# (job, DuckDB answer SQL, whether row order is part of the answer)
CASES = {
    "dim_airlines": (catalog.dim_airlines, star.DIM_AIRLINES_SQL, False),
    "dim_airports": (catalog.dim_airports, star.DIM_AIRPORTS_SQL, False),
    "dim_time": (catalog.dim_time, star.DIM_TIME_SQL, False),
    "stage_flights": (catalog.stage_flights, star.STAGE_FLIGHTS_SQL, False),
    "resolve_flight_keys": (catalog.resolve_flight_keys, star.RESOLVE_FLIGHT_KEYS_SQL, False),
    "fact_flights": (catalog.fact_flights, star.FACT_FLIGHTS_SQL, False),
    "reject_counts": (catalog.reject_counts, audits.REJECT_COUNTS_SQL, False),
    "check_unique_keys": (catalog.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL, False),
    "check_not_null": (catalog.check_not_null, checks.CHECK_NOT_NULL_SQL, False),
    "check_foreign_keys": (catalog.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL, False),
    "check_domains": (catalog.check_domains, checks.CHECK_DOMAINS_SQL, False),
    "airline_frequencies": (catalog.airline_frequencies, audits.AIRLINE_FREQUENCIES_SQL, True),
    "arrival_delay_histogram": (catalog.arrival_delay_histogram,
                                audits.histogram_sql("ARRIVAL_DELAY"), True),
    "departure_delay_histogram": (catalog.departure_delay_histogram,
                                  audits.histogram_sql("DEPARTURE_DELAY"), True),
    "orphan_airport_audit": (catalog.orphan_airport_audit, audits.ORPHAN_AIRPORT_AUDIT_SQL, False),
    "orphan_airport_codes": (catalog.orphan_airport_codes, audits.ORPHAN_AIRPORT_CODES_SQL, False),
    "orphan_airline_codes": (catalog.orphan_airline_codes, audits.ORPHAN_AIRLINE_CODES_SQL, False),
    "orphan_records_by_month": (catalog.orphan_records_by_month,
                                audits.ORPHAN_RECORDS_BY_MONTH_SQL, False),
    "repeated_record_audit": (catalog.repeated_record_audit, audits.REPEATED_RECORD_AUDIT_SQL, False),
    "raw_cancellation_counts": (catalog.raw_cancellation_counts,
                                audits.RAW_CANCELLATION_COUNTS_SQL, False),
    "shared_carrier_names": (catalog.shared_carrier_names, audits.SHARED_CARRIER_NAMES_SQL, False),
    "daily_flight_volume": (catalog.daily_flight_volume, audits.DAILY_FLIGHT_VOLUME_SQL, False),
    "record_arrival_lag": (catalog.record_arrival_lag, audits.RECORD_ARRIVAL_LAG_SQL, False),
    "cancellation_reasons": (catalog.cancellation_reasons, audits.CANCELLATION_REASONS_SQL, False),
    "top_airlines_by_delay": (catalog.top_airlines_by_delay, reports.TOP_AIRLINES_BY_DELAY_SQL, True),
    "weekday_weekend_delay": (catalog.weekday_weekend_delay, reports.WEEKDAY_WEEKEND_DELAY_SQL, True),
    "airline_delay_all": (catalog.airline_delay_all, reports.AIRLINE_DELAY_ALL_SQL, False),
    "airport_delay_all": (catalog.airport_delay_all, reports.AIRPORT_DELAY_ALL_SQL, False),
    "destination_airport_delays": (catalog.destination_airport_delays,
                                   reports.DESTINATION_AIRPORT_DELAYS_SQL, False),
    "route_delays": (catalog.route_delays, reports.ROUTE_DELAYS_SQL, False),
    "busiest_routes": (catalog.busiest_routes, reports.BUSIEST_ROUTES_SQL, True),
    "monthly_airline_delay": (catalog.monthly_airline_delay, reports.MONTHLY_AIRLINE_DELAY_SQL, False),
    "day_of_week_delay": (catalog.day_of_week_delay, reports.DAY_OF_WEEK_DELAY_SQL, False),
    "airline_day_type_delay": (catalog.airline_day_type_delay,
                               reports.AIRLINE_DAY_TYPE_DELAY_SQL, False),
    "airline_origin_delay": (catalog.airline_origin_delay, reports.AIRLINE_ORIGIN_DELAY_SQL, False),
    "airport_traffic": (catalog.airport_traffic, reports.AIRPORT_TRAFFIC_SQL, False),
    "airline_delay_folded_names": (catalog.airline_delay_folded_names,
                                   reports.AIRLINE_DELAY_FOLDED_NAMES_SQL, False),
    "aircraft_delay_chains": (catalog.aircraft_delay_chains, audits.AIRCRAFT_DELAY_CHAINS_SQL, False),
    "orphan_airport_matches": (catalog.orphan_airport_matches, repair.ORPHAN_AIRPORT_MATCHES_SQL, False),
    "repaired_star_load": (catalog.repaired_star_load, repair.REPAIRED_FACT_SQL, False),
    "route_reachability": (catalog.route_reachability, reports.ROUTE_REACHABILITY_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, small_dir, odd_dir, name, which):
    job, sql, ordered = CASES[name]
    source_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, source_dir), source_dir, sql, ordered)


@pytest.mark.parametrize("min_flights", [0, 50, 200, 50_000])
def test_airport_reports_across_thresholds(spark, odd_dir, min_flights):
    loaded = catalog._loaded(spark, odd_dir)[1]
    assert_same(reports.top_airports_by_delay(loaded, min_flights), odd_dir,
                reports.top_airports_sql(min_flights, False), ordered=True)
    assert_same(reports.top_airports_with_counts(loaded, min_flights), odd_dir,
                reports.top_airports_sql(min_flights, True), ordered=True)
