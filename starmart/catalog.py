"""Named jobs, each a function of (spark, source_dir) returning a DataFrame.

``source_dir`` holds the raw sources as ``flights.parquet``, ``airlines.parquet``
and ``airports.parquet``.  Jobs that store tables write under a new folder in
the shared checkpoint folder (``spark.checkpoint.dir``) and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import link_ranks, reach_summary
from starmart.plans import audits, checks, history, job, load, repair, reports, star
from starmart.plans.model import train_and_evaluate
from starmart.session import scratch_dir
from starmart.sources.store import read_star, read_stored
from starmart.sources.tables import read_sources, read_table
from starmart.streaming import flights as streams


def _loaded(spark: SparkSession, source_dir: str):
    """The sources and their loaded flights."""
    sources = read_sources(spark, source_dir)
    return sources, star.loaded_flights(sources)


# ------------------------------------------------------------ the star itself

def dim_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier dimension, ids in lookup file order."""
    return star.dim_airlines(read_table(spark, source_dir, "airlines"))


def dim_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport dimension, ids in lookup file order, fixed-point coordinates."""
    return star.dim_airports(read_table(spark, source_dir, "airports"))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the dates present in the raw flights."""
    return star.dim_time(read_table(spark, source_dir, "flights"))


def stage_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw flights projected and filtered to rows with both delays and air time."""
    return star.stage_flights(read_table(spark, source_dir, "flights"))


def resolve_flight_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged flights with dimension ids in place of date and codes (null on a miss)."""
    sources = read_sources(spark, source_dir)
    return star.resolve_flight_keys(star.stage_flights(sources.flights),
                                    star.calendar(sources.flights),
                                    star.airline_rows(sources.airlines),
                                    star.airport_rows(sources.airports))


def fact_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table with a running flight id in source order."""
    return star.fact_flights(read_sources(spark, source_dir))


# ------------------------------------------------------------ checks

def _built_star(spark: SparkSession, source_dir: str, numbered: bool = True) -> star.Star:
    """The star built from the sources, before storage casts."""
    return star.build_star(read_sources(spark, source_dir), numbered=numbered)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key uniqueness violations of the star built from the sources."""
    return checks.check_unique_keys(_built_star(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required-column violations of the star built from the sources."""
    return checks.check_not_null(_built_star(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact-key reference violations of the star built from the sources."""
    return checks.check_foreign_keys(_built_star(spark, source_dir, numbered=False))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and range violations of the star built from the sources."""
    return checks.check_domains(_built_star(spark, source_dir, numbered=False))


# ------------------------------------------------------------ profiles and audits

def airline_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per carrier code as delivered, busiest first: the raw profile before any cleaning."""
    return audits.airline_frequencies(read_table(spark, source_dir, "flights"))


def arrival_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """120 two-minute bins of raw arrival delay over [-60, 180]; empty bins count 0."""
    return audits.delay_histogram(read_table(spark, source_dir, "flights"), "ARRIVAL_DELAY")


def departure_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """120 two-minute bins of raw departure delay over [-60, 180]; empty bins count 0."""
    return audits.delay_histogram(read_table(spark, source_dir, "flights"), "DEPARTURE_DELAY")


def reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, rows lacking a delay or air time, rows rejected for keys or gaps, loaded rows."""
    return audits.reject_counts(read_sources(spark, source_dir))


def orphan_airport_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose origin, destination or either airport code names no lookup airport."""
    s = read_sources(spark, source_dir)
    return audits.orphan_airport_audit(s.flights, s.airports)


def orphan_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unmatched airport code per role (origin, destination) with its row count."""
    s = read_sources(spark, source_dir)
    return audits.orphan_airport_codes(s.flights, s.airports)


def orphan_airline_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier code that names no lookup carrier (null included) with its row count."""
    s = read_sources(spark, source_dir)
    return audits.orphan_airline_codes(s.flights, s.airlines)


def orphan_records_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows and rows with an unmatched airport code per flight year and month."""
    s = read_sources(spark, source_dir)
    return audits.orphan_records_by_month(s.flights, s.airports)


def repeated_record_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated raw rows; flight records sharing ROW_NUM are identical copies."""
    return audits.repeated_record_audit(read_table(spark, source_dir, "flights"), "ROW_NUM")


def raw_cancellation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw carrier code: rows, cancelled rows and diverted rows, before cleaning."""
    return audits.raw_cancellation_counts(read_table(spark, source_dir, "flights"))


def shared_carrier_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier names used by several codes, which name-grouped reports merge."""
    return audits.shared_carrier_names(read_table(spark, source_dir, "airlines"))


def approx_distinct_tails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw carrier code: exact rows and an estimate (HyperLogLog++) of distinct aircraft."""
    return audits.approx_distinct_tails(read_table(spark, source_dir, "flights"))


def record_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flight month: records arriving more than 1, 7 and 30 days late, and the longest lag."""
    return audits.record_arrival_lag(read_table(spark, source_dir, "flights"))


def cancellation_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled raw rows per carrier code and reason."""
    return audits.cancellation_reasons(read_table(spark, source_dir, "flights"))


def daily_flight_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar date: its time_id, raw rows and loaded flights (0 when all were rejected)."""
    return audits.daily_flight_volume(read_sources(spark, source_dir))


# ------------------------------------------------------------ reports

def top_airlines_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten carrier names with the highest mean arrival delay over loaded flights."""
    return reports.top_airlines_by_delay(_loaded(spark, source_dir)[1])


def top_airports_by_delay(spark: SparkSession, source_dir: str,
                          min_flights: int = reports.DEFAULT_MIN_FLIGHTS) -> DataFrame:
    """The ten origin airports above ``min_flights`` departures with the highest mean departure delay."""
    return reports.top_airports_by_delay(_loaded(spark, source_dir)[1], min_flights)


def top_airports_with_counts(spark: SparkSession, source_dir: str,
                             min_flights: int = reports.DEFAULT_MIN_FLIGHTS) -> DataFrame:
    """``top_airports_by_delay`` with each airport's number of loaded departures."""
    return reports.top_airports_with_counts(_loaded(spark, source_dir)[1], min_flights)


def weekday_weekend_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay on weekdays against weekends."""
    return reports.weekday_weekend_delay(_loaded(spark, source_dir)[1])


def airline_delay_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every carrier name: loaded flights and mean arrival and departure delay."""
    return reports.airline_delay_all(_loaded(spark, source_dir)[1])


def airport_delay_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every origin airport name: loaded departures and mean departure delay."""
    return reports.airport_delay_all(_loaded(spark, source_dir)[1])


def destination_airport_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per destination airport: loaded arrivals and mean arrival delay."""
    return reports.destination_airport_delays(_loaded(spark, source_dir)[1])


def route_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per directed route: loaded flights, mean distance and mean arrival delay."""
    return reports.route_delays(_loaded(spark, source_dir)[1])


def busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten directed routes with the most loaded flights, with their mean arrival delay."""
    return reports.busiest_routes(_loaded(spark, source_dir)[1])


def monthly_airline_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier name and calendar month: loaded flights and mean arrival delay."""
    return reports.monthly_airline_delay(_loaded(spark, source_dir)[1])


def day_of_week_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of week (Monday 0): loaded flights and mean departure and arrival delay."""
    return reports.day_of_week_delay(_loaded(spark, source_dir)[1])


def airline_day_type_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier name on weekdays and on weekends: loaded flights and mean arrival delay."""
    return reports.airline_day_type_delay(_loaded(spark, source_dir)[1])


def airline_origin_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier code and origin airport code: loaded flights and mean departure delay."""
    return reports.airline_origin_delay(_loaded(spark, source_dir)[1])


def airline_delay_folded_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier delays with names grouped ignoring case and accents."""
    sources, loaded = _loaded(spark, source_dir)
    return reports.airline_delay_folded_names(loaded, sources.airlines)


def airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lookup airport: loaded departures and arrivals, 0 when none."""
    sources, loaded = _loaded(spark, source_dir)
    return reports.airport_traffic(loaded, sources.airports)


def approx_arrival_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier name: exact flights and approximate p50, p90, p99 of arrival delay."""
    return reports.approx_arrival_delay_quantiles(_loaded(spark, source_dir)[1])


def route_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per origin airport: airports reachable over loaded routes, and the most hops needed."""
    edges = reports.route_edges(_loaded(spark, source_dir)[1])
    return reach_summary(edges).select(F.col("node").alias("airport_code"), "reachable", "max_hops")


def airport_hub_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports ranked by the loaded flights that arrive from high-ranking airports."""
    links = reports.route_weights(_loaded(spark, source_dir)[1])
    return link_ranks(links).select(F.col("node").alias("airport_code"), "rank")


def aircraft_delay_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of successive late departures of one aircraft within a day."""
    return audits.aircraft_delay_chains(read_table(spark, source_dir, "flights"))


def delay_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded flights with the delay history known before their day, to train predictions on."""
    return history.delay_history(read_sources(spark, source_dir))


def adjusted_departure_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers' and airports' own shares in departure delays."""
    return history.adjusted_delays(_loaded(spark, source_dir)[1])


# ------------------------------------------------------------ loads

def star_schema_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job into a new folder; row counts of the four stored tables."""
    out_dir = scratch_dir(spark, "star")
    return job.run(spark, read_sources(spark, source_dir), out_dir, "refresh").row_counts


def star_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two refreshing runs over one folder; the stored rows are those of one run."""
    out_dir = scratch_dir(spark, "refresh")
    sources = read_sources(spark, source_dir)
    job.run(spark, sources, out_dir, "refresh")
    return job.run(spark, sources, out_dir, "refresh").row_counts


def star_checked_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked append of a freshly built star into a new folder."""
    out_dir = scratch_dir(spark, "append")
    return job.run(spark, read_sources(spark, source_dir), out_dir, "append").row_counts


def star_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airline report given as SQL text, run over a freshly stored star."""
    out_dir = scratch_dir(spark, "sql")
    job.run(spark, read_sources(spark, source_dir), out_dir, "refresh")
    return load.run_sql(spark, out_dir, load.AIRLINE_DELAY_REPORT_SQL)


def orphan_airport_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lookup airport that each unknown airport code stands for, by distances flown."""
    s = read_sources(spark, source_dir)
    return repair.orphan_airport_matches(s.flights, s.airports)


def repaired_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact stored after removing repeated records and mending unknown airport codes."""
    out_dir = scratch_dir(spark, "repaired")
    load.refresh(star.build_star(repair.repaired_sources(read_sources(spark, source_dir))), out_dir)
    return read_stored(spark, out_dir, "f_flights")


def rejected_flight_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected flight records stored whole, to be mended; their line and columns at fault."""
    out_dir = f"{scratch_dir(spark, 'quarantine')}/rejected_flights"
    audits.rejected_flights(read_sources(spark, source_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("ROW_NUM", "failed_columns")


# ------------------------------------------------------------ streams

def _run_stream(spark: SparkSession, source_dir: str, start, read, with_lookups: bool) -> DataFrame:
    """Run one streaming job over the flights table until every record is read."""
    base = scratch_dir(spark, "stream")
    flights_file = f"{source_dir.rstrip('/')}/flights.parquet"
    stream = streams.flight_stream(spark, streams.file_glob(flights_file))
    args = [stream]
    if with_lookups is True:
        args.append(read_sources(spark, source_dir))
    elif with_lookups == "airports":
        args.append(read_table(spark, source_dir, "airports"))
    query = start(*args, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")
    return read(spark, f"{base}/out")


def stream_airline_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier frequencies kept by a stream over the flights table, read at the end."""
    return _run_stream(spark, source_dir, streams.start_airline_frequencies,
                       streams.read_airline_frequencies, False)


def stream_arrival_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival-delay histogram kept by a stream over the flights table."""
    return _run_stream(spark, source_dir, streams.start_arrival_histogram,
                       streams.read_arrival_histogram, False)


def stream_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orphan-airport audit kept by a stream over the flights table."""
    return _run_stream(spark, source_dir, streams.start_orphan_audit,
                       streams.read_running_table, "airports")


def stream_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reject counts kept by a stream over the flights table."""
    return _run_stream(spark, source_dir, streams.start_reject_counts,
                       streams.read_running_table, True)


def stream_daily_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flight date: loaded flights and mean arrival delay kept by a stream."""
    return _run_stream(spark, source_dir, streams.start_daily_arrival_delay,
                       streams.read_running_table, True)


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded records appended to a fact folder by a stream, read back."""
    return _run_stream(spark, source_dir, streams.start_fact_load,
                       streams.read_fact_load, True)


def stream_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flights of a star that a stream kept up to date, with their dates in the calendar."""
    stored = _run_stream(spark, source_dir, streams.start_star_load, read_star, True)
    dates = stored.d_time.select("time_id", "date")
    flights = stored.f_flights.join(dates, "time_id")
    return flights.select("flight_id", "date", *stored.f_flights.columns[2:])


# ------------------------------------------------------------ model

def arrival_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the arrival-delay regression on the loaded star; held-out metrics per split."""
    return train_and_evaluate(_loaded(spark, source_dir)[1])
