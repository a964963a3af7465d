"""Streaming jobs: late and out-of-order records, restarts, and equality with batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.plans import audits, reports
from starmart.plans.star import loaded_flights
from starmart.sources.tables import FlightSources, read_sources
from starmart.streaming import flights as streams


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    """The small flights table cut into four arrival batches by RECEIVED_AT."""
    src = read_sources(spark, small_dir)
    ranked = src.flights.withColumn("batch", F.ntile(4).over(Window.orderBy("RECEIVED_AT", "ROW_NUM")))
    # later receipts first, so records for old dates arrive after newer ones
    order = [3, 1, 4, 2]
    return src, order, ranked


def _deliver(spark, ranked, incoming, batch):
    (ranked.where(F.col("batch") == batch).drop("batch")
           .coalesce(1).write.mode("append").parquet(incoming))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_running_results_survive_restarts(spark, arrivals, tmp_path):
    src, order, ranked = arrivals
    incoming = str(tmp_path / "incoming")
    out = {n: str(tmp_path / n) for n in ("freq", "daily", "rejects", "fact")}
    ck = {n: str(tmp_path / f"{n}_ck") for n in out}
    lookups = FlightSources(flights=src.flights, airlines=src.airlines, airports=src.airports)

    for step, batch in enumerate(order):
        _deliver(spark, ranked, incoming, batch)
        # every delivery is a restart: a new stream over the same checkpoints
        stream = streams.flight_stream(spark, incoming, max_files_per_trigger=1)
        _run(streams.start_airline_frequencies(stream, out["freq"], ck["freq"]))
        _run(streams.start_daily_arrival_delay(stream, lookups, out["daily"], ck["daily"]))
        _run(streams.start_reject_counts(stream, lookups, out["rejects"], ck["rejects"]))
        _run(streams.start_fact_load(stream, lookups, out["fact"], ck["fact"]))
        if step == 0:
            partial = streams.read_running_table(spark, out["rejects"]).first().raw_rows
            assert 0 < partial < src.flights.count()

    freq = sorted(tuple(r) for r in streams.read_airline_frequencies(spark, out["freq"]).collect())
    assert freq == sorted(tuple(r) for r in audits.airline_frequencies(src.flights).collect())

    rejects = streams.read_running_table(spark, out["rejects"]).collect()
    assert [tuple(r) for r in rejects] == [tuple(r) for r in audits.reject_counts(src).collect()]

    loaded = loaded_flights(src)
    want = {r.date: (r.flights, r.average_arrival_delay) for r in loaded.groupBy("date").agg(
        F.count(F.lit(1)).alias("flights"),
        reports.mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay")).collect()}
    got = {r.date: (r.flights, r.average_arrival_delay)
           for r in streams.read_running_table(spark, out["daily"]).collect()}
    assert got == want

    fact = streams.read_fact_load(spark, out["fact"])
    assert fact.count() == loaded.count()
    assert fact.select("ROW_NUM").distinct().count() == loaded.select("ROW_NUM").distinct().count()

    # a restart with nothing new changes nothing
    stream = streams.flight_stream(spark, incoming)
    _run(streams.start_fact_load(stream, lookups, out["fact"], ck["fact"]))
    assert streams.read_fact_load(spark, out["fact"]).count() == loaded.count()


def test_histogram_stream_fills_empty_bins(spark, small_dir, tmp_path):
    src = read_sources(spark, small_dir)
    stream = streams.flight_stream(spark, streams.file_glob(os.path.join(small_dir, "flights.parquet")))
    _run(streams.start_arrival_histogram(stream, str(tmp_path / "h"), str(tmp_path / "hck")))
    got = [tuple(r) for r in streams.read_arrival_histogram(spark, str(tmp_path / "h")).collect()]
    assert got == [tuple(r) for r in audits.delay_histogram(src.flights).collect()]


def test_fact_load_stopped_mid_stream_resumes_exactly_once(spark, arrivals, tmp_path):
    import time

    src, order, ranked = arrivals
    incoming, out, ck = (str(tmp_path / n) for n in ("incoming", "fact", "ck"))
    for batch in order:
        _deliver(spark, ranked, incoming, batch)
    lookups = FlightSources(flights=src.flights, airlines=src.airlines, airports=src.airports)

    running = streams.start_fact_load(streams.flight_stream(spark, incoming, max_files_per_trigger=1),
                                      lookups, out, ck, available_now=False)
    deadline = time.time() + 120
    while not any(p["numInputRows"] > 0 for p in running.recentProgress) and time.time() < deadline:
        time.sleep(0.5)
    running.stop()
    partial = streams.read_fact_load(spark, out).count()
    loaded = loaded_flights(src)
    assert 0 < partial < loaded.count()

    _run(streams.start_fact_load(streams.flight_stream(spark, incoming, max_files_per_trigger=1),
                                 lookups, out, ck))
    fact = streams.read_fact_load(spark, out)
    got = sorted(r.ROW_NUM for r in fact.select("ROW_NUM").collect())
    assert got == sorted(r.ROW_NUM for r in loaded.select("ROW_NUM").collect())


def test_stream_over_an_empty_landing_folder(spark, arrivals, tmp_path):
    src, order, ranked = arrivals
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "freq", "ck"))
    (tmp_path / "landing").mkdir()
    schema = ranked.drop("batch").schema
    _run(streams.start_airline_frequencies(streams.flight_stream(spark, landing, schema=schema), out, ck))
    _deliver(spark, ranked, landing, order[0])
    _run(streams.start_airline_frequencies(streams.flight_stream(spark, landing, schema=schema), out, ck))
    first = ranked.where(F.col("batch") == order[0]).drop("batch")
    got = sorted(tuple(r) for r in streams.read_airline_frequencies(spark, out).collect())
    assert got == sorted(tuple(r) for r in audits.airline_frequencies(first).collect())


def test_running_table_is_readable_before_any_record(spark, arrivals, tmp_path):
    _, _, ranked = arrivals
    (tmp_path / "landing").mkdir()
    out, ck = str(tmp_path / "hist"), str(tmp_path / "ck")
    schema = ranked.drop("batch").schema
    _run(streams.start_arrival_histogram(
        streams.flight_stream(spark, str(tmp_path / "landing"), schema=schema), out, ck))
    rows = streams.read_arrival_histogram(spark, out).collect()
    assert len(rows) == 120 and {r.flights for r in rows} == {0}
