"""Sketch-based and iterative jobs against brute-force answers computed in the test."""

from __future__ import annotations

import collections
import math

import pytest

from starmart import catalog
from starmart.plans.star import loaded_flights
from starmart.sources.tables import read_sources


def test_quantiles_within_rank_error(spark, odd_dir):
    got = {r.airline_name: r for r in catalog.approx_arrival_delay_quantiles(spark, odd_dir).collect()}
    loaded = loaded_flights(read_sources(spark, odd_dir)).select("airline_name", "ARRIVAL_DELAY").collect()
    groups = collections.defaultdict(list)
    for r in loaded:
        groups[r.airline_name].append(r.ARRIVAL_DELAY)
    assert set(got) == set(groups)
    for name, values in groups.items():
        n = len(values)
        assert got[name].flights == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (name, q, v)


def test_distinct_tails_within_five_percent(spark, odd_dir):
    got = {r.airline_code: r for r in catalog.approx_distinct_tails(spark, odd_dir).collect()}
    rows = read_sources(spark, odd_dir).flights.select("AIRLINE", "TAIL_NUMBER").collect()
    exact_rows = collections.Counter(r.AIRLINE for r in rows if r.AIRLINE is not None)
    tails = collections.defaultdict(set)
    for r in rows:
        if r.AIRLINE is not None and r.TAIL_NUMBER is not None:
            tails[r.AIRLINE].add(r.TAIL_NUMBER)
    assert {k: v.flights for k, v in got.items()} == dict(exact_rows)
    for code, r in got.items():
        exact = len(tails[code])
        assert abs(r.tails - exact) <= 0.05 * exact
        if exact:
            assert r.tails >= 1


def test_reachability_matches_breadth_first_search(spark, odd_dir):
    got = {r.airport_code: (r.reachable, r.max_hops)
           for r in catalog.route_reachability(spark, odd_dir).collect()}
    loaded = loaded_flights(read_sources(spark, odd_dir))
    edges = collections.defaultdict(set)
    for r in loaded.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").distinct().collect():
        edges[r.ORIGIN_AIRPORT].add(r.DESTINATION_AIRPORT)
    want = {}
    for start in edges:
        dist, frontier = {start: 0}, [start]
        while frontier:
            nxt = []
            for node in frontier:
                for m in edges.get(node, ()):
                    if m not in dist:
                        dist[m] = dist[node] + 1
                        nxt.append(m)
            frontier = nxt
        others = [d for node, d in dist.items() if node != start]
        want[start] = (len(others), max(others) if others else None)
    assert got == want


def test_model_beats_the_mean_on_held_out_flights(spark, small_dir):
    rows = {r.split: r for r in catalog.arrival_delay_model(spark, small_dir).collect()}
    assert set(rows) == {"train", "test"}
    test = rows["test"]
    assert test.rows > 0 and math.isfinite(test.rmse)
    assert test.rmse < 0.6 * test.baseline_rmse
    assert test.r2 > 0.5


def test_saved_model_scores_the_same(spark, small_dir, tmp_path):
    from starmart.plans import model
    loaded = loaded_flights(read_sources(spark, small_dir))
    path = str(tmp_path / "delay_model")
    first = {r.split: r.rmse for r in model.train_and_evaluate(loaded, save_to=path).collect()}
    again = {r.split: r.rmse for r in model.evaluate(model.load_model(path),
                                                     model.model_frame(loaded)).collect()}
    assert again == pytest.approx(first)


def test_model_fits_more_airports_than_a_normal_equation_holds(spark):
    from pyspark.sql import functions as F

    from starmart.plans.model import evaluate, fit
    frame = spark.range(9000).select(
        (F.col("id") % 5).cast("double").alias("airline_id"),
        (F.col("id") % 2200).cast("double").alias("origin_airport_id"),
        (F.col("id") * 7 % 2200).cast("double").alias("destination_airport_id"),
        (F.col("id") % 12 + 1).cast("double").alias("month"),
        (F.col("id") % 7).cast("double").alias("day_of_week"),
        (F.col("id") % 90).cast("double").alias("departure_delay"),
        (F.col("id") % 90 * 0.9 + 3).alias("label"),
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    scores = {r.split: r for r in evaluate(fit(frame), frame).collect()}
    assert scores["test"].rmse < 0.2 * scores["test"].baseline_rmse
