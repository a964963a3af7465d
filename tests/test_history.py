"""Delay history against DuckDB, and adjusted delays against a plain least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest

from starmart import catalog
from starmart.plans.history import DELAY_HISTORY_SQL, adjusted_delays
from starmart.plans.star import loaded_flights
from starmart.sources.tables import read_sources
from tests.oracle import assert_same


def test_history_holds_what_was_known(spark, small_dir):
    assert assert_same(catalog.delay_history_features(spark, small_dir), small_dir, DELAY_HISTORY_SQL) > 0


def plain_fit(rows: list[tuple]) -> dict:
    """Every flight an equation; the answer's fitted values are free of the choice of level."""
    names = sorted({("airline", r[0]) for r in rows} | {("airport", r[1]) for r in rows})
    place = {name: i for i, name in enumerate(names)}
    matrix = np.zeros((len(rows), len(names)))
    for i, (airline, airport, _) in enumerate(rows):
        matrix[i, place["airline", airline]] = matrix[i, place["airport", airport]] = 1
    found = np.linalg.lstsq(matrix, np.array([r[2] for r in rows], float), rcond=None)[0]
    return {name: found[i] for name, i in place.items()}


def check(rows: list[tuple], found: dict, group: set) -> None:
    """``group`` names the airports of one group of linked carriers and airports."""
    own = [r for r in rows if r[1] in group]
    plain, mean = plain_fit(rows), np.mean([r[2] for r in own])
    level = np.mean([plain["airport", r[1]] for r in own])
    for airline, airport, _ in own:
        assert found["airline", airline] == pytest.approx(plain["airline", airline] + level, abs=1e-6)
        assert found["airport", airport] == pytest.approx(plain["airport", airport] - level + mean, abs=1e-6)


def test_adjusted_delays_are_the_least_squares_fit(spark, small_dir):
    loaded = loaded_flights(read_sources(spark, small_dir)).select("AIRLINE", "ORIGIN_AIRPORT", "DEPARTURE_DELAY")
    rows = [tuple(r) for r in loaded.collect()]
    result = adjusted_delays(loaded).collect()
    found = {(r.role, r.code): r.adjusted_delay for r in result}
    check(rows, found, {r[1] for r in rows})
    twice = {(r.role, r.code): r for r in adjusted_delays(loaded.union(loaded)).collect()}
    for r in result:
        other = twice[r.role, r.code]
        assert other.flights == 2 * r.flights and other.average_delay == r.average_delay
        assert other.adjusted_delay == pytest.approx(r.adjusted_delay, abs=1e-6)


def test_groups_without_a_link_are_levelled_apart(spark):
    rows = [("A", "X", 10), ("A", "Y", 30), ("B", "Y", 50), ("B", "X", 20), ("C", "Z", 7), ("C", "W", 1), ("C", "W", 3)]
    loaded = spark.createDataFrame(rows, "AIRLINE string, ORIGIN_AIRPORT string, DEPARTURE_DELAY int")
    found = {(r.role, r.code): r.adjusted_delay for r in adjusted_delays(loaded).collect()}
    check(rows, found, {"X", "Y"})
    check(rows, found, {"Z", "W"})
    assert adjusted_delays(loaded.where("false")).count() == 0
