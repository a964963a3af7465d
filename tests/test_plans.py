"""Plan shape: lookups are broadcast, filters reach the scan, no Python in hot paths."""

from __future__ import annotations

import pytest

from starmart import catalog
from starmart.plans import reports
from starmart.plans.star import fact_flights, loaded_flights
from starmart.sources.tables import read_sources


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_loaded_flights_plan(spark, small_dir, capsys):
    text = plan_text(loaded_flights(read_sources(spark, small_dir)), capsys)
    assert text.count("BroadcastHashJoin") == 2 * 3  # tree and details
    assert "SortMergeJoin" not in text
    assert "IsNotNull(ARRIVAL_DELAY)" in text
    assert "TAIL_NUMBER" not in text and "RECEIVED_AT" not in text  # pruned at the scan
    assert "EvalPython" not in text


@pytest.mark.parametrize("name", ["top_airlines_by_delay", "airport_traffic", "route_delays",
                                  "reject_counts", "orphan_airport_codes", "daily_flight_volume"])
def test_reports_stay_in_the_jvm(spark, small_dir, capsys, name):
    text = plan_text(getattr(catalog, name)(spark, small_dir), capsys)
    assert "EvalPython" not in text and "SortMergeJoin" not in text


def test_top_k_is_not_a_global_sort(spark, small_dir, capsys):
    text = plan_text(reports.top_airlines_by_delay(loaded_flights(read_sources(spark, small_dir))), capsys)
    assert "TakeOrderedAndProject" in text


def test_fact_rows_shuffle_once_by_range_bucket(spark, small_dir, capsys):
    text = plan_text(fact_flights(read_sources(spark, small_dir)), capsys)
    tree = text.split("\n\n")[0]
    assert "EvalPython" not in text and "rangepartitioning" not in text
    # the rows move once, hashed on their range bucket; the window numbers
    # each bucket, never the whole fact in one partition
    assert "Window" in tree and "hashpartitioning(__rid_b" in text
    assert "windowspecdefinition(__rid_b" in text
    # exactly one exchange moves the rows (the other one carries partial counts)
    import re
    row_moves = re.findall(r"Arguments: hashpartitioning\(__rid_b#\d+, \d+\),", text)
    assert len(row_moves) == 1 and "REPARTITION_BY_NUM" not in text


@pytest.mark.parametrize("name, scans", [("fact_flights", 2), ("check_domains", 1),
                                         ("check_foreign_keys", 1), ("daily_flight_volume", 1)])
def test_flights_are_scanned_no_more_than_needed(spark, small_dir, capsys, name, scans):
    text = plan_text(getattr(catalog, name)(spark, small_dir), capsys)
    assert text.count("flights.parquet]") == scans


def test_name_folding_runs_python_only_on_the_lookup(spark, small_dir, capsys):
    text = plan_text(catalog.airline_delay_folded_names(spark, small_dir), capsys)
    assert text.count("ArrowEvalPython") == 2  # one operator: tree and details
    tree = text.split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1
