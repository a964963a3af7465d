"""Refresh, checked append, deliveries, months, rejected records and SQL over the stored star."""

from __future__ import annotations

import pytest

from starmart.plans import job, load, reports
from starmart.plans.checks import ConstraintViolation
from starmart.plans.star import build_star, loaded_flights
from starmart.sources import store
from starmart.sources.tables import FlightSources, read_sources


def counts(spark, root):
    return {r.table_name: r.row_count for r in load.stored_row_counts(spark, root).collect()}


def rows(spark, root):
    return {name: set(frame.collect()) for name, frame in store.read_star(spark, root).tables().items()}


def part(sources, where):
    return FlightSources(sources.flights.where(where), sources.airlines, sources.airports)


def stop_at(monkeypatch, step):
    """Stop the next load before it writes the named table, or before it publishes."""
    write, publish = store.write_part, store.publish

    def stopping_write(frame, root, name):
        if name == step:
            raise OSError("stopped")
        return write(frame, root, name)

    def stopping_publish(*args):
        if step == "publish":
            raise OSError("stopped")
        return publish(*args)

    monkeypatch.setattr(store, "write_part", stopping_write)
    monkeypatch.setattr(store, "publish", stopping_publish)


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    return read_sources(spark, small_dir)


@pytest.fixture(scope="module")
def expected(spark, sources):
    built = build_star(sources)
    return {name: df.count() for name, df in built.tables().items()}


def test_refresh_twice_stores_one_copy(spark, sources, expected, tmp_path):
    out = str(tmp_path / "star")
    first = job.run(spark, sources, out, "refresh")
    assert counts(spark, out) == expected
    assert first.profile["arrival_delay_histogram"].count() == 120
    ids = sorted(r.flight_id for r in store.read_stored(spark, out, "f_flights").collect())
    job.run(spark, sources, out, "refresh")
    assert counts(spark, out) == expected
    assert sorted(r.flight_id for r in store.read_stored(spark, out, "f_flights").collect()) == ids
    assert ids == list(range(1, expected["f_flights"] + 1))
    assert set(first.reports) == {"top_airlines_by_delay", "top_airports_by_delay",
                                  "weekday_weekend_delay"}


def test_stored_types_follow_the_schema(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    load.refresh(build_star(sources), out)
    for name, schema in store.SCHEMAS.items():
        for folder in store.published(spark, out).folders[name]:
            stored = spark.read.parquet(store.table_path(out, folder))
            assert [(f.name, f.dataType) for f in stored.schema.fields] == \
                   [(f.name, f.dataType) for f in schema.fields]


def test_checked_append_refuses_a_second_copy(spark, sources, expected, tmp_path):
    out = str(tmp_path / "star")
    load.checked_append(build_star(sources), out)
    assert counts(spark, out) == expected
    with pytest.raises(load.AppendRefused, match="d_airlines.airline_id"):
        load.checked_append(build_star(sources), out)
    assert counts(spark, out) == expected


@pytest.mark.parametrize("step", ["d_time", "publish"])
def test_a_stopped_load_changes_nothing_and_can_be_run_again(spark, sources, expected, tmp_path,
                                                             monkeypatch, step):
    out, fresh = str(tmp_path / "star"), str(tmp_path / "fresh")
    stop_at(monkeypatch, step)
    with pytest.raises(OSError, match="stopped"):
        load.checked_append(build_star(sources), fresh)
    monkeypatch.undo()
    with pytest.raises(store.IncompleteTable):
        store.read_stored(spark, fresh, "d_airlines")
    load.checked_append(build_star(sources), fresh)
    assert counts(spark, fresh) == expected

    load.refresh(build_star(part(sources, "MONTH <= 3")), out)
    before = rows(spark, out)
    for again in (lambda: load.add_delivery(part(sources, "MONTH > 3"), out, "spring"),
                  lambda: load.refresh(build_star(sources), out)):
        stop_at(monkeypatch, step)
        with pytest.raises(OSError, match="stopped"):
            again()
        monkeypatch.undo()
        assert rows(spark, out) == before
        again()
        assert counts(spark, out) == expected
        before = rows(spark, out)


def test_deliveries_are_added_after_the_stored_rows(spark, sources, expected, tmp_path):
    out = str(tmp_path / "star")
    assert load.add_delivery(part(sources, "MONTH BETWEEN 4 AND 6"), out, "spring")
    before = rows(spark, out)
    assert load.add_delivery(part(sources, "MONTH NOT BETWEEN 4 AND 6"), out, "others")
    assert counts(spark, out) == expected
    after = rows(spark, out)
    assert all(before[name] <= after[name] for name in before)
    assert sorted(r.flight_id for r in after["f_flights"]) == list(range(1, expected["f_flights"] + 1))
    broken = sources.airlines.selectExpr("LINE_NO", "concat('X', LINE_NO) AS IATA_CODE",
                                         "CAST(NULL AS string) AS AIRLINE")
    with pytest.raises(ConstraintViolation):
        load.add_delivery(FlightSources(sources.flights, broken, sources.airports), out)
    assert rows(spark, out) == after


def test_a_named_delivery_counts_once(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    first = part(sources, "MONTH = 1")
    assert load.add_delivery(first, out, "a", 3)
    before = rows(spark, out)
    assert not load.add_delivery(first, out, "a", 3)
    assert not load.add_delivery(part(sources, "MONTH = 2"), out, "a", 2)
    assert rows(spark, out) == before
    assert load.add_delivery(first, out, "b") and load.add_delivery(first, out, "a", 4)
    assert counts(spark, out)["f_flights"] == 3 * len(before["f_flights"])


def test_a_load_overtaken_by_another_is_not_published(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    old = store.published(spark, out)
    load.add_delivery(part(sources, "MONTH = 1"), out)
    with pytest.raises(store.Superseded):
        store.publish(spark, out, old)


def test_readers_keep_the_star_they_opened(spark, sources, expected, tmp_path):
    out = str(tmp_path / "star")
    load.refresh(build_star(part(sources, "MONTH <= 3")), out)
    opened = store.read_star(spark, out)
    before = opened.f_flights.count()
    load.refresh(build_star(sources), out)
    assert opened.f_flights.count() == before < expected["f_flights"]
    assert len(store.unused_folders(spark, out)) == len(store.SCHEMAS)


@pytest.mark.parametrize("step", ["f_flights", "publish"])
def test_resume_keeps_what_the_stopped_load_stored(spark, sources, expected, tmp_path, monkeypatch, step):
    out = str(tmp_path / "star")
    load.refresh(build_star(part(sources, "MONTH <= 3")), out)
    stop_at(monkeypatch, step)
    with pytest.raises(OSError, match="stopped"):
        load.refresh(build_star(sources), out)
    monkeypatch.undo()
    # The older star's lookups hold the same rows, so they are never written again.
    left = {"f_flights": ["f_flights"], "publish": []}[step]
    assert load.resume(build_star(sources), out) == left
    assert counts(spark, out) == expected
    version = store.published(spark, out).version
    assert load.resume(build_star(sources), out) == []
    assert store.published(spark, out).version == version


def test_one_month_is_replaced(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    load.refresh(build_star(part(sources, "NOT (MONTH = 9 AND DAY > 10)")), out)
    before = store.published(spark, out)
    september = part(sources, "MONTH = 9")
    load.replace_month(september, out, 2015, 9)
    after = store.published(spark, out)
    others = [f for f in before.folders["f_flights"] if not f.endswith("2015-09")]
    assert after.folders["f_flights"][:-1] == others
    fresh = build_star(sources)
    measures = ["DEPARTURE_DELAY", "ARRIVAL_DELAY", "AIR_TIME", "DISTANCE", "date"]

    def flights(star):
        return sorted(map(tuple, star.f_flights.join(star.d_time, "time_id").select(*measures).collect()))

    assert flights(store.read_star(spark, out)) == flights(fresh.conformed())
    first_ids = {r.flight_id for r in store.read_part(spark, out, "f_flights", before).collect()}
    new = store.read_part(spark, out, "f_flights", store.Published(
        folders={"f_flights": after.folders["f_flights"][-1:]}))
    assert min(r.flight_id for r in new.collect()) == max(first_ids) + 1
    with pytest.raises(ValueError, match="outside"):
        load.replace_month(sources, out, 2015, 9)


def test_rejected_records_are_loaded_once_the_lookups_know_them(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    few = FlightSources(sources.flights, sources.airlines.where("LINE_NO <= 12"),
                        sources.airports.where("LINE_NO <= 250"))
    load.add_delivery(few, out, "first", keep_rejected=True)
    total, before = sources.flights.count(), rows(spark, out)

    def kept():
        return store.read_stored(spark, out, store.REJECTED).count()

    assert len(before["f_flights"]) + kept() == total
    assert load.reload_rejected(few.airlines, few.airports, out) == 0
    released = load.reload_rejected(sources.airlines, sources.airports, out)
    after = rows(spark, out)
    assert released == len(after["f_flights"]) - len(before["f_flights"]) > 0
    assert len(after["f_flights"]) + kept() == total
    assert len(after["f_flights"]) == loaded_flights(sources).count()
    assert all(before[name] <= after[name] for name in before)
    version = store.published(spark, out).version
    assert load.reload_rejected(sources.airlines, sources.airports, out) == 0
    assert store.published(spark, out).version == version


def test_report_totals_follow_every_load(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    load.add_delivery(part(sources, "MONTH <= 9"), out)
    load.add_delivery(part(sources, "MONTH > 8"), out)
    load.replace_month(part(sources, "MONTH = 9"), out, 2015, 9)
    load.merge_folders(spark, out)
    assert {len(f) for n, f in store.published(spark, out).folders.items() if n not in store.MONTHLY} == {1}
    stored = job.loaded_from_store(spark, out)
    totals = reports.reports_from_totals(store.read_stored(spark, out, store.REPORT_TOTALS)).collect()
    found = {kind: {(r.group_name, r.flights, r.average_delay) for r in totals if r.report == kind}
             for kind in ("airline", "airport", "day_type")}
    assert found["airline"] == {(r.airline_name, r.flights, r.average_arrival_delay)
                                for r in reports.airline_delay_all(stored).collect()}
    assert found["airport"] == {tuple(r) for r in reports.airport_delays(stored, 0, None, True).collect()}
    assert {(n, a) for n, _, a in found["day_type"]} == {
        (r.day_type, r.average_arrival_delay) for r in reports.weekday_weekend_delay(stored).collect()}


def test_reports_are_stored_and_a_failing_one_fails_the_job(spark, sources, tmp_path, monkeypatch):
    out = str(tmp_path / "star")
    result = job.run(spark, sources, out, min_flights=10)
    fresh = reports.top_airports_by_delay(loaded_flights(sources), 10)
    assert result.reports["top_airports_by_delay"].collect() == fresh.collect() != []
    monkeypatch.setattr(reports, "weekday_weekend_delay",
                        lambda loaded: loaded.selectExpr("raise_error('broken') AS x"))
    with pytest.raises(Exception, match="broken"):
        job.run(spark, sources, out)


def test_rejected_flights_name_every_column_at_fault(sources):
    from starmart.plans import audits
    counted = audits.reject_counts(sources).first()
    rejected = audits.rejected_flights(sources)
    assert rejected.columns == [*sources.flights.columns, "failed_columns"]
    rows = rejected.collect()
    assert len(rows) == counted.missing_measures + counted.rejected_rows
    carriers = {r.IATA_CODE for r in sources.airlines.collect()}
    airports = {r.IATA_CODE for r in sources.airports.collect()}
    for r in rows:
        codes = [("AIRLINE", carriers), ("ORIGIN_AIRPORT", airports), ("DESTINATION_AIRPORT", airports)]
        measures = ["DEPARTURE_DELAY", "ARRIVAL_DELAY", "AIR_TIME", "DISTANCE", "CANCELLED", "DIVERTED"]
        assert r.failed_columns == [c for c, known in codes if r[c] not in known] + [
            c for c in measures if r[c] is None or r[c] != r[c]]


def test_sql_over_the_stored_star(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    load.refresh(build_star(sources), out)
    got = [tuple(r) for r in load.run_sql(spark, out, load.AIRLINE_DELAY_REPORT_SQL).collect()]
    want = [tuple(r) for r in reports.top_airlines_by_delay(loaded_flights(sources)).collect()]
    assert got == want


def test_reports_over_the_stored_star_match_the_sources(spark, sources, tmp_path):
    out = str(tmp_path / "star")
    load.refresh(build_star(sources), out)
    stored = job.loaded_from_store(spark, out)
    fresh = loaded_flights(sources)
    for report in (reports.route_delays, reports.airline_delay_all, reports.day_of_week_delay,
                   reports.destination_airport_delays, reports.monthly_airline_delay,
                   reports.airline_origin_delay, reports.busiest_routes):
        assert sorted(tuple(r) for r in report(stored).collect()) == \
               sorted(tuple(r) for r in report(fresh).collect()), report.__name__


def test_checks_over_the_stored_star(spark, sources, tmp_path):
    from starmart.plans import checks
    out = str(tmp_path / "star")
    load.refresh(build_star(sources), out)
    stored = store.read_star(spark, out)
    assert {r.violations for r in checks.all_checks(stored).collect()} == {0}
