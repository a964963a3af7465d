"""The command line runs the whole load and single named jobs."""

from __future__ import annotations

import os

import pytest

from starmart.__main__ import job_names, main
from starmart.catalog import fact_flights
from starmart.session import checkpoint_root
from starmart.sources.store import read_stored
from tests.fixtures import write_fixture


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_airlines_by_delay" in names and "star_schema_load" in names
    assert names == job_names()


def test_load_and_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "star")
    assert main(["load", "--sources", small_dir, "--out", out]) == 0
    assert read_stored(spark, out, "f_flights").count() > 0
    report = str(tmp_path / "routes")
    assert main(["run", "route_delays", "--sources", small_dir, "--out", report]) == 0
    assert spark.read.parquet(report).count() > 0


def test_load_from_csv_files(spark, small_dir, tmp_path):
    args = ["load", "--out", str(tmp_path / "star")]
    for name, order_by in (("flights", "ROW_NUM"), ("airlines", "LINE_NO"), ("airports", "LINE_NO")):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        path = str(tmp_path / name)
        table.orderBy(order_by).drop(order_by).write.csv(
            path, header=True, nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        args += [f"--{name}", path]
    assert main(args) == 0
    stored = read_stored(spark, str(tmp_path / "star"), "f_flights")
    assert sorted(stored.collect()) == sorted(fact_flights(spark, small_dir).collect())
    with pytest.raises(SystemExit):
        main(args[:-2])


@pytest.mark.parametrize("missing", ["flights", "airlines", "airports"])
def test_a_missing_csv_file_fails_before_any_write(spark, tmp_path, missing):
    write_fixture(str(tmp_path))
    (tmp_path / f"{missing}.csv").rename(tmp_path / "elsewhere.csv")
    inputs = [x for name in ("flights", "airlines", "airports")
              for x in (f"--{name}", str(tmp_path / f"{name}.csv"))]
    shared = checkpoint_root(spark).removeprefix("file:")
    before = sorted(os.walk(shared))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["load", "--out", str(tmp_path / "star"), *inputs])
    assert not (tmp_path / "star").exists()
    assert sorted(os.walk(shared)) == before
