"""Run DuckDB answer SQL over the source tables and compare with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

SOURCE_TABLES = ("flights", "airlines", "airports")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    """Exact comparison key; only NaN (never equal to itself) and time zones are normalised."""
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        return ("n", decimal.Decimal(v) if not isinstance(v, decimal.Decimal) else v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("d", v)
    return ("s", v)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, source_dir: str, sql: str, ordered: bool = False) -> int:
    cols, expected = duck_rows(source_dir, sql)
    got_rows = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized([tuple(r) for r in got_rows])
    want = normalized(expected)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
