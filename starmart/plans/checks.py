"""Constraint checks of a star: keys, required columns, references and domains.

The relational store the star was designed for enforces these on insert.  Here
they run before the first write, over the star as built (or as stored), and
return one row per checked column with its number of violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.quality import (domain_counts, duplicate_ids, duplicate_values, null_counts,
                                        orphan_key_counts, row_checks)
from starmart.plans.duck import STAR_CTE
from starmart.plans.star import Star


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique_keys(star: Star) -> DataFrame:
    """Primary and natural keys: distinct non-null values held by more than one row."""
    tables = star.tables()
    dimensions = [(name, tables[name], [schemas.PRIMARY_KEYS[name], schemas.NATURAL_KEYS[name]])
                  for name in schemas.NATURAL_KEYS]
    return duplicate_values(dimensions).unionByName(
        duplicate_ids(star.f_flights, "f_flights", schemas.PRIMARY_KEYS["f_flights"]))


def check_not_null(star: Star) -> DataFrame:
    """Required columns: rows where the column is null (an empty string is not null)."""
    tables = star.tables()
    return _union([null_counts(tables[name], name, list(cols))
                   for name, cols in schemas.REQUIRED_COLUMNS.items()])


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact keys that name no row of their dimension; nulls are left to ``check_not_null``."""
    tables = star.tables()
    refs = [(fk.column, tables[fk.table], fk.key) for fk in schemas.FOREIGN_KEYS]
    return orphan_key_counts(star.f_flights, "f_flights", refs)


def check_domains(star: Star) -> DataFrame:
    """Text lengths and numeric ranges against the storage types, before casting."""
    tables = star.tables()
    frames = []
    for name in schemas.STAR_SCHEMAS:
        texts = schemas.TEXT_LIMITS.get(name, {})
        numbers = schemas.NUMERIC_LIMITS.get(name, {})
        if texts or numbers:
            frames.append(domain_counts(tables[name], name, texts, numbers))
    return _union(frames)


def all_checks(star: Star) -> DataFrame:
    """Every check: (check, table_name, column_name, violations).

    Row-level checks (required columns, references, domains) of each table
    run as one aggregate over it, so the fact is read once for them and once
    more for its key uniqueness.
    """
    tables = star.tables()
    refs = [(fk.column, tables[fk.table], fk.key) for fk in schemas.FOREIGN_KEYS]
    parts = [check_unique_keys(star).select(F.lit("unique").alias("check"), "*")]
    for name in schemas.STAR_SCHEMAS:
        parts.append(row_checks(
            tables[name], name, list(schemas.REQUIRED_COLUMNS.get(name, ())),
            schemas.TEXT_LIMITS.get(name), schemas.NUMERIC_LIMITS.get(name),
            refs if name == "f_flights" else []))
    return _union(parts)


class ConstraintViolation(RuntimeError):
    """Raised when a star breaks a constraint; nothing has been stored."""


def enforce(star: Star) -> None:
    """Raise ``ConstraintViolation`` listing every violated check, else return."""
    bad = all_checks(star).where("violations > 0").collect()
    if bad:
        detail = "; ".join(f"{r['check']} {r['table_name']}.{r['column_name']}: {r['violations']}"
                           for r in bad)
        raise ConstraintViolation(f"star breaks its constraints: {detail}")


# ---------------------------------------------------------------- answer SQL (DuckDB)
# Over the star built in DuckDB (``duck.STAR_CTE``); on a clean build every count is 0.


CHECK_UNIQUE_KEYS_SQL = STAR_CTE + """
SELECT 'd_airlines' AS table_name, 'airline_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT airline_id FROM d_airlines WHERE airline_id IS NOT NULL
             GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'd_airlines', 'IATA_CODE', CAST((SELECT count(*) FROM (SELECT IATA_CODE FROM d_airlines
             WHERE IATA_CODE IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'd_airports', 'airport_id', CAST((SELECT count(*) FROM (SELECT airport_id FROM d_airports
             WHERE airport_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'd_airports', 'IATA_CODE', CAST((SELECT count(*) FROM (SELECT IATA_CODE FROM d_airports
             WHERE IATA_CODE IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'd_time', 'time_id', CAST((SELECT count(*) FROM (SELECT time_id FROM d_time
             WHERE time_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'd_time', 'date', CAST((SELECT count(*) FROM (SELECT date FROM d_time
             WHERE date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'f_flights', 'flight_id', CAST((SELECT count(*) FROM (SELECT flight_id FROM f_flights
             WHERE flight_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
"""

CHECK_NOT_NULL_SQL = STAR_CTE + """
SELECT 'd_airlines' AS table_name, 'airline_id' AS column_name,
       CAST(count(*) FILTER (WHERE airline_id IS NULL) AS BIGINT) AS violations FROM d_airlines
UNION ALL SELECT 'd_airlines', 'IATA_CODE', CAST(count(*) FILTER (WHERE IATA_CODE IS NULL) AS BIGINT) FROM d_airlines
UNION ALL SELECT 'd_airlines', 'AIRLINE', CAST(count(*) FILTER (WHERE AIRLINE IS NULL) AS BIGINT) FROM d_airlines
UNION ALL SELECT 'd_airports', 'airport_id', CAST(count(*) FILTER (WHERE airport_id IS NULL) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'IATA_CODE', CAST(count(*) FILTER (WHERE IATA_CODE IS NULL) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'AIRPORT', CAST(count(*) FILTER (WHERE AIRPORT IS NULL) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_time', 'time_id', CAST(count(*) FILTER (WHERE time_id IS NULL) AS BIGINT) FROM d_time
UNION ALL SELECT 'd_time', 'date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM d_time
UNION ALL SELECT 'f_flights', 'flight_id', CAST(count(*) FILTER (WHERE flight_id IS NULL) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'time_id', CAST(count(*) FILTER (WHERE time_id IS NULL) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'airline_id', CAST(count(*) FILTER (WHERE airline_id IS NULL) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'origin_airport_id',
          CAST(count(*) FILTER (WHERE origin_airport_id IS NULL) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'destination_airport_id',
          CAST(count(*) FILTER (WHERE destination_airport_id IS NULL) AS BIGINT) FROM f_flights
"""

CHECK_FOREIGN_KEYS_SQL = STAR_CTE + """
SELECT 'f_flights' AS table_name, 'time_id' AS column_name,
       CAST(count(*) FILTER (WHERE time_id IS NOT NULL
            AND time_id NOT IN (SELECT time_id FROM d_time)) AS BIGINT) AS violations FROM f_flights
UNION ALL SELECT 'f_flights', 'airline_id', CAST(count(*) FILTER (WHERE airline_id IS NOT NULL
            AND airline_id NOT IN (SELECT airline_id FROM d_airlines)) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'origin_airport_id', CAST(count(*) FILTER (WHERE origin_airport_id IS NOT NULL
            AND origin_airport_id NOT IN (SELECT airport_id FROM d_airports)) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'destination_airport_id', CAST(count(*) FILTER (WHERE destination_airport_id
            IS NOT NULL AND destination_airport_id NOT IN (SELECT airport_id FROM d_airports)) AS BIGINT)
          FROM f_flights
"""

CHECK_DOMAINS_SQL = STAR_CTE + """
SELECT 'd_airlines' AS table_name, 'IATA_CODE' AS column_name,
       CAST(count(*) FILTER (WHERE length(IATA_CODE) > 3) AS BIGINT) AS violations FROM d_airlines
UNION ALL SELECT 'd_airlines', 'AIRLINE', CAST(count(*) FILTER (WHERE length(AIRLINE) > 255) AS BIGINT) FROM d_airlines
UNION ALL SELECT 'd_airports', 'IATA_CODE', CAST(count(*) FILTER (WHERE length(IATA_CODE) > 3) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'AIRPORT', CAST(count(*) FILTER (WHERE length(AIRPORT) > 255) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'CITY', CAST(count(*) FILTER (WHERE length(CITY) > 100) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'STATE', CAST(count(*) FILTER (WHERE length(STATE) > 2) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'COUNTRY', CAST(count(*) FILTER (WHERE length(COUNTRY) > 3) AS BIGINT) FROM d_airports
UNION ALL SELECT 'd_airports', 'LATITUDE', CAST(count(*) FILTER (WHERE abs(round(LATITUDE, 8)) >= 1000) AS BIGINT)
          FROM d_airports
UNION ALL SELECT 'd_airports', 'LONGITUDE', CAST(count(*) FILTER (WHERE abs(round(LONGITUDE, 8)) >= 1000) AS BIGINT)
          FROM d_airports
UNION ALL SELECT 'f_flights', 'DEPARTURE_DELAY', CAST(count(*) FILTER (WHERE abs(trunc(DEPARTURE_DELAY))
          > 2147483647) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'ARRIVAL_DELAY', CAST(count(*) FILTER (WHERE abs(trunc(ARRIVAL_DELAY))
          > 2147483647) AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'DISTANCE', CAST(count(*) FILTER (WHERE abs(DISTANCE) > 2147483647) AS BIGINT)
          FROM f_flights
UNION ALL SELECT 'f_flights', 'CANCELLED', CAST(count(*) FILTER (WHERE CANCELLED NOT BETWEEN -128 AND 127)
          AS BIGINT) FROM f_flights
UNION ALL SELECT 'f_flights', 'DIVERTED', CAST(count(*) FILTER (WHERE DIVERTED NOT BETWEEN -128 AND 127)
          AS BIGINT) FROM f_flights
"""
