"""Building blocks of the DuckDB SQL kept beside each query as its expected answer.

These strings are not used by the Spark jobs.  Tests run them in DuckDB over
the same source tables (registered as views ``flights``, ``airlines`` and
``airports``) and compare the answers with the Spark jobs'.
"""


def mean_4dp(expr: str) -> str:
    """Mean of an integer expression rounded to 4 decimals, half away from zero,
    in exact integer arithmetic (no floating-point ties)."""
    s, n = f"sum({expr})", f"count({expr})"
    return f"CAST(sign({s}) * ((20000 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 10000"


# Flights the star loads: six measures present (null or NaN is missing) and all
# three codes equal to a lookup code.  Delays truncated toward zero.
LOADED_FLIGHTS_CTE = """
WITH loaded AS (
  SELECT f.ROW_NUM, make_date(f.YEAR, f.MONTH, f.DAY) AS flight_date,
         CAST(f.YEAR AS INTEGER) AS yr, CAST(f.MONTH AS INTEGER) AS mon,
         f.AIRLINE AS airline_code, f.ORIGIN_AIRPORT AS origin_code,
         f.DESTINATION_AIRPORT AS destination_code,
         a.AIRLINE AS airline_name, o.AIRPORT AS origin_name, d.AIRPORT AS destination_name,
         CAST(trunc(f.DEPARTURE_DELAY) AS INTEGER) AS dep_delay,
         CAST(trunc(f.ARRIVAL_DELAY) AS INTEGER) AS arr_delay,
         f.AIR_TIME, f.DISTANCE, f.CANCELLED, f.DIVERTED
  FROM flights f
  JOIN airlines a ON f.AIRLINE = a.IATA_CODE
  JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
  JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
  WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
    AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
    AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
    AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
)
"""

# The star built in DuckDB the same way: ids by file order, calendar of raw
# dates, fact numbered by ROW_NUM.
STAR_CTE = """
WITH d_airlines AS (
  SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS airline_id, IATA_CODE, AIRLINE
  FROM airlines
), d_airports AS (
  SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS airport_id, IATA_CODE, AIRPORT,
         CITY, STATE, COUNTRY, LATITUDE, LONGITUDE
  FROM airports
), d_time AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS time_id, d AS date
  FROM (SELECT DISTINCT make_date(YEAR, MONTH, DAY) AS d FROM flights)
), f_flights AS (
  SELECT CAST(row_number() OVER (ORDER BY f.ROW_NUM) AS BIGINT) AS flight_id,
         t.time_id, a.airline_id, o.airport_id AS origin_airport_id,
         d.airport_id AS destination_airport_id,
         f.DEPARTURE_DELAY, f.ARRIVAL_DELAY, f.AIR_TIME, f.DISTANCE, f.CANCELLED, f.DIVERTED
  FROM flights f
  JOIN d_time t ON make_date(f.YEAR, f.MONTH, f.DAY) = t.date
  JOIN d_airlines a ON f.AIRLINE = a.IATA_CODE
  JOIN d_airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
  JOIN d_airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
  WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
    AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
    AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
    AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
)
"""
