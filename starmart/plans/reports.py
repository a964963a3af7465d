"""Punctuality reports over loaded flights.

Each report takes the frame of ``star.loaded_flights`` (or the stored star)
and groups a handful of columns.  Every grouping is a two-phase hash
aggregate: rows combine inside each task first, so a carrier or hub holding a
large share of all flights costs no more than any other key in the shuffle.
Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
per-task top-k merged once, never a global sort.

Means are of whole minutes, rounded to 4 decimals half away from zero
(``functions.measures.mean_4dp``).  Name groups compare names exactly, so two
codes sharing a name form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import day_type, is_weekend, weekday_from_monday
from starmart.functions.measures import mean_4dp, ratio_4dp, whole_minutes
from starmart.functions.names import fold_name
from starmart.operators.joins import MAX_BROADCAST_ROWS, lookup
from starmart.plans.duck import LOADED_FLIGHTS_CTE, mean_4dp as duck_mean

DEFAULT_TOP = 10
DEFAULT_MIN_FLIGHTS = 50_000


def _count() -> F.Column:
    return F.count(F.lit(1)).cast(T.LongType())


def _by_name(loaded: DataFrame, column: str, alias: str, collation: str | None, *aggs) -> DataFrame:
    """Group by a name, exactly or under a Spark collation such as ``UNICODE_CI_AI``.

    Under a collation, names equal but for case or accents form one group,
    reported under the smallest of its spellings.
    """
    if collation is None:
        return loaded.groupBy(F.col(column).alias(alias)).agg(*aggs)
    grouped = loaded.groupBy(F.collate(F.col(column), collation).alias("__name_key")).agg(
        F.min(column).alias(alias), *aggs)
    return grouped.drop("__name_key")


def top_airlines_by_delay(loaded: DataFrame, k: int = DEFAULT_TOP,
                          collation: str | None = None) -> DataFrame:
    """The ``k`` carrier names with the highest mean arrival delay."""
    return (_by_name(loaded, "airline_name", "airline_name", collation,
                     mean_4dp("ARRIVAL_DELAY").alias("average_delay"))
            .orderBy(F.desc("average_delay"), F.asc("airline_name"))
            .limit(k))


TOP_AIRLINES_BY_DELAY_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT airline_name, {duck_mean('arr_delay')} AS average_delay
FROM loaded GROUP BY airline_name
ORDER BY average_delay DESC, airline_name LIMIT 10
"""


def airport_delays(loaded: DataFrame, min_flights: int = DEFAULT_MIN_FLIGHTS,
                   k: int | None = DEFAULT_TOP, with_counts: bool = False,
                   collation: str | None = None) -> DataFrame:
    """Origin airport names with more than ``min_flights`` loaded departures,
    the ``k`` with the highest mean departure delay (all of them if ``k`` is None)."""
    grouped = (_by_name(loaded, "origin_name", "airport_name", collation,
                        _count().alias("total_flights"),
                        mean_4dp("DEPARTURE_DELAY").alias("average_departure_delay"))
                     .where(F.col("total_flights") > F.lit(min_flights))
                     .orderBy(F.desc("average_departure_delay"), F.asc("airport_name")))
    if k is not None:
        grouped = grouped.limit(k)
    cols = ["airport_name", "total_flights", "average_departure_delay"]
    return grouped.select(*(cols if with_counts else [cols[0], cols[2]]))


def top_airports_by_delay(loaded: DataFrame, min_flights: int = DEFAULT_MIN_FLIGHTS,
                          k: int = DEFAULT_TOP) -> DataFrame:
    """The airport report: name and mean departure delay of the busiest-enough airports."""
    return airport_delays(loaded, min_flights, k, with_counts=False)


def top_airports_with_counts(loaded: DataFrame, min_flights: int = DEFAULT_MIN_FLIGHTS,
                             k: int = DEFAULT_TOP) -> DataFrame:
    """The airport report with each airport's loaded departures."""
    return airport_delays(loaded, min_flights, k, with_counts=True)


def delay_totals(star) -> DataFrame:
    """Flights and summed minutes per month, for each group of the three delay reports.

    Sums of different loads can be added up, so reports stay current without a recount.
    Columns: month (such as 2015-09), report, group_name, flights, minutes.
    """
    rows = lookup(star.f_flights, star.d_airlines, "airline_id", "airline_id",
                  {"AIRLINE": "airline_name"}, "inner", checked=True)
    rows = lookup(rows, star.d_airports, "origin_airport_id", "airport_id",
                  {"AIRPORT": "origin_name"}, "inner", checked=True)
    rows = lookup(rows, star.d_time, "time_id", "time_id", {"date": "date"}, "inner", checked=True)
    groups = [("airline", F.col("airline_name"), "ARRIVAL_DELAY"),
              ("airport", F.col("origin_name"), "DEPARTURE_DELAY"),
              ("day_type", day_type(is_weekend("date")), "ARRIVAL_DELAY")]
    entries = F.inline(F.array(*[
        F.struct(F.lit(report).alias("report"), group.alias("group_name"),
                 whole_minutes(delay).alias("delay")) for report, group, delay in groups]))
    return rows.select(F.date_format("date", "yyyy-MM").alias("month"), entries).groupBy(
        "month", "report", "group_name").agg(_count().alias("flights"), F.sum("delay").alias("minutes"))


def reports_from_totals(totals: DataFrame) -> DataFrame:
    """All groups of the delay reports from stored ``delay_totals``: flights and mean delay.

    Means are rounded to 4 decimals, half away from zero.
    """
    sums = totals.groupBy("report", "group_name").agg(
        F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
    return sums.select("report", "group_name", "flights",
                       ratio_4dp("minutes", "flights").alias("average_delay"))


def top_airports_sql(min_flights: int, with_counts: bool) -> str:
    counts = "CAST(count(*) AS BIGINT) AS total_flights, " if with_counts else ""
    return LOADED_FLIGHTS_CTE + f"""
SELECT origin_name AS airport_name, {counts}{duck_mean('dep_delay')} AS average_departure_delay
FROM loaded GROUP BY origin_name HAVING count(*) > {int(min_flights)}
ORDER BY average_departure_delay DESC, airport_name LIMIT 10
"""


def weekday_weekend_delay(loaded: DataFrame) -> DataFrame:
    """Mean arrival delay on weekdays and on weekends, weekdays first."""
    return (loaded.groupBy(is_weekend("date").alias("is_weekend"))
                  .agg(mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))
                  .select("is_weekend", day_type("is_weekend").alias("day_type"),
                          "average_arrival_delay")
                  .orderBy("is_weekend"))


WEEKDAY_WEEKEND_DELAY_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT isodow(flight_date) >= 6 AS is_weekend,
       CASE WHEN isodow(flight_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY 1, 2 ORDER BY 1
"""


def airline_delay_all(loaded: DataFrame, collation: str | None = None) -> DataFrame:
    """Every carrier name with loaded flights: count and mean arrival and departure delay."""
    return _by_name(loaded, "airline_name", "airline_name", collation,
                    _count().alias("flights"),
                    mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"),
                    mean_4dp("DEPARTURE_DELAY").alias("average_departure_delay"))


AIRLINE_DELAY_ALL_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT airline_name, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('arr_delay')} AS average_arrival_delay,
       {duck_mean('dep_delay')} AS average_departure_delay
FROM loaded GROUP BY airline_name
"""


def airport_delay_all(loaded: DataFrame) -> DataFrame:
    """Every origin airport name with loaded departures and mean departure delay."""
    return airport_delays(loaded, min_flights=0, k=None, with_counts=True)


AIRPORT_DELAY_ALL_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT origin_name AS airport_name, CAST(count(*) AS BIGINT) AS total_flights,
       {duck_mean('dep_delay')} AS average_departure_delay
FROM loaded GROUP BY origin_name
"""


def destination_airport_delays(loaded: DataFrame) -> DataFrame:
    """The airport dimension in its destination role: arrivals and mean arrival delay."""
    return loaded.groupBy(F.col("DESTINATION_AIRPORT").alias("airport_code"),
                          F.col("destination_name").alias("airport_name")).agg(
        _count().alias("arrivals"),
        mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))


DESTINATION_AIRPORT_DELAYS_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT destination_code AS airport_code, destination_name AS airport_name,
       CAST(count(*) AS BIGINT) AS arrivals, {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY destination_code, destination_name
"""


def route_delays(loaded: DataFrame) -> DataFrame:
    """Per directed route: loaded flights, mean distance and mean arrival delay."""
    return loaded.groupBy(F.col("ORIGIN_AIRPORT").alias("origin_code"),
                          F.col("DESTINATION_AIRPORT").alias("destination_code")).agg(
        _count().alias("flights"),
        mean_4dp("DISTANCE").alias("average_distance"),
        mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))


ROUTE_DELAYS_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT origin_code, destination_code, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('DISTANCE')} AS average_distance,
       {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY origin_code, destination_code
"""


def busiest_routes(loaded: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` directed routes with the most loaded flights."""
    return (loaded.groupBy(F.col("ORIGIN_AIRPORT").alias("origin_code"),
                           F.col("DESTINATION_AIRPORT").alias("destination_code"))
                  .agg(_count().alias("flights"),
                       mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))
                  .orderBy(F.desc("flights"), F.asc("origin_code"), F.asc("destination_code"))
                  .limit(k))


BUSIEST_ROUTES_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT origin_code, destination_code, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY origin_code, destination_code
ORDER BY flights DESC, origin_code, destination_code LIMIT 10
"""


def monthly_airline_delay(loaded: DataFrame) -> DataFrame:
    """Per carrier name and calendar month: loaded flights and mean arrival delay."""
    return loaded.groupBy(F.col("airline_name"), F.year("date").alias("year"),
                          F.month("date").alias("month")).agg(
        _count().alias("flights"),
        mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))


MONTHLY_AIRLINE_DELAY_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT airline_name, yr AS year, mon AS month, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY airline_name, yr, mon
"""


def day_of_week_delay(loaded: DataFrame) -> DataFrame:
    """Per day of week (Monday 0): loaded flights and mean departure and arrival delay."""
    return loaded.groupBy(weekday_from_monday("date").alias("day_of_week")).agg(
        _count().alias("flights"),
        mean_4dp("DEPARTURE_DELAY").alias("average_departure_delay"),
        mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))


DAY_OF_WEEK_DELAY_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT CAST(isodow(flight_date) - 1 AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('dep_delay')} AS average_departure_delay,
       {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY 1
"""


def airline_day_type_delay(loaded: DataFrame) -> DataFrame:
    """Per carrier name and weekend flag: loaded flights and mean arrival delay."""
    return (loaded.groupBy(F.col("airline_name"), is_weekend("date").alias("is_weekend"))
                  .agg(_count().alias("flights"),
                       mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))
                  .select("airline_name", "is_weekend", day_type("is_weekend").alias("day_type"),
                          "flights", "average_arrival_delay"))


AIRLINE_DAY_TYPE_DELAY_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT airline_name, isodow(flight_date) >= 6 AS is_weekend,
       CASE WHEN isodow(flight_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS flights, {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY 1, 2, 3
"""


def airline_origin_delay(loaded: DataFrame) -> DataFrame:
    """Per carrier code and origin airport code: loaded flights and mean departure delay."""
    return loaded.groupBy(F.col("AIRLINE").alias("airline_code"),
                          F.col("ORIGIN_AIRPORT").alias("origin_code")).agg(
        _count().alias("flights"),
        mean_4dp("DEPARTURE_DELAY").alias("average_departure_delay"))


AIRLINE_ORIGIN_DELAY_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT airline_code, origin_code, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('dep_delay')} AS average_departure_delay
FROM loaded GROUP BY airline_code, origin_code
"""


def airline_delay_folded_names(loaded: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier delays grouped by a case- and accent-folded name.

    The fold runs once per carrier lookup row (a bounded list), and the folded
    key then reaches the flights through a broadcast lookup on the carrier code.
    """
    keys = airlines.select("IATA_CODE", fold_name(F.col("AIRLINE")).alias("name_key"))
    keyed = lookup(loaded.select("AIRLINE", "ARRIVAL_DELAY"), keys, "AIRLINE", "IATA_CODE",
                   {"name_key": "name_key"}, "inner")
    return keyed.groupBy("name_key").agg(
        _count().alias("flights"),
        mean_4dp("ARRIVAL_DELAY").alias("average_arrival_delay"))


# DuckDB's strip_accents removes combining marks after decomposition, as the fold does.
AIRLINE_DELAY_FOLDED_NAMES_SQL = LOADED_FLIGHTS_CTE + f"""
SELECT lower(strip_accents(airline_name)) AS name_key, CAST(count(*) AS BIGINT) AS flights,
       {duck_mean('arr_delay')} AS average_arrival_delay
FROM loaded GROUP BY 1
"""


def airport_traffic(loaded: DataFrame, airports: DataFrame) -> DataFrame:
    """Per lookup airport, loaded departures and arrivals (0 when none).

    Departures and arrivals are counted by one pass over the flights (one row
    per role) and joined to the airport list, which is bounded.
    """
    roles = loaded.select(F.explode(F.array(
        F.struct(F.col("ORIGIN_AIRPORT").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("DESTINATION_AIRPORT").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("r")).select("r.*")
    counts = roles.groupBy("code").agg(F.sum("dep").cast(T.LongType()).alias("departures"),
                                       F.sum("arr").cast(T.LongType()).alias("arrivals"))
    # Loaded flights carry only codes that matched the airport list, so
    # ``counts`` has at most one row per lookup airport: once the (small)
    # list is within the broadcast bound, so are the counts.
    list_ok = airports.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return (airports.select(F.col("IATA_CODE").alias("airport_code"))
                    .join(F.broadcast(counts) if list_ok else counts,
                          F.col("airport_code") == F.col("code"), "left")
                    .select("airport_code",
                            F.coalesce("departures", F.lit(0)).cast(T.LongType()).alias("departures"),
                            F.coalesce("arrivals", F.lit(0)).cast(T.LongType()).alias("arrivals")))


AIRPORT_TRAFFIC_SQL = LOADED_FLIGHTS_CTE + """
SELECT a.IATA_CODE AS airport_code,
       CAST((SELECT count(*) FROM loaded l WHERE l.origin_code = a.IATA_CODE) AS BIGINT) AS departures,
       CAST((SELECT count(*) FROM loaded l WHERE l.destination_code = a.IATA_CODE) AS BIGINT) AS arrivals
FROM airports a
"""


def approx_arrival_delay_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per carrier name: exact flight count and approximate p50, p90, p99 of arrival delay.

    ``percentile_approx`` keeps a mergeable sketch per group, combined across
    tasks, with rank error at most 1/accuracy.
    """
    q = F.percentile_approx("ARRIVAL_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (loaded.groupBy("airline_name")
                  .agg(_count().alias("flights"), q.alias("q"))
                  .select("airline_name", "flights",
                          F.col("q")[0].cast(T.IntegerType()).alias("p50"),
                          F.col("q")[1].cast(T.IntegerType()).alias("p90"),
                          F.col("q")[2].cast(T.IntegerType()).alias("p99")))


def route_edges(loaded: DataFrame) -> DataFrame:
    """Distinct directed routes (origin code, destination code) of loaded flights."""
    return loaded.select(F.col("ORIGIN_AIRPORT").alias("src"),
                         F.col("DESTINATION_AIRPORT").alias("dst")).distinct()


def route_weights(loaded: DataFrame) -> DataFrame:
    """Directed routes with their number of loaded flights: src, dst, weight."""
    return loaded.groupBy(F.col("ORIGIN_AIRPORT").alias("src"),
                          F.col("DESTINATION_AIRPORT").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


# Breadth-first reach as a keyed recursive query: each (source, target) pair is
# kept once, at the round that first reached it, so ``hops`` is the shortest.
ROUTE_REACHABILITY_SQL = LOADED_FLIGHTS_CTE + """
, routes AS (SELECT DISTINCT origin_code AS s, destination_code AS t FROM loaded),
edges AS (SELECT s, t FROM routes WHERE s <> t),
reach AS (
  SELECT * FROM (
    WITH RECURSIVE r(s, t, hops) USING KEY (s, t) AS (
      SELECT s, t, 1 FROM edges
      UNION
      SELECT r.s, e.t, r.hops + 1 FROM r JOIN edges e ON r.t = e.s
      WHERE r.s <> e.t AND NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.s = r.s AND x.t = e.t)
    ) SELECT * FROM r)
)
SELECT o.s AS airport_code, CAST(count(r.t) AS BIGINT) AS reachable, CAST(max(r.hops) AS INTEGER) AS max_hops
FROM (SELECT DISTINCT s FROM routes) o LEFT JOIN reach r ON r.s = o.s GROUP BY o.s
"""
