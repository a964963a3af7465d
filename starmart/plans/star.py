"""The star schema: three dimensions, the staged and resolved flights, and the fact.

Dimensions are small and bounded (two lookup lists and the calendar of flight
dates), so they are numbered with a global window and joined by broadcast.  The
fact never passes through a single task: its running id is assigned by range
(see ``operators.keys.running_id``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.dates import flight_date, is_weekend, weekday_from_monday
from starmart.functions.measures import present, whole_minutes
from starmart.operators.joins import lookup
from starmart.operators.keys import positional_id, running_id
from starmart.session import checkpoint_root
from starmart.sources.tables import FlightSources

# Column giving the lookup lists' file order; the CSV reader names it "position".
FILE_ORDER = "LINE_NO"


@dataclass(frozen=True)
class Star:
    """The four star tables, named as they are stored."""

    d_airlines: DataFrame
    d_airports: DataFrame
    d_time: DataFrame
    f_flights: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables in store order: dimensions first, then the fact."""
        return {"d_airlines": self.d_airlines, "d_airports": self.d_airports,
                "d_time": self.d_time, "f_flights": self.f_flights}

    def conformed(self) -> "Star":
        """The star cast to its storage schema (raises on values that do not fit)."""
        return Star(**{name: schemas.conform(df, schemas.STAR_SCHEMAS[name])
                       for name, df in self.tables().items()})

    def persisted(self) -> "Star":
        """The star with the tables built from the flights kept after first use.

        A load reads the fact several times (every constraint check, then the
        write); keeping it avoids rebuilding it from the raw records each time.
        The build is deterministic, so a partition lost with an executor is
        recomputed to the same rows.
        """
        level = StorageLevel.MEMORY_AND_DISK
        return Star(d_airlines=self.d_airlines, d_airports=self.d_airports,
                    d_time=self.d_time.persist(level), f_flights=self.f_flights.persist(level))

    def unpersist(self) -> None:
        self.d_time.unpersist()
        self.f_flights.unpersist()


# ---------------------------------------------------------------- dimensions

def airline_rows(airlines: DataFrame, order_by: str = FILE_ORDER) -> DataFrame:
    """Every carrier lookup row with ``airline_id`` 1..n in file order; no cleaning."""
    numbered = positional_id(airlines.select(order_by, "IATA_CODE", "AIRLINE"),
                             "airline_id", [order_by])
    return numbered.select("airline_id", "IATA_CODE", "AIRLINE")


def airport_rows(airports: DataFrame, order_by: str = FILE_ORDER) -> DataFrame:
    """Every airport lookup row with ``airport_id`` 1..n in file order.

    Coordinates keep their source type; ``dim_airports`` casts them.
    """
    cols = [f.name for f in schemas.AIRPORTS_SOURCE.fields]
    numbered = positional_id(airports.select(order_by, *cols), "airport_id", [order_by])
    return numbered.select("airport_id", *cols)


def dim_airlines(airlines: DataFrame, order_by: str = FILE_ORDER) -> DataFrame:
    """Carrier dimension ``d_airlines``."""
    return schemas.conform(airline_rows(airlines, order_by), schemas.D_AIRLINES)


def dim_airports(airports: DataFrame, order_by: str = FILE_ORDER) -> DataFrame:
    """Airport dimension ``d_airports``; coordinates as decimal(11,8), half-up."""
    return schemas.conform(airport_rows(airports, order_by), schemas.D_AIRPORTS)


def dim_time(flights: DataFrame) -> DataFrame:
    """Calendar dimension ``d_time`` of the dates present in the raw flights.

    Built from all raw rows, before any is dropped, so a date whose flights are
    all rejected keeps its row; a day without flights has none.  Date parts are
    derived after the ``distinct``, once per date.
    """
    return numbered_dates(flights.select(flight_date().alias("date")).distinct())


def numbered_dates(dates: DataFrame) -> DataFrame:
    """``d_time`` of the given distinct dates, numbered in their order."""
    numbered = positional_id(dates, "time_id", ["date"])
    return numbered.select(
        "time_id", "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_from_monday("date").alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
    )


def calendar(flights: DataFrame) -> DataFrame:
    """``dim_time`` computed once and kept in the shared checkpoint folder.

    The calendar costs a pass over all flights; counting, joining and checking it
    then read the stored copy.
    """
    checkpoint_root(flights.sparkSession)
    return dim_time(flights).checkpoint()


# ---------------------------------------------------------------- flights

def stage_flights(flights: DataFrame) -> DataFrame:
    """Project raw flights to date, three codes and six measures, dropping rows
    that lack a delay or air time (null or NaN).  Repeated rows are kept."""
    required = [present(c) for c in schemas.REQUIRED_MEASURES]
    keep = required[0] & required[1] & required[2]
    return flights.where(keep).select(
        F.col("ROW_NUM").cast(T.LongType()).alias("ROW_NUM"),
        flight_date().alias("date"),
        *schemas.FLIGHT_CODES,
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in schemas.REQUIRED_MEASURES],
        *[F.col(c).cast(T.IntegerType()).alias(c) for c in schemas.OTHER_MEASURES],
    )


def _attach_keys(staged: DataFrame, d_time: DataFrame, d_airlines: DataFrame,
                 d_airports: DataFrame, how: str, names: bool = False) -> DataFrame:
    """Replace date and codes by dimension ids through four broadcast lookups."""
    out = lookup(staged, d_time, "date", "date", {"time_id": "time_id"}, how, checked=True)
    airline_take = {"airline_id": "airline_id"}
    origin_take = {"airport_id": "origin_airport_id"}
    destination_take = {"airport_id": "destination_airport_id"}
    if names:
        airline_take["AIRLINE"] = "airline_name"
        origin_take["AIRPORT"] = "origin_name"
        destination_take["AIRPORT"] = "destination_name"
    out = lookup(out, d_airlines, "AIRLINE", "IATA_CODE", airline_take, how)
    out = lookup(out, d_airports, "ORIGIN_AIRPORT", "IATA_CODE", origin_take, how)
    return lookup(out, d_airports, "DESTINATION_AIRPORT", "IATA_CODE", destination_take, how)


def resolve_flight_keys(staged: DataFrame, d_time: DataFrame, d_airlines: DataFrame,
                        d_airports: DataFrame) -> DataFrame:
    """Staged flights with date and codes replaced by ids; a miss leaves a null id.

    Codes match exactly: lower-case, blank-padded, numeric and null codes give
    null.  Lookup codes are unique (checked before any store), so no row
    multiplies.
    """
    resolved = _attach_keys(staged, d_time, d_airlines, d_airports, "left")
    return resolved.select(
        "ROW_NUM", "time_id", "airline_id", "origin_airport_id", "destination_airport_id",
        *schemas.REQUIRED_MEASURES, *schemas.OTHER_MEASURES)


def loadable(flights: DataFrame) -> DataFrame:
    """Raw rows with all six measures present; only key resolution may still reject them."""
    measures = [present(c) for c in schemas.REQUIRED_MEASURES]
    measures += [F.col(c).isNotNull() for c in schemas.OTHER_MEASURES]
    cond = measures[0]
    for m in measures[1:]:
        cond = cond & m
    return stage_flights(flights.where(cond))


def loaded_flights(sources: FlightSources) -> DataFrame:
    """Flights the star loads, with codes, ids, lookup names and whole-minute delays.

    A flight loads when its six measures are present and its carrier, origin
    and destination codes each equal a lookup code exactly.  Repeats are kept.
    The lookups are inner broadcast joins: the row filter reaches the Parquet
    scan and each lookup ships only its key, id and name.

    Columns: ROW_NUM, date, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
    airline_id, origin_airport_id, destination_airport_id, airline_name,
    origin_name, destination_name, DEPARTURE_DELAY and ARRIVAL_DELAY (int,
    truncated), AIR_TIME (double), DISTANCE, CANCELLED and DIVERTED (int).
    """
    staged = loadable(sources.flights)
    d_airlines = airline_rows(sources.airlines)
    d_airports = airport_rows(sources.airports)
    out = lookup(staged, d_airlines, "AIRLINE", "IATA_CODE",
                 {"airline_id": "airline_id", "AIRLINE": "airline_name"}, "inner")
    out = lookup(out, d_airports, "ORIGIN_AIRPORT", "IATA_CODE",
                 {"airport_id": "origin_airport_id", "AIRPORT": "origin_name"}, "inner")
    out = lookup(out, d_airports, "DESTINATION_AIRPORT", "IATA_CODE",
                 {"airport_id": "destination_airport_id", "AIRPORT": "destination_name"}, "inner")
    return (out.withColumn("DEPARTURE_DELAY", whole_minutes("DEPARTURE_DELAY"))
               .withColumn("ARRIVAL_DELAY", whole_minutes("ARRIVAL_DELAY")))


def keyed_flights(flights: DataFrame, d_time: DataFrame, d_airlines: DataFrame,
                  d_airports: DataFrame) -> DataFrame:
    """The fact before numbering and storage casts: loaded flights with their ids.

    Delays keep their source values here so the domain check can see them.
    """
    return _attach_keys(loadable(flights), d_time, d_airlines, d_airports, "inner").select(
        "ROW_NUM", "time_id", "airline_id", "origin_airport_id", "destination_airport_id",
        "DEPARTURE_DELAY", "ARRIVAL_DELAY", "AIR_TIME", *schemas.OTHER_MEASURES)


def number_flights(keyed: DataFrame, flights: DataFrame, partitions: int | None = None,
                   after: int = 0) -> DataFrame:
    """Add a running ``flight_id``, counting on from ``after`` in ``ROW_NUM`` order.

    Rows sharing a ``ROW_NUM`` are identical copies, so their order among themselves
    is free.  Range bounds are sampled from the raw ``flights``' ROW_NUM column alone
    rather than from the joined rows; they only balance the ranges.
    """
    numbered = running_id(keyed, "flight_id", ["ROW_NUM"], partitions,
                          bounds_from=flights.select(F.col("ROW_NUM").cast(T.LongType())))
    return numbered.drop("ROW_NUM").withColumn("flight_id", F.col("flight_id") + F.lit(after))


def build_star(sources: FlightSources, partitions: int | None = None, numbered: bool = True,
               dates: DataFrame | None = None) -> Star:
    """The star before storage casts; ``.conformed()`` gives the stored types.

    Without ``numbered`` the fact lacks ``flight_id``, which is enough for checks that
    don't use it and saves the shuffle of its rows.  ``dates`` are the flights' distinct
    dates, if they are known already; finding them takes a pass over the flights.
    """
    d_time = calendar(sources.flights) if dates is None else numbered_dates(dates).checkpoint()
    d_airlines, d_airports = airline_rows(sources.airlines), airport_rows(sources.airports)
    fact = keyed_flights(sources.flights, d_time, d_airlines, d_airports)
    return Star(d_airlines=d_airlines, d_airports=d_airports, d_time=d_time,
                f_flights=number_flights(fact, sources.flights, partitions) if numbered else fact)


def fact_flights(sources: FlightSources, partitions: int | None = None) -> DataFrame:
    """Fact table ``f_flights``: delays truncated to int, air time float, flags tinyint."""
    return schemas.conform(build_star(sources, partitions).f_flights, schemas.F_FLIGHTS)


# ---------------------------------------------------------------- answer SQL (DuckDB)

DIM_AIRLINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS airline_id, IATA_CODE, AIRLINE
FROM airlines
"""

DIM_AIRPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS airport_id,
       IATA_CODE, AIRPORT, CITY, STATE, COUNTRY,
       CAST(CAST(LATITUDE AS VARCHAR) AS DECIMAL(11, 8)) AS LATITUDE,
       CAST(CAST(LONGITUDE AS VARCHAR) AS DECIMAL(11, 8)) AS LONGITUDE
FROM airports
"""

DIM_TIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS time_id, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT make_date(YEAR, MONTH, DAY) AS d FROM flights)
"""

STAGE_FLIGHTS_SQL = """
SELECT CAST(ROW_NUM AS BIGINT) AS ROW_NUM, make_date(YEAR, MONTH, DAY) AS date,
       AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
       DEPARTURE_DELAY, ARRIVAL_DELAY, AIR_TIME,
       CAST(DISTANCE AS INTEGER) AS DISTANCE, CAST(CANCELLED AS INTEGER) AS CANCELLED,
       CAST(DIVERTED AS INTEGER) AS DIVERTED
FROM flights
WHERE DEPARTURE_DELAY IS NOT NULL AND NOT isnan(DEPARTURE_DELAY)
  AND ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)
  AND AIR_TIME IS NOT NULL AND NOT isnan(AIR_TIME)
"""

RESOLVE_FLIGHT_KEYS_SQL = """
WITH s AS (""" + STAGE_FLIGHTS_SQL + """),
a AS (SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS id, IATA_CODE FROM airlines),
p AS (SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS id, IATA_CODE FROM airports),
t AS (SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS id, d
      FROM (SELECT DISTINCT make_date(YEAR, MONTH, DAY) AS d FROM flights))
SELECT s.ROW_NUM, t.id AS time_id, a.id AS airline_id, o.id AS origin_airport_id,
       de.id AS destination_airport_id, s.DEPARTURE_DELAY, s.ARRIVAL_DELAY, s.AIR_TIME,
       s.DISTANCE, s.CANCELLED, s.DIVERTED
FROM s
LEFT JOIN t ON s.date = t.d
LEFT JOIN a ON s.AIRLINE = a.IATA_CODE
LEFT JOIN p o ON s.ORIGIN_AIRPORT = o.IATA_CODE
LEFT JOIN p de ON s.DESTINATION_AIRPORT = de.IATA_CODE
"""



def fact_ctes(flights: str = "flights", delivery: str = "0", dates_by: str | None = None,
              extra: str = "") -> str:
    """Fact table over the rows of ``flights``, as the end of a WITH clause.

    Ids follow the ``delivery`` expression first, then the date or ``ROW_NUM``; dates may
    follow another one, ``dates_by``.  ``extra`` columns come last.
    """
    return f"""
a AS (SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS id, IATA_CODE FROM airlines),
p AS (SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS id, IATA_CODE FROM airports),
t AS (SELECT CAST(row_number() OVER (ORDER BY nth, d) AS INTEGER) AS id, d
      FROM (SELECT make_date(YEAR, MONTH, DAY) AS d, min({dates_by or delivery}) AS nth FROM {flights} GROUP BY 1))
SELECT CAST(row_number() OVER (ORDER BY {delivery}, f.ROW_NUM) AS BIGINT) AS flight_id,
       t.id AS time_id, a.id AS airline_id, o.id AS origin_airport_id,
       de.id AS destination_airport_id,
       CAST(trunc(f.DEPARTURE_DELAY) AS INTEGER) AS DEPARTURE_DELAY,
       CAST(trunc(f.ARRIVAL_DELAY) AS INTEGER) AS ARRIVAL_DELAY,
       CAST(f.AIR_TIME AS FLOAT) AS AIR_TIME, CAST(f.DISTANCE AS INTEGER) AS DISTANCE,
       CAST(f.CANCELLED AS TINYINT) AS CANCELLED, CAST(f.DIVERTED AS TINYINT) AS DIVERTED{extra}
FROM {flights} f
JOIN t ON make_date(f.YEAR, f.MONTH, f.DAY) = t.d
JOIN a ON f.AIRLINE = a.IATA_CODE
JOIN p o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN p de ON f.DESTINATION_AIRPORT = de.IATA_CODE
WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
  AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
  AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
  AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
"""


FACT_FLIGHTS_SQL = "WITH " + fact_ctes()
