"""Profiles and audits of the raw flight records, before and around the load.

All of them read the raw rows once and aggregate with map-side combining;
lookup codes reach the tasks through broadcast flag joins of the (bounded)
lookup lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.dates import flight_date
from starmart.functions.measures import present
from starmart.operators.keys import positional_id
from starmart.operators.profile import fixed_histogram, histogram_bin, value_frequencies
from starmart.operators.quality import flag_match
from starmart.plans.duck import LOADED_FLIGHTS_CTE
from starmart.plans.repair import distinct_flights
from starmart.sources.tables import FlightSources

HISTOGRAM_RANGE = (-60.0, 180.0)
HISTOGRAM_BINS = 120


def _count() -> F.Column:
    return F.count(F.lit(1)).cast(T.LongType())


def airline_frequencies(flights: DataFrame) -> DataFrame:
    """Rows per carrier code as delivered (odd codes their own rows, nulls left out)."""
    return value_frequencies(flights, "AIRLINE", "airline_code")


AIRLINE_FREQUENCIES_SQL = """
SELECT AIRLINE AS airline_code, CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE AIRLINE IS NOT NULL GROUP BY AIRLINE ORDER BY flights DESC, airline_code
"""


def delay_histogram(flights: DataFrame, column: str = "ARRIVAL_DELAY",
                    low: float = HISTOGRAM_RANGE[0], high: float = HISTOGRAM_RANGE[1],
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Fixed-range histogram of a raw delay column, all bins returned."""
    return fixed_histogram(flights, column, low, high, bins)


def histogram_sql(column: str) -> str:
    return f"""
WITH b AS (SELECT CAST(least(floor(({column} + 60) / 2), 119) AS INTEGER) AS bin
           FROM flights WHERE {column} IS NOT NULL AND NOT isnan({column})
             AND {column} BETWEEN -60 AND 180)
SELECT CAST(r.i AS INTEGER) AS bin, CAST(-60 + 2 * r.i AS DOUBLE) AS bin_start,
       CAST(-58 + 2 * r.i AS DOUBLE) AS bin_end,
       CAST((SELECT count(*) FROM b WHERE b.bin = r.i) AS BIGINT) AS flights
FROM range(120) r(i) ORDER BY bin
"""


def _code_flags(sources: FlightSources, flights: DataFrame | None = None) -> DataFrame:
    """Raw rows with flags for carrier, origin and destination codes found in the lookups."""
    rows = sources.flights if flights is None else flights
    out = flag_match(rows, "AIRLINE", sources.airlines, "IATA_CODE", "airline_ok")
    out = flag_match(out, "ORIGIN_AIRPORT", sources.airports, "IATA_CODE", "origin_ok")
    return flag_match(out, "DESTINATION_AIRPORT", sources.airports, "IATA_CODE", "destination_ok")


def _measures_present() -> F.Column:
    cond = present(schemas.REQUIRED_MEASURES[0])
    for c in schemas.REQUIRED_MEASURES[1:]:
        cond = cond & present(c)
    return cond


def _loadable_row() -> F.Column:
    cond = _measures_present()
    for c in schemas.OTHER_MEASURES:
        cond = cond & F.col(c).isNotNull()
    return cond & F.col("airline_ok") & F.col("origin_ok") & F.col("destination_ok")


def reject_counts(sources: FlightSources) -> DataFrame:
    """Raw rows, rows lacking a delay or air time, other rejected rows, loaded rows.

    One pass; ``raw_rows = missing_measures + rejected_rows + loaded_rows``.
    """
    used = sources.flights.select(*schemas.FLIGHT_CODES, *schemas.REQUIRED_MEASURES,
                                  *schemas.OTHER_MEASURES)
    flagged = _code_flags(sources, used)
    return flagged.agg(
        _count().alias("raw_rows"),
        F.count_if(~_measures_present()).cast(T.LongType()).alias("missing_measures"),
        F.count_if(_measures_present() & ~_loadable_row()).cast(T.LongType()).alias("rejected_rows"),
        F.count_if(_loadable_row()).cast(T.LongType()).alias("loaded_rows"))


def flight_profile(sources: FlightSources) -> DataFrame:
    """Everything a load reports about the raw flights, in one pass: (kind, value, flights).

    Kinds are 'airline' (carrier codes), 'bin' (of the arrival-delay histogram), 'date' and
    'outcome': 'missing_measures', 'rejected_rows' or 'loaded_rows', as in ``reject_counts``.
    Each row counts once per kind; the counts combine inside the tasks.
    """
    outcome = (F.when(~_measures_present(), "missing_measures").when(~_loadable_row(), "rejected_rows")
               .otherwise("loaded_rows"))
    values = {"airline": F.col("AIRLINE"), "date": flight_date().cast("string"), "outcome": outcome,
              "bin": histogram_bin("ARRIVAL_DELAY", *HISTOGRAM_RANGE, HISTOGRAM_BINS).cast("string")}
    entries = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value"))
                                 for kind, value in values.items()]))
    return _code_flags(sources).select(entries).groupBy("kind", "value").agg(_count().alias("flights"))


def profiled(profile: DataFrame, kind: str, name: str, data_type: str = "string") -> DataFrame:
    """The non-null values of one kind in ``flight_profile``, as column ``name``, with their counts."""
    return profile.where((F.col("kind") == kind) & F.col("value").isNotNull()).select(
        F.col("value").cast(data_type).alias(name), "flights")


def profiled_outcomes(profile: DataFrame) -> DataFrame:
    """``reject_counts`` from ``flight_profile``."""
    outcomes = ("missing_measures", "rejected_rows", "loaded_rows")
    sums = [F.coalesce(F.sum(F.when(F.col("value") == o, F.col("flights"))), F.lit(0)).alias(o)
            for o in outcomes]
    return profile.where("kind = 'outcome'").agg(
        F.coalesce(F.sum("flights"), F.lit(0)).alias("raw_rows"), *sums)


def loaded_records(sources: FlightSources) -> DataFrame:
    """Raw rows that the load takes, with all their columns; repeated rows kept."""
    return _code_flags(sources).where(_loadable_row()).select(*sources.flights.columns)


def rejected_flights(sources: FlightSources) -> DataFrame:
    """Raw rows that the load leaves out, with all their columns and ``failed_columns``.

    ``failed_columns`` names every column at fault: codes missing from the lookups, then
    missing measures.  One pass, repeated rows kept.
    """
    passed = {"AIRLINE": F.col("airline_ok"), "ORIGIN_AIRPORT": F.col("origin_ok"),
              "DESTINATION_AIRPORT": F.col("destination_ok")}
    passed |= {c: present(c) for c in schemas.REQUIRED_MEASURES}
    passed |= {c: F.col(c).isNotNull() for c in schemas.OTHER_MEASURES}
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(c)) for c, ok in passed.items()]))
    return _code_flags(sources).withColumn("failed_columns", failed).where(
        F.size("failed_columns") > 0).select(*sources.flights.columns, "failed_columns")


REJECT_COUNTS_SQL = LOADED_FLIGHTS_CTE + """
, m AS (SELECT count(*) AS n FROM flights
        WHERE DEPARTURE_DELAY IS NULL OR isnan(DEPARTURE_DELAY) OR ARRIVAL_DELAY IS NULL
           OR isnan(ARRIVAL_DELAY) OR AIR_TIME IS NULL OR isnan(AIR_TIME))
SELECT CAST((SELECT count(*) FROM flights) AS BIGINT) AS raw_rows,
       CAST((SELECT n FROM m) AS BIGINT) AS missing_measures,
       CAST((SELECT count(*) FROM flights) - (SELECT n FROM m) - (SELECT count(*) FROM loaded) AS BIGINT)
         AS rejected_rows,
       CAST((SELECT count(*) FROM loaded) AS BIGINT) AS loaded_rows
"""


def _airport_flags(flights: DataFrame, airports: DataFrame) -> DataFrame:
    out = flag_match(flights, "ORIGIN_AIRPORT", airports, "IATA_CODE", "origin_ok")
    return flag_match(out, "DESTINATION_AIRPORT", airports, "IATA_CODE", "destination_ok")


def orphan_airport_audit(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw rows whose origin, destination, or either code names no lookup airport.

    A null code is unmatched; each row counts once in ``orphan_records``.
    """
    flagged = _airport_flags(flights.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"), airports)
    return flagged.agg(
        F.count_if(~F.col("origin_ok")).cast(T.LongType()).alias("orphan_origin"),
        F.count_if(~F.col("destination_ok")).cast(T.LongType()).alias("orphan_destination"),
        F.count_if(~(F.col("origin_ok") & F.col("destination_ok"))).cast(T.LongType())
         .alias("orphan_records"))


_ORPHAN_FLAGS_CTE = """
WITH fl AS (
  SELECT f.*, f.ORIGIN_AIRPORT IN (SELECT IATA_CODE FROM airports) IS TRUE AS origin_ok,
         f.DESTINATION_AIRPORT IN (SELECT IATA_CODE FROM airports) IS TRUE AS destination_ok
  FROM flights f
)
"""

ORPHAN_AIRPORT_AUDIT_SQL = _ORPHAN_FLAGS_CTE + """
SELECT CAST(count(*) FILTER (WHERE NOT origin_ok) AS BIGINT) AS orphan_origin,
       CAST(count(*) FILTER (WHERE NOT destination_ok) AS BIGINT) AS orphan_destination,
       CAST(count(*) FILTER (WHERE NOT (origin_ok AND destination_ok)) AS BIGINT) AS orphan_records
FROM fl
"""


def orphan_records_by_month(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per flight year and month: raw rows and rows with an unmatched airport code."""
    flagged = _airport_flags(
        flights.select("YEAR", "MONTH", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"), airports)
    return flagged.groupBy(F.col("YEAR").cast(T.IntegerType()).alias("year"),
                           F.col("MONTH").cast(T.IntegerType()).alias("month")).agg(
        _count().alias("flights"),
        F.count_if(~(F.col("origin_ok") & F.col("destination_ok"))).cast(T.LongType())
         .alias("orphan_records"))


ORPHAN_RECORDS_BY_MONTH_SQL = _ORPHAN_FLAGS_CTE + """
SELECT CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE NOT (origin_ok AND destination_ok)) AS BIGINT) AS orphan_records
FROM fl GROUP BY 1, 2
"""


def orphan_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per role and unmatched airport code (null one code of its own): rows using it.

    Both roles come from one pass: each row yields an (origin) and a
    (destination) entry, the unmatched ones are kept by a broadcast anti join
    against the lookup codes, and the counts combine map-side.
    """
    roles = flights.select(F.explode(F.array(
        F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
    )).alias("r")).select("r.*")
    codes = airports.select(F.col("IATA_CODE").alias("__known")).where("__known IS NOT NULL").distinct()
    unmatched = roles.join(codes, F.col("code") == F.col("__known"), "left_anti")
    return unmatched.groupBy("role", "code").agg(_count().alias("flights"))


ORPHAN_AIRPORT_CODES_SQL = _ORPHAN_FLAGS_CTE + """
SELECT 'origin' AS role, ORIGIN_AIRPORT AS code, CAST(count(*) AS BIGINT) AS flights
FROM fl WHERE NOT origin_ok GROUP BY ORIGIN_AIRPORT
UNION ALL
SELECT 'destination' AS role, DESTINATION_AIRPORT AS code, CAST(count(*) AS BIGINT) AS flights
FROM fl WHERE NOT destination_ok GROUP BY DESTINATION_AIRPORT
"""


def orphan_airline_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier code that names no lookup carrier (null included): rows using it."""
    codes = airlines.select(F.col("IATA_CODE").alias("__known")).where("__known IS NOT NULL").distinct()
    unmatched = flights.select(F.col("AIRLINE").alias("code")).join(
        codes, F.col("code") == F.col("__known"), "left_anti")
    return unmatched.groupBy("code").agg(_count().alias("flights"))


ORPHAN_AIRLINE_CODES_SQL = """
SELECT AIRLINE AS code, CAST(count(*) AS BIGINT) AS flights FROM flights
WHERE (AIRLINE IN (SELECT IATA_CODE FROM airlines)) IS NOT TRUE GROUP BY AIRLINE
"""


def repeated_record_audit(flights: DataFrame, copy_key: str | None = None) -> DataFrame:
    """Raw rows, distinct rows and repeated rows; nothing is removed.

    Distinct rows compare every column (nulls equal, NaNs equal).  When the
    source guarantees that rows sharing ``copy_key`` are identical copies
    (as flight records do for ``ROW_NUM``), distinct rows are the distinct
    keys, and only that one column is shuffled instead of whole rows.
    """
    # A struct is never null, so rows with null fields still count; Spark
    # normalises NaN inside grouping keys, so two NaNs compare equal.
    row = F.struct(*[F.col(c) for c in ([copy_key] if copy_key else flights.columns)])
    counts = flights.agg(_count().alias("raw_rows"),
                         F.count_distinct(row).cast(T.LongType()).alias("distinct_rows"))
    return counts.select(
        "raw_rows", "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).cast(T.LongType()).alias("repeated_rows"))


REPEATED_RECORD_AUDIT_SQL = """
SELECT CAST((SELECT count(*) FROM flights) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM flights) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights))
            AS BIGINT) AS repeated_rows
"""


def raw_cancellation_counts(flights: DataFrame) -> DataFrame:
    """Per raw carrier code (nulls left out): rows, cancelled rows, diverted rows."""
    return (flights.where(F.col("AIRLINE").isNotNull())
                   .groupBy(F.col("AIRLINE").alias("airline_code"))
                   .agg(_count().alias("flights"),
                        F.count_if(F.col("CANCELLED") == 1).cast(T.LongType()).alias("cancelled"),
                        F.count_if(F.col("DIVERTED") == 1).cast(T.LongType()).alias("diverted")))


RAW_CANCELLATION_COUNTS_SQL = """
SELECT AIRLINE AS airline_code, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE CANCELLED = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE DIVERTED = 1) AS BIGINT) AS diverted
FROM flights WHERE AIRLINE IS NOT NULL GROUP BY AIRLINE
"""


def shared_carrier_names(airlines: DataFrame) -> DataFrame:
    """Carrier names used by two or more lookup rows, with the smallest code."""
    return (airlines.groupBy(F.col("AIRLINE").alias("airline_name"))
                    .agg(_count().alias("codes"), F.min("IATA_CODE").alias("first_code"))
                    .where(F.col("codes") > 1))


SHARED_CARRIER_NAMES_SQL = """
SELECT AIRLINE AS airline_name, CAST(count(*) AS BIGINT) AS codes, min(IATA_CODE) AS first_code
FROM airlines GROUP BY AIRLINE HAVING count(*) > 1
"""


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw carrier code: exact rows and an estimate of distinct tail numbers.

    HyperLogLog++ sketches merge across tasks; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (flights.where(F.col("AIRLINE").isNotNull())
                   .groupBy(F.col("AIRLINE").alias("airline_code"))
                   .agg(_count().alias("flights"),
                        F.approx_count_distinct("TAIL_NUMBER", rsd).cast(T.LongType()).alias("tails")))


def daily_flight_volume(sources: FlightSources) -> DataFrame:
    """Per calendar date of the raw flights: its ``time_id``, raw rows and loaded flights.

    One pass flags and counts the raw rows; the dates are numbered afterwards.
    """
    used = sources.flights.select("YEAR", "MONTH", "DAY", *schemas.FLIGHT_CODES,
                                  *schemas.REQUIRED_MEASURES, *schemas.OTHER_MEASURES)
    per_date = _code_flags(sources, used).groupBy(flight_date().alias("date")).agg(
        _count().alias("raw_flights"),
        F.count_if(_loadable_row()).cast(T.LongType()).alias("flights"))
    return positional_id(per_date, "time_id", ["date"]).select(
        "time_id", "date", "raw_flights", "flights")


DAILY_FLIGHT_VOLUME_SQL = LOADED_FLIGHTS_CTE + """
, raw AS (SELECT make_date(YEAR, MONTH, DAY) AS date, count(*) AS n FROM flights GROUP BY 1),
per AS (SELECT flight_date AS date, count(*) AS n FROM loaded GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY raw.date) AS INTEGER) AS time_id, raw.date,
       CAST(raw.n AS BIGINT) AS raw_flights, CAST(coalesce(per.n, 0) AS BIGINT) AS flights
FROM raw LEFT JOIN per ON raw.date = per.date
"""


def record_arrival_lag(flights: DataFrame) -> DataFrame:
    """Per flight year and month: how late records reached the landing area.

    The lag is in whole UTC days from the flight date to ``RECEIVED_AT``
    (independent of the session time zone).  Counts of records more than 1,
    7 and 30 days late and the longest lag show how long a streaming load must
    keep accepting records for a past date.
    """
    received_day = F.floor(F.unix_seconds(F.col("RECEIVED_AT")) / F.lit(86400))
    lag = (received_day - F.unix_date(flight_date())).cast(T.IntegerType())
    return (flights.select(F.col("YEAR").cast(T.IntegerType()).alias("year"),
                           F.col("MONTH").cast(T.IntegerType()).alias("month"), lag.alias("lag"))
                   .groupBy("year", "month")
                   .agg(_count().alias("records"),
                        F.count_if(F.col("lag") > 1).cast(T.LongType()).alias("over_1_day"),
                        F.count_if(F.col("lag") > 7).cast(T.LongType()).alias("over_7_days"),
                        F.count_if(F.col("lag") > 30).cast(T.LongType()).alias("over_30_days"),
                        F.max("lag").alias("max_lag_days")))


RECORD_ARRIVAL_LAG_SQL = """
WITH l AS (
  SELECT CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month,
         CAST(floor(epoch(RECEIVED_AT) / 86400) - (make_date(YEAR, MONTH, DAY) - DATE '1970-01-01')
              AS INTEGER) AS lag
  FROM flights
)
SELECT year, month, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS over_1_day,
       CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS over_7_days,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS over_30_days,
       max(lag) AS max_lag_days
FROM l GROUP BY year, month
"""


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Cancelled raw rows per carrier code (nulls left out) and cancellation reason."""
    return (flights.where((F.col("CANCELLED") == 1) & F.col("AIRLINE").isNotNull())
                   .groupBy(F.col("AIRLINE").alias("airline_code"),
                            F.col("CANCELLATION_REASON").alias("reason"))
                   .agg(_count().alias("cancelled")))


CANCELLATION_REASONS_SQL = """
SELECT AIRLINE AS airline_code, CANCELLATION_REASON AS reason, CAST(count(*) AS BIGINT) AS cancelled
FROM flights WHERE CANCELLED = 1 AND AIRLINE IS NOT NULL GROUP BY 1, 2
"""


def aircraft_delay_chains(flights: DataFrame) -> DataFrame:
    """Runs of at least two successive late departures of an aircraft on one date.

    Repeated deliveries count once.  A flight that is on time, cancelled or without a
    departure delay ends a run.  Merging copies, the window and the grouping share one shuffle.
    """
    late = (present("DEPARTURE_DELAY") & (F.col("DEPARTURE_DELAY") > 0)
            & ~F.col("CANCELLED").eqNullSafe(1))
    dated = flights.where("TAIL_NUMBER is not null").withColumn("date", flight_date())
    legs = distinct_flights(dated, together=("TAIL_NUMBER", "date")).select(
        F.col("TAIL_NUMBER").alias("tail_number"), "date",
        F.struct("SCHEDULED_DEPARTURE", "ROW_NUM", "DEPARTURE_DELAY").alias("leg"), late.alias("late"))
    day = Window.partitionBy("tail_number", "date").orderBy("leg")
    runs = legs.withColumn("run", F.count_if(~F.col("late")).over(day)).where("late")
    return runs.groupBy("tail_number", "date", "run").agg(
        _count().alias("flights"), F.min("leg").alias("first"), F.max("leg").alias("last")
    ).where("flights > 1").select(
        F.col("first.ROW_NUM").alias("first_row_num"), "tail_number", "date", "flights",
        F.col("first.DEPARTURE_DELAY").alias("first_delay"),
        F.col("last.DEPARTURE_DELAY").alias("last_delay"))


AIRCRAFT_DELAY_CHAINS_SQL = """
WITH once AS (SELECT * EXCLUDE (ROW_NUM, RECEIVED_AT), min(ROW_NUM) AS ROW_NUM
              FROM flights WHERE TAIL_NUMBER IS NOT NULL GROUP BY ALL),
legs AS (SELECT *, make_date(YEAR, MONTH, DAY) AS date,
                coalesce(DEPARTURE_DELAY > 0 AND NOT isnan(DEPARTURE_DELAY), false)
                AND CANCELLED IS DISTINCT FROM 1 AS late FROM once),
runs AS (SELECT *, count(*) FILTER (WHERE NOT late) OVER (
                PARTITION BY TAIL_NUMBER, date ORDER BY SCHEDULED_DEPARTURE, ROW_NUM) AS run FROM legs)
SELECT first(ROW_NUM ORDER BY SCHEDULED_DEPARTURE, ROW_NUM) AS first_row_num,
       TAIL_NUMBER AS tail_number, date, CAST(count(*) AS BIGINT) AS flights,
       first(DEPARTURE_DELAY ORDER BY SCHEDULED_DEPARTURE, ROW_NUM) AS first_delay,
       last(DEPARTURE_DELAY ORDER BY SCHEDULED_DEPARTURE, ROW_NUM) AS last_delay
FROM runs WHERE late GROUP BY TAIL_NUMBER, date, run HAVING count(*) > 1
"""
