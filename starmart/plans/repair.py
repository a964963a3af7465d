"""Repairs of flight records before a load: repeated deliveries and unknown airport codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.joins import bounded_broadcast
from starmart.plans.star import fact_ctes
from starmart.session import checkpoint_root
from starmart.sources.tables import FlightSources

# Columns that tell deliveries of one flight apart, not flights.
DELIVERY_COLUMNS = ("ROW_NUM", "RECEIVED_AT")
# Rows that a task holds to find the copies among them.
ROWS_PER_TASK = 250_000


def distinct_flights(flights: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Each flight once, with its lowest ``ROW_NUM``; ``RECEIVED_AT`` is left out.

    Rows equal in all other columns are one flight, where null equals null and NaN
    equals NaN.  Flights alike in the columns ``together`` end up in one partition.

    Few rows are copies, so merging them before the shuffle would only fill memory.  The
    rows are dealt to as many tasks as they need, whatever the session's partitions.
    """
    described = [c for c in flights.columns if c not in DELIVERY_COLUMNS]
    tasks = max(flights.sparkSession.sparkContext.defaultParallelism, 1 + flights.count() // ROWS_PER_TASK)
    return flights.repartition(tasks, *(together or described)).groupBy(*described).agg(F.min("ROW_NUM").alias("ROW_NUM"))


def orphan_airport_matches(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Match airport codes missing from the lookup to lookup airports by distances flown.

    An unknown code and an airport are compared over the lookup airports that both have
    flights to or from: such a partner agrees if one of its distances occurs with both,
    else it contradicts.  The airport with the largest excess of agreeing partners wins;
    without an excess, or if several share it, there is no match.

    Returns code, flights (rows naming the code), airport_code, agreeing, contradicting.
    The rows are reduced to distinct (code, partner, distance) first.
    """
    known = airports.select(F.col("IATA_CODE").alias("known")).where("known is not null").distinct()
    ends = F.array(F.struct(F.col("ORIGIN_AIRPORT").alias("code"),
                            F.col("DESTINATION_AIRPORT").alias("partner")),
                   F.struct(F.col("DESTINATION_AIRPORT").alias("code"),
                            F.col("ORIGIN_AIRPORT").alias("partner")))
    per_leg = flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE").agg(
        F.count(F.lit(1)).alias("n"))
    # A flight from a code to itself names the code once.
    legs = per_leg.select(F.explode(F.array_distinct(ends)).alias("end"), "DISTANCE", "n").select(
        "end.*", "DISTANCE", "n").where("code is not null")
    checkpoint_root(flights.sparkSession)
    legs = legs.join(known, F.col("code") == F.col("known"), "left").withColumnRenamed(
        "known", "code_known").checkpoint()

    counts = legs.where("code_known is null").groupBy("code").agg(F.sum("n").alias("flights"))
    distances = legs.where("DISTANCE is not null").join(
        known, F.col("partner") == F.col("known"), "left_semi").groupBy(
        "code", "code_known", "partner").agg(F.collect_set("DISTANCE").alias("distances"))
    unknown = distances.where("code_known is null").select("code", "partner", "distances")
    candidates = distances.where("code_known is not null").select(
        F.col("code").alias("airport_code"), "partner", F.col("distances").alias("own_distances"))
    agrees = F.arrays_overlap("distances", "own_distances")
    scores = unknown.join(candidates, "partner").groupBy("code", "airport_code").agg(
        F.count_if(agrees).alias("agreeing"), F.count_if(~agrees).alias("contradicting"))
    score = F.col("agreeing") - F.col("contradicting")
    ranked = scores.where(score > 0).groupBy("code", score.alias("score")).agg(
        F.count(F.lit(1)).alias("airports"), F.first(F.struct(
            "airport_code", "agreeing", "contradicting")).alias("match"))
    best = ranked.groupBy("code").agg(
        F.max_by(F.struct("airports", "match"), "score").alias("best")).where(
        "best.airports = 1").select("code", "best.match.*")
    return counts.join(best, "code", "left").select(
        "code", "flights", "airport_code", "agreeing", "contradicting")


def repaired_sources(sources: FlightSources) -> FlightSources:
    """The sources with each flight once and unknown airport codes replaced where matched.

    The repaired flights keep the columns that the star uses; they are checkpointed,
    because a load reads them several times.
    """
    matches = orphan_airport_matches(sources.flights, sources.airports).where(
        "airport_code is not null").select("code", "airport_code").checkpoint()
    flights = distinct_flights(sources.flights).select(
        *[f.name for f in schemas.FLIGHTS_SOURCE.fields])
    for role in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        # Unknown codes are few beside the flights, and a hot one must not be shuffled.
        flights = flights.join(bounded_broadcast(matches), F.col(role) == F.col("code"), "left").withColumn(
            role, F.coalesce("airport_code", role)).drop("code", "airport_code")
    return FlightSources(flights.checkpoint(), sources.airlines, sources.airports)


# ---------------------------------------------------------------- answer SQL (DuckDB)

ORPHAN_AIRPORT_MATCHES_SQL = """
WITH known AS (SELECT DISTINCT IATA_CODE AS c FROM airports WHERE IATA_CODE IS NOT NULL),
ends AS (SELECT ORIGIN_AIRPORT AS code, DESTINATION_AIRPORT AS partner, DISTANCE AS d FROM flights
         UNION SELECT DESTINATION_AIRPORT, ORIGIN_AIRPORT, DISTANCE FROM flights),
legs AS (SELECT code, partner, d, code IN (SELECT c FROM known) AS is_known FROM ends
         WHERE code IS NOT NULL AND d IS NOT NULL AND partner IN (SELECT c FROM known)),
shared AS (SELECT o.code, x.code AS airport, partner, bool_or(o.d = x.d) AS agrees
           FROM legs o JOIN legs x USING (partner) WHERE NOT o.is_known AND x.is_known GROUP BY ALL),
scores AS (SELECT code, airport, count(*) FILTER (WHERE agrees) AS yes,
                  count(*) FILTER (WHERE NOT agrees) AS no FROM shared GROUP BY ALL),
placed AS (SELECT *, rank() OVER (PARTITION BY code ORDER BY yes - no DESC) AS place
           FROM scores WHERE yes > no),
best AS (SELECT code, any_value(airport) AS airport, any_value(yes) AS yes, any_value(no) AS no
         FROM placed WHERE place = 1 GROUP BY code HAVING count(*) = 1),
named AS (SELECT code, count(*) AS n
          FROM (SELECT unnest(list_distinct([ORIGIN_AIRPORT, DESTINATION_AIRPORT])) AS code FROM flights)
          WHERE code NOT IN (SELECT c FROM known) GROUP BY code)
SELECT named.code, CAST(n AS BIGINT) AS flights, airport AS airport_code,
       CAST(yes AS BIGINT) AS agreeing, CAST(no AS BIGINT) AS contradicting
FROM named LEFT JOIN best USING (code)
"""

REPAIRED_FACT_SQL = "WITH matches AS (" + ORPHAN_AIRPORT_MATCHES_SQL + """),
once AS (SELECT * EXCLUDE (ROW_NUM, RECEIVED_AT), min(ROW_NUM) AS ROW_NUM FROM flights GROUP BY ALL),
repaired AS (
  SELECT once.* REPLACE (coalesce(o.airport_code, ORIGIN_AIRPORT) AS ORIGIN_AIRPORT,
                         coalesce(d.airport_code, DESTINATION_AIRPORT) AS DESTINATION_AIRPORT)
  FROM once LEFT JOIN matches o ON ORIGIN_AIRPORT = o.code
  LEFT JOIN matches d ON DESTINATION_AIRPORT = d.code
),""" + fact_ctes("repaired")
