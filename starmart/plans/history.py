"""Delays seen in their setting: history known before a flight, and fair shares of carriers and airports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import flight_date
from starmart.functions.measures import ratio_4dp, whole_minutes
from starmart.operators.joins import bounded_broadcast
from starmart.plans.audits import loaded_records
from starmart.session import checkpoint_root
from starmart.sources.tables import FlightSources

HISTORY_DAYS = 28


def delay_history(sources: FlightSources, days: int = HISTORY_DAYS) -> DataFrame:
    """Every loaded flight with the delays of earlier flights, as known when its day began.

    Earlier flights are those of the ``days`` days before whose records had arrived by then,
    so a model trained on the result sees nothing that was learned later.  They are counted
    for the flight's carrier, its route and its origin; without any, the mean is null.

    A record enters the history of its carrier, route and origin on one day and leaves it on
    another.  Changes are summed per day first, and running sums over the days give every
    day's history, so no flight is joined with other flights.
    """
    flights = loaded_records(sources).select(
        "ROW_NUM", flight_date().alias("date"), F.to_date("RECEIVED_AT").alias("received"),
        whole_minutes("ARRIVAL_DELAY").alias("arrival_delay"),
        whole_minutes("DEPARTURE_DELAY").alias("departure_delay"),
        "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    scopes = {"airline": (F.col("AIRLINE"), F.lit(""), "arrival_delay"),
              "route": (F.col("ORIGIN_AIRPORT"), F.col("DESTINATION_AIRPORT"), "arrival_delay"),
              "origin": (F.col("ORIGIN_AIRPORT"), F.lit(""), "departure_delay")}
    entries = F.inline(F.array(*[
        F.struct(F.lit(scope).alias("scope"), key.alias("key"), other.alias("other"), F.col(delay).alias("delay"))
        for scope, (key, other, delay) in scopes.items()]))
    known = F.date_add(F.greatest("date", "received"), 1)
    in_time = F.col("received").isNotNull() & (known <= F.date_add("date", days))
    daily = flights.select("date", F.when(in_time, known).alias("known"), entries).groupBy(
        "scope", "key", "other", "date", "known").agg(F.count(F.lit(1)).alias("n"), F.sum("delay").alias("total"))

    def change(day, n, total):
        return F.struct(day.alias("day"), n.alias("n"), total.alias("total"))

    n, total, none = F.col("n"), F.col("total"), F.lit(0).cast("bigint")
    changes = daily.select("scope", "key", "other", F.inline(F.array(
        change(F.col("known"), n, total),
        change(F.when(F.col("known").isNotNull(), F.date_add("date", days + 1)), -n, -total),
        change(F.col("date"), none, none)))).where("day IS NOT NULL")
    so_far = Window.partitionBy("scope", "key", "other").orderBy("day")
    checkpoint_root(flights.sparkSession)
    history = changes.groupBy("scope", "key", "other", "day").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "scope", "key", "other", "day", F.sum("n").over(so_far).alias("n"),
        F.sum("total").over(so_far).alias("total")).checkpoint()
    for scope, (key, other, _) in scopes.items():
        own = history.where(F.col("scope") == scope).select(
            F.col("key").alias("__key"), F.col("other").alias("__other"), F.col("day").alias("__day"),
            F.col("n").alias(f"{scope}_flights"), ratio_4dp("total", "n").alias(f"{scope}_delay"))
        flights = flights.join(bounded_broadcast(own), (key == F.col("__key")) & (other == F.col("__other"))
                               & (F.col("date") == F.col("__day"))).drop("__key", "__other", "__day")
    return flights.select("ROW_NUM", "arrival_delay", *[
        f"{scope}_{what}" for scope in scopes for what in ("flights", "delay")])


DELAY_HISTORY_SQL = """
WITH loaded AS (
  SELECT f.*, make_date(f.YEAR, f.MONTH, f.DAY) AS d, CAST(trunc(f.ARRIVAL_DELAY) AS BIGINT) AS arr,
         CAST(trunc(f.DEPARTURE_DELAY) AS BIGINT) AS dep
  FROM flights f JOIN airlines a ON f.AIRLINE = a.IATA_CODE
  JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE JOIN airports e ON f.DESTINATION_AIRPORT = e.IATA_CODE
  WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
    AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
    AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
    AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
),
""" + ",\n".join(f"""{scope} AS (
  SELECT {keys}, t.d, count(h.d) AS n,
         CASE WHEN count(h.d) > 0 THEN CAST(sign(sum({delay})) * ((20000 * abs(sum({delay})) + count(h.d))
           // (2 * count(h.d))) AS DOUBLE) / 10000 END AS mean
  FROM (SELECT DISTINCT {columns}, d FROM loaded) t LEFT JOIN loaded h
    ON {match} AND h.d BETWEEN t.d - 28 AND t.d - 1 AND CAST(h.RECEIVED_AT AS TIMESTAMP) < t.d
  GROUP BY ALL)""" for scope, keys, columns, match, delay in (
    ("airline", "t.AIRLINE", "AIRLINE", "h.AIRLINE = t.AIRLINE", "h.arr"),
    ("route", "t.ORIGIN_AIRPORT, t.DESTINATION_AIRPORT", "ORIGIN_AIRPORT, DESTINATION_AIRPORT",
     "h.ORIGIN_AIRPORT = t.ORIGIN_AIRPORT AND h.DESTINATION_AIRPORT = t.DESTINATION_AIRPORT", "h.arr"),
    ("origin", "t.ORIGIN_AIRPORT", "ORIGIN_AIRPORT", "h.ORIGIN_AIRPORT = t.ORIGIN_AIRPORT", "h.dep"))) + """
SELECT l.ROW_NUM, CAST(l.arr AS INTEGER) AS arrival_delay, airline.n AS airline_flights,
       airline.mean AS airline_delay, route.n AS route_flights, route.mean AS route_delay,
       origin.n AS origin_flights, origin.mean AS origin_delay
FROM loaded l JOIN airline USING (AIRLINE, d) JOIN route USING (ORIGIN_AIRPORT, DESTINATION_AIRPORT, d)
JOIN origin USING (ORIGIN_AIRPORT, d)
"""


def _groups(carrier: np.ndarray, airport: np.ndarray, carriers: int, airports: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of every carrier and airport: those linked by flights share one."""
    of_carrier, of_airport = np.arange(carriers), np.full(airports, carriers)
    while True:
        before = of_carrier.copy()
        np.minimum.at(of_airport, airport, of_carrier[carrier])
        np.minimum.at(of_carrier, carrier, of_airport[airport])
        if (before == of_carrier).all():
            return of_carrier, of_airport


def adjusted_delays(loaded: DataFrame) -> DataFrame:
    """Departure delays of carriers and origin airports, each freed from the other's share.

    Every carrier gets a number and every airport another, so that their sum comes as close
    as possible to the delays of all loaded flights (least squares).  Airports average 0 over
    the flights of their group, the carriers and airports linked by flights; their group's
    mean delay is added to their own number in the result.

    Spark sums the flights per carrier and airport.  Only these sums, at most one for each
    pair of lookup rows, are solved on the driver.

    Returns role ('airline' or 'airport'), code, flights, average_delay and adjusted_delay.
    """
    sums = loaded.groupBy("AIRLINE", "ORIGIN_AIRPORT").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("DEPARTURE_DELAY").cast("bigint")).alias("total")).toPandas()
    columns = "role string, code string, flights bigint, average_delay double, adjusted_delay double"
    if sums.empty:
        return loaded.sparkSession.createDataFrame([], columns)
    carriers, carrier = np.unique(sums["AIRLINE"], return_inverse=True)
    airports, airport = np.unique(sums["ORIGIN_AIRPORT"], return_inverse=True)
    flights, minutes = np.zeros((len(carriers), len(airports))), np.zeros((len(carriers), len(airports)))
    flights[carrier, airport], minutes[carrier, airport] = sums["n"], sums["total"]
    per_carrier, per_airport = flights.sum(axis=1), flights.sum(axis=0)
    # An airport's best number follows from the carriers'; what is left has one row per carrier.
    share = flights / per_airport
    system = np.diag(per_carrier) - share @ flights.T
    own = np.linalg.lstsq(system, minutes.sum(axis=1) - share @ minutes.sum(axis=0), rcond=None)[0]
    theirs = (minutes.sum(axis=0) - own @ flights) / per_airport
    of_carrier, of_airport = _groups(carrier, airport, len(carriers), len(airports))
    for group in np.unique(of_carrier):
        held = of_airport == group
        level = np.average(theirs[held], weights=per_airport[held])
        own[of_carrier == group] += level
        theirs[held] += minutes[:, held].sum() / per_airport[held].sum() - level
    rows = [("airline", *r) for r in zip(carriers, per_carrier, minutes.sum(axis=1) / per_carrier, own)]
    rows += [("airport", *r) for r in zip(airports, per_airport, minutes.sum(axis=0) / per_airport, theirs)]
    return loaded.sparkSession.createDataFrame(
        [(role, str(code), int(n), float(mean), float(adjusted)) for role, code, n, mean, adjusted in rows], columns)
