"""Storing the star: full refresh, checked append, deliveries, months, resuming a stopped load.

Every load checks the star's constraints before its first write, writes new folders, the
dimensions before the fact, and publishes them in one step at its end
(``sources.store``).  One that stops before that changes nothing and can be run again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.operators.joins import lookup
from starmart.operators.keys import positional_id
from starmart.plans.audits import rejected_flights
from starmart.plans.checks import enforce
from starmart.plans.reports import delay_totals
from starmart.plans.star import (Star, airline_rows, airport_rows, calendar, keyed_flights,
                                 number_flights)
from starmart.sources import store
from starmart.sources.store import Published
from starmart.sources.tables import FlightSources

# Report over the stored star, in Spark SQL.  Averages of whole minutes are
# taken as decimals so they round half away from zero at 4 places, the way a
# relational database averages integers; ties in the mean break by name.
AIRLINE_DELAY_REPORT_SQL = """
SELECT da.AIRLINE AS airline_name,
       CAST(AVG(CAST(ff.ARRIVAL_DELAY AS DECIMAL(10, 0))) AS DOUBLE) AS average_delay
FROM f_flights ff JOIN d_airlines da ON ff.airline_id = da.airline_id
GROUP BY da.AIRLINE
ORDER BY average_delay DESC, airline_name
LIMIT 10
"""


class AppendRefused(RuntimeError):
    """The star shares an id or natural key with stored rows; nothing was appended."""


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored table: (table_name, row_count), read from the store."""
    parts = [frame.agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
                  .select(F.lit(name).alias("table_name"), "row_count")
             for name, frame in store.read_star(spark, root).tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _monthly(star: Star) -> dict[str, DataFrame]:
    """The star's flights and their report totals, each with its flight month."""
    months = star.d_time.select("time_id", F.date_format("date", "yyyy-MM").alias("month"))
    return {"f_flights": lookup(star.f_flights, months, "time_id", "time_id",
                                {"month": store.MONTH}, "left", checked=True),
            store.REPORT_TOTALS: delay_totals(star).withColumnRenamed("month", store.MONTH)}


def _last_ids(star: Star) -> dict[str, int]:
    """The highest id of every table."""
    return {name: frame.agg(F.max(schemas.PRIMARY_KEYS[name])).first()[0] or 0
            for name, frame in star.tables().items()}


def _write(star: Star, root: str, kept: dict[str, list[str]] | None = None) -> dict[str, list[str]]:
    """Write the star's tables, dimensions first, to new folders; ``kept`` ones are there already."""
    kept = kept or {}
    return {name: kept[name] if name in kept else store.write_part(frame, root, name)
            for name, frame in {**star.tables(), **_monthly(star)}.items()}


def _replace(star: Star, root: str, base: Published, parts: dict[str, list[str]],
             delivery: str | None) -> None:
    """Publish ``parts`` as the whole star; what it held before goes."""
    star_now = replace(base, folders=parts, last_ids=_last_ids(star),
                       deliveries={delivery: 0} if delivery else {})
    store.publish(star.d_airlines.sparkSession, root, star_now)


def refresh(star: Star, root: str, check: bool = True, delivery: str | None = None) -> None:
    """Replace all four stored tables with ``star``; a rerun stores one copy.

    Readers see the old star until the new one is whole.
    """
    spark = star.d_airlines.sparkSession
    kept = star.persisted()
    try:
        if check:
            enforce(kept)
        base = store.published(spark, root)
        _replace(kept, root, base, _write(kept, root), delivery)
    finally:
        kept.unpersist()


def _collisions(new: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Stored values of ``column`` that the new rows use too."""
    keys = new.select(column).where(F.col(column).isNotNull()).distinct()
    return stored.select(column).join(keys, column, "left_semi")


def checked_append(star: Star, root: str, check: bool = True) -> None:
    """Append ``star`` to the stored tables unless an id or natural key is already stored.

    A refused append writes nothing.  Appending into an empty folder stores the star as is.
    """
    spark = star.d_airlines.sparkSession
    star = star.persisted()
    try:
        if check:
            enforce(star)
        base, clashes = store.published(spark, root), []
        for name, frame in star.tables().items() if base.version else ():
            stored = store.read_part(spark, root, name, base)
            for key in (schemas.PRIMARY_KEYS[name], schemas.NATURAL_KEYS.get(name)):
                if key and not _collisions(frame, stored, key).isEmpty():
                    clashes.append(f"{name}.{key}")
        if clashes:
            raise AppendRefused(f"already stored in {root}: {', '.join(clashes)}")
        last = {name: max(i, base.last_ids.get(name, 0)) for name, i in _last_ids(star).items()}
        store.publish(spark, root, replace(base.with_folders(_write(star, root)), last_ids=last))
    finally:
        star.unpersist()


def _extend(sources: FlightSources, root: str, base: Published, month: str | None = None,
            keep_rejected: bool = False, released: bool = False) -> tuple[Published, int]:
    """The star of ``base`` with the flights of ``sources``, written but not published.

    Carriers, airports and dates not stored yet, and all loaded flights, get ids after the
    highest ones ever used.  Also returns the number of loaded flights.
    """
    spark = sources.flights.sparkSession
    delivered = {"d_time": calendar(sources.flights), "d_airlines": airline_rows(sources.airlines),
                 "d_airports": airport_rows(sources.airports)}
    added, known, new_rows, last = {}, {}, {}, dict(base.last_ids)
    for name, rows in delivered.items():
        key, natural = schemas.PRIMARY_KEYS[name], schemas.NATURAL_KEYS[name]
        stored = store.read_part(spark, root, name, base)
        new = rows.join(stored.select(natural), natural, "left_anti").withColumnRenamed(key, "place")
        new = positional_id(new, key, ["place"]).drop("place")
        added[name] = new.withColumn(key, F.col(key) + last.get(name, 0)).checkpoint()
        known[name] = stored.unionByName(added[name])
        new_rows[name] = added[name].count()
        last[name] = last.get(name, 0) + new_rows[name]
    keyed = keyed_flights(sources.flights, **known)
    flights = number_flights(keyed, sources.flights, after=last.get("f_flights", 0))
    star = Star(f_flights=flights, **known).persisted()
    try:
        enforce(star)
        loaded = star.f_flights.count()
        last["f_flights"] = last.get("f_flights", 0) + loaded
        parts = {name: store.write_part(rows, root, name) for name, rows in added.items()
                 if new_rows[name]}
        parts |= {name: store.write_part(rows, root, name) for name, rows in _monthly(star).items()}
        if keep_rejected:
            rows = rejected_flights(FlightSources(sources.flights, star.d_airlines, star.d_airports))
            parts[store.REJECTED] = store.write_part(rows, root, store.REJECTED)
    finally:
        star.unpersist()
    gone = (store.REJECTED,) if released else ()
    return replace(base.with_folders(parts, gone, month), last_ids=last), loaded


def add_delivery(sources: FlightSources, root: str, delivery: str | None = None, number: int = 0,
                 keep_rejected: bool = False) -> bool:
    """Add one delivery of flight records to the stored star, or start a star with it.

    New carriers, airports, dates and flights get ids after the stored ones; stored rows
    stay as they are.  All constraints are checked first, and a violation adds nothing.

    A delivery with a name counts once: sent again, it changes nothing and False is
    returned.  Of numbered ones under one name, only numbers above the last one count.
    Unnamed deliveries always count.  With ``keep_rejected``, records that can't be loaded
    are kept for ``reload_rejected``.
    """
    spark = sources.flights.sparkSession
    base = store.published(spark, root)
    if delivery is not None and base.deliveries.get(delivery, -1) >= number:
        return False
    star, _ = _extend(sources, root, base, keep_rejected=keep_rejected)
    if delivery is not None:
        star = replace(star, deliveries={**star.deliveries, delivery: number})
    store.publish(spark, root, star)
    return True


def replace_month(sources: FlightSources, root: str, year: int, month: int) -> None:
    """Replace one month's stored flights by ``sources``, a full extract of that month.

    The other months' rows are neither rewritten nor read.  The new flights get ids after
    the highest ever used.  Readers see the old month until the new one has been checked
    and stored.
    """
    outside = sources.flights.where(~((F.col("YEAR") == year) & (F.col("MONTH") == month)))
    if not outside.isEmpty():
        raise ValueError(f"the extract holds flights outside {year}-{month:02}")
    spark = sources.flights.sparkSession
    star, _ = _extend(sources, root, store.published(spark, root), f"{year}-{month:02}")
    store.publish(spark, root, star)


def reload_rejected(airlines: DataFrame, airports: DataFrame, root: str) -> int:
    """Load the kept rejected records that pass now that the lookups have gained codes.

    Loaded records leave the rejected ones in the same step, so every record is always in
    one of both places.  Stored rows keep their ids.  Returns the number of loaded records;
    if the lookups bring nothing new, the store doesn't change.
    """
    spark = airlines.sparkSession
    base = store.published(spark, root)
    if not base.folders.get(store.REJECTED):
        return 0
    waiting = store.read_part(spark, root, store.REJECTED, base).drop("failed_columns")
    star, loaded = _extend(FlightSources(waiting, airlines, airports), root, base,
                           keep_rejected=True, released=True)
    if loaded or star.last_ids != base.last_ids:
        store.publish(spark, root, star)
    return loaded


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and a sum of their hashes: equal for equal rows in any order."""
    hashes = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(hashes)).first())


def resume(star: Star, root: str, check: bool = True) -> list[str]:
    """Finish a refresh that stopped part way; returns the tables written now.

    A table that is stored already with exactly the rows of ``star``, by the stopped load
    or before, is kept; all others are written.  Then the whole star is published.
    """
    spark = star.d_airlines.sparkSession
    built = star.persisted()
    try:
        if check:
            enforce(built)
        base, kept = store.published(spark, root), {}
        for name, frame in built.conformed().tables().items():
            there = [*([base.folders[name]] if name in base.folders else []),
                     *store.left_parts(spark, root, name)]
            wanted = _digest(frame) if there else None
            for folders in there:
                if _digest(store.read_part(spark, root, name, Published(folders={name: folders}))) == wanted:
                    kept[name] = folders
                    break
        written = [name for name in schemas.STAR_SCHEMAS if name not in kept]
        if written or any(base.folders.get(name) != folders for name, folders in kept.items()):
            _replace(built, root, base, _write(built, root, kept), None)
        return written
    finally:
        built.unpersist()


def merge_folders(spark: SparkSession, root: str) -> None:
    """Write each table's many folders as one (one per month), as after a stream's small batches."""
    base = store.published(spark, root)
    star = store.read_star(spark, root)
    store.publish(spark, root, base.with_folders(_write(star, root), (*store.SCHEMAS,)))


def run_sql(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Run SQL text over the stored star, its tables registered under their names."""
    store.register_views(spark, root)
    return spark.sql(sql)


# Answer SQL (DuckDB) for the row counts a complete store holds.
STORED_ROW_COUNTS_SQL = """
SELECT 'd_airlines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM airlines
UNION ALL SELECT 'd_airports', CAST(count(*) AS BIGINT) FROM airports
UNION ALL SELECT 'd_time', CAST(count(DISTINCT make_date(YEAR, MONTH, DAY)) AS BIGINT) FROM flights
UNION ALL SELECT 'f_flights', CAST(count(*) AS BIGINT) FROM flights f
  WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
    AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
    AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
    AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
    AND f.AIRLINE IN (SELECT IATA_CODE FROM airlines)
    AND f.ORIGIN_AIRPORT IN (SELECT IATA_CODE FROM airports)
    AND f.DESTINATION_AIRPORT IN (SELECT IATA_CODE FROM airports)
"""
