"""Streaming jobs over arriving flight records.

Each ``start_*`` function defines and starts one streaming query and returns
it; ``read_*`` functions read its current result as a batch frame.  Running
aggregates are kept in Spark's state store and the full (small) result table
is rewritten on every micro-batch, which is idempotent if a batch is replayed
after a restart.  The continuous fact load appends through the file sink,
whose commit log makes each record land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import mean_4dp, whole_minutes
from starmart.operators.joins import lookup
from starmart.operators.profile import all_bins, histogram_counts
from starmart.plans.audits import (HISTOGRAM_BINS, HISTOGRAM_RANGE, orphan_airport_audit,
                                   reject_counts)
from starmart.plans.load import add_delivery
from starmart.plans.star import airline_rows, airport_rows, loadable
from starmart.sources.tables import FlightSources

RESULT = "result"


def file_glob(path: str) -> str:
    """A glob matching exactly one file, for a stream source (which needs a folder or glob)."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}"


def flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema: T.StructType | None = None) -> DataFrame:
    """Flight records arriving as Parquet files in the folder (or glob) ``path``.

    Without ``schema`` it is taken from the files already there; pass one for
    a landing folder that may start empty.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


TRIGGER_INTERVAL = "10 seconds"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or TRIGGER_INTERVAL)


def _start_running_table(agg: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep ``agg`` (a running aggregate) stored as a Parquet table under ``out_dir``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs continuously, one micro-batch per ``interval``.
    """
    target = f"{out_dir}/{RESULT}"
    spark = agg.sparkSession
    # Until the first records arrive the table exists, empty, so readers see
    # "nothing yet" rather than a missing folder ("ignore" keeps a stored one).
    spark.createDataFrame([], agg.schema).write.mode("ignore").parquet(target)

    def store_batch(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(store_batch)
                 .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_running_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{RESULT}")


# ------------------------------------------------------------ raw profiles

def start_airline_frequencies(stream: DataFrame, out_dir: str, checkpoint: str,
                              available_now: bool = True,
                              interval: str | None = None) -> StreamingQuery:
    agg = (stream.where(F.col("AIRLINE").isNotNull())
                 .groupBy(F.col("AIRLINE").alias("airline_code"))
                 .agg(F.count(F.lit(1)).cast(T.LongType()).alias("flights")))
    return _start_running_table(agg, out_dir, checkpoint, available_now, interval)


def read_airline_frequencies(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_running_table(spark, out_dir).orderBy(F.desc("flights"), F.asc("airline_code"))


def start_arrival_histogram(stream: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    agg = histogram_counts(stream, "ARRIVAL_DELAY", *HISTOGRAM_RANGE, HISTOGRAM_BINS)
    return _start_running_table(agg, out_dir, checkpoint, available_now, interval)


def read_arrival_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    """All bins, empty ones with 0."""
    return all_bins(read_running_table(spark, out_dir), *HISTOGRAM_RANGE, HISTOGRAM_BINS)


# ------------------------------------------------------------ audits against the lookups

def start_orphan_audit(stream: DataFrame, airports: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    return _start_running_table(orphan_airport_audit(stream, airports), out_dir, checkpoint,
                                available_now, interval)


def start_reject_counts(stream: DataFrame, lookups: FlightSources, out_dir: str, checkpoint: str,
                        available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    counts = reject_counts(FlightSources(stream, lookups.airlines, lookups.airports))
    return _start_running_table(counts, out_dir, checkpoint, available_now, interval)


# ------------------------------------------------------------ the load

def loaded_stream(stream: DataFrame, lookups: FlightSources) -> DataFrame:
    """Arriving records the star loads, resolved to carrier and airport ids.

    Stream-static inner joins against the (bounded, broadcast) lookup lists.
    """
    staged = loadable(stream)
    out = lookup(staged, airline_rows(lookups.airlines), "AIRLINE", "IATA_CODE",
                 {"airline_id": "airline_id"}, "inner")
    out = lookup(out, airport_rows(lookups.airports), "ORIGIN_AIRPORT", "IATA_CODE",
                 {"airport_id": "origin_airport_id"}, "inner")
    out = lookup(out, airport_rows(lookups.airports), "DESTINATION_AIRPORT", "IATA_CODE",
                 {"airport_id": "destination_airport_id"}, "inner")
    return out


def start_daily_arrival_delay(stream: DataFrame, lookups: FlightSources, out_dir: str,
                              checkpoint: str, available_now: bool = True,
                              interval: str | None = None) -> StreamingQuery:
    """Per flight date: running count and mean arrival delay; late records revise old dates."""
    agg = (loaded_stream(stream, lookups)
           .groupBy("date")
           .agg(F.count(F.lit(1)).cast(T.LongType()).alias("flights"),
                mean_4dp(whole_minutes("ARRIVAL_DELAY")).alias("average_arrival_delay")))
    return _start_running_table(agg, out_dir, checkpoint, available_now, interval)


def start_fact_load(stream: DataFrame, lookups: FlightSources, out_dir: str, checkpoint: str,
                    available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
    """Append each loaded record, typed as in the fact, to the Parquet folder ``out_dir``."""
    rows = loaded_stream(stream, lookups).select(
        F.col("ROW_NUM").cast(T.LongType()).alias("ROW_NUM"), "date", "airline_id",
        "origin_airport_id", "destination_airport_id",
        whole_minutes("DEPARTURE_DELAY").alias("DEPARTURE_DELAY"),
        whole_minutes("ARRIVAL_DELAY").alias("ARRIVAL_DELAY"),
        F.col("AIR_TIME").cast(T.FloatType()).alias("AIR_TIME"),
        F.col("DISTANCE").cast(T.IntegerType()).alias("DISTANCE"),
        F.col("CANCELLED").cast(T.ByteType()).alias("CANCELLED"),
        F.col("DIVERTED").cast(T.ByteType()).alias("DIVERTED"))
    writer = (rows.writeStream.outputMode("append").format("parquet")
                  .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_star_load(stream: DataFrame, lookups: FlightSources, root: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the whole star in ``root``, calendar and ids included, up to date from ``stream``.

    Every micro-batch is a delivery (``plans.load.add_delivery``), numbered under the
    stream's own name, so a batch replayed after a stop counts once.  A batch's dates and
    flights become visible together.  After many small batches, ``plans.load.merge_folders``
    keeps reading fast.
    """
    spark = stream.sparkSession

    def add_batch(batch: DataFrame, number: int) -> None:
        # The id that Spark keeps with the checkpoint: the same after every restart.
        name = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_delivery(FlightSources(batch, lookups.airlines, lookups.airports), root,
                     f"stream {name}", number)

    writer = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


FACT_LOAD_SCHEMA = (
    "ROW_NUM bigint, date date, airline_id int, origin_airport_id int, destination_airport_id int,"
    " DEPARTURE_DELAY int, ARRIVAL_DELAY int, AIR_TIME float, DISTANCE int, CANCELLED tinyint,"
    " DIVERTED tinyint")


def read_fact_load(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the file sink committed (its log hides files of unfinished batches).

    Before the first record has loaded this is an empty table.
    """
    return spark.read.schema(FACT_LOAD_SCHEMA).parquet(out_dir)


# ------------------------------------------------------------ answer SQL (DuckDB)

DAILY_ARRIVAL_DELAY_SQL = """
WITH loaded AS (
  SELECT make_date(f.YEAR, f.MONTH, f.DAY) AS date, CAST(trunc(f.ARRIVAL_DELAY) AS INTEGER) AS arr
  FROM flights f
  JOIN airlines a ON f.AIRLINE = a.IATA_CODE
  JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
  JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
  WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
    AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
    AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
    AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
)
SELECT date, CAST(count(*) AS BIGINT) AS flights,
       CAST(sign(sum(arr)) * ((20000 * abs(sum(arr)) + count(arr)) // (2 * count(arr))) AS DOUBLE) / 10000
         AS average_arrival_delay
FROM loaded GROUP BY date
"""

FACT_LOAD_SQL = """
WITH a AS (SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS id, IATA_CODE FROM airlines),
p AS (SELECT CAST(row_number() OVER (ORDER BY LINE_NO) AS INTEGER) AS id, IATA_CODE FROM airports)
SELECT CAST(f.ROW_NUM AS BIGINT) AS ROW_NUM, make_date(f.YEAR, f.MONTH, f.DAY) AS date,
       a.id AS airline_id, o.id AS origin_airport_id, de.id AS destination_airport_id,
       CAST(trunc(f.DEPARTURE_DELAY) AS INTEGER) AS DEPARTURE_DELAY,
       CAST(trunc(f.ARRIVAL_DELAY) AS INTEGER) AS ARRIVAL_DELAY,
       CAST(f.AIR_TIME AS FLOAT) AS AIR_TIME, CAST(f.DISTANCE AS INTEGER) AS DISTANCE,
       CAST(f.CANCELLED AS TINYINT) AS CANCELLED, CAST(f.DIVERTED AS TINYINT) AS DIVERTED
FROM flights f
JOIN a ON f.AIRLINE = a.IATA_CODE
JOIN p o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN p de ON f.DESTINATION_AIRPORT = de.IATA_CODE
WHERE f.DEPARTURE_DELAY IS NOT NULL AND NOT isnan(f.DEPARTURE_DELAY)
  AND f.ARRIVAL_DELAY IS NOT NULL AND NOT isnan(f.ARRIVAL_DELAY)
  AND f.AIR_TIME IS NOT NULL AND NOT isnan(f.AIR_TIME)
  AND f.DISTANCE IS NOT NULL AND f.CANCELLED IS NOT NULL AND f.DIVERTED IS NOT NULL
"""
