"""The whole batch job: read, profile, build, check, store, report.

    result = run(spark, sources, out_dir)

reads the three sources, profiles the raw flights (carrier counts and the
arrival-delay histogram, stored under ``_profile/`` in the output folder),
reports raw, dropped and loaded rows, builds the
star, checks every constraint before the first write (a violation stores
nothing and raises), stores the dimensions and then the fact, and runs the
airline, airport and day-type reports on the stored tables (kept under ``_reports/``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.profile import all_bins
from starmart.plans import audits, load, reports
from starmart.plans.star import build_star
from starmart.session import checkpoint_root
from starmart.sources import store
from starmart.sources.tables import FlightSources

log = logging.getLogger(__name__)

MODES = ("refresh", "append", "add", "resume")
# Raw-data profiles are stored beside the star, in a folder readers of the
# star tables never open.
PROFILE_DIR = "_profile"
REPORT_DIR = "_reports"


@dataclass
class JobResult:
    """What one run produced.  Profile and report frames are small and bounded."""

    out_dir: str
    row_counts: DataFrame
    profile: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)


def loaded_from_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Loaded flights rebuilt from the stored star, with the columns reports use.

    The fact joins its four dimensions by id (all small, broadcast by the
    planner), giving codes, names, the date and the stored whole-minute
    measures, so every report in ``plans.reports`` runs over stored tables.
    """
    star = store.read_star(spark, out_dir)

    def airport(role: str) -> DataFrame:
        return star.d_airports.select(F.col("airport_id").alias(f"{role}_airport_id"),
                                      F.col("IATA_CODE").alias(f"{role.upper()}_AIRPORT"),
                                      F.col("AIRPORT").alias(f"{role}_name"))

    airlines = star.d_airlines.select("airline_id", F.col("IATA_CODE").alias("AIRLINE"),
                                      F.col("AIRLINE").alias("airline_name"))
    return (star.f_flights.join(airlines, "airline_id")
                .join(airport("origin"), "origin_airport_id")
                .join(airport("destination"), "destination_airport_id")
                .join(star.d_time.select("time_id", "date"), "time_id"))


def stored_reports(spark: SparkSession, out_dir: str,
                   min_flights: int = reports.DEFAULT_MIN_FLIGHTS) -> dict[str, DataFrame]:
    """The three reports computed from the stored star (not from memory)."""
    loaded = loaded_from_store(spark, out_dir)
    return {
        "top_airlines_by_delay": reports.top_airlines_by_delay(loaded),
        "top_airports_by_delay": reports.top_airports_by_delay(loaded, min_flights),
        "weekday_weekend_delay": reports.weekday_weekend_delay(loaded),
    }


def run(spark: SparkSession, sources: FlightSources, out_dir: str, mode: str = "refresh",
        min_flights: int = reports.DEFAULT_MIN_FLIGHTS, delivery: str | None = None) -> JobResult:
    """Run the whole job into ``out_dir``; see the module docstring.

    ``delivery`` names what ``add`` adds, so that it counts once.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    checkpoint_root(spark)
    # One pass over the raw flights gives the profiles, the counts and the calendar's dates.
    seen = audits.flight_profile(sources).checkpoint()
    rejects = audits.profiled_outcomes(seen)
    counts = rejects.first()
    log.info("raw %s, missing measures %s, rejected %s, loaded %s", counts["raw_rows"],
             counts["missing_measures"], counts["rejected_rows"], counts["loaded_rows"])
    if mode == "add":
        load.add_delivery(sources, out_dir, delivery)
    else:
        store_star = {"refresh": load.refresh, "append": load.checked_append, "resume": load.resume}[mode]
        dates = audits.profiled(seen, "date", "date", "date").select("date")
        store_star(build_star(sources, dates=dates), out_dir)
    # Profiles are stored only once the star is: a refused load writes nothing.
    profile = {}
    codes = audits.profiled(seen, "airline", "airline_code").orderBy(F.desc("flights"), "airline_code")
    bins = all_bins(audits.profiled(seen, "bin", "bin", "int"), *audits.HISTOGRAM_RANGE,
                    audits.HISTOGRAM_BINS)
    for name, frame in (("airline_frequencies", codes), ("arrival_delay_histogram", bins)):
        path = f"{out_dir.rstrip('/')}/{PROFILE_DIR}/{name}"
        frame.write.mode("overwrite").parquet(path)
        profile[name] = spark.read.parquet(path)
    results = {}
    for name, frame in stored_reports(spark, out_dir, min_flights).items():
        # One file keeps the report's order; each has ten rows at most.
        path = f"{out_dir.rstrip('/')}/{REPORT_DIR}/{name}"
        frame.coalesce(1).write.mode("overwrite").parquet(path)
        results[name] = spark.read.parquet(path)
    return JobResult(out_dir=out_dir, row_counts=load.stored_row_counts(spark, out_dir),
                     profile=profile, rejects=rejects,
                     reports=results)
