"""The three raw sources stored as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FlightSources:
    """Raw flight records and the carrier and airport lookup lists."""

    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; columns are pruned by the plan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, source_dir: str) -> FlightSources:
    """The flights, airlines and airports tables of ``source_dir``."""
    return FlightSources(
        flights=read_table(spark, source_dir, "flights"),
        airlines=read_table(spark, source_dir, "airlines"),
        airports=read_table(spark, source_dir, "airports"),
    )
