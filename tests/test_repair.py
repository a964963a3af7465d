"""Repairs of flight records hold a bounded number of rows in each task."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans.repair import distinct_flights


def test_merging_copies_holds_few_rows_in_each_task(spark):
    n = 1_500_000
    flights = spark.range(2 * n).select(F.col("id").alias("ROW_NUM"), (F.col("id") % n).alias("FLIGHT_NUMBER"))
    for together in ((), ("FLIGHT_NUMBER",)):
        tasks = distinct_flights(flights, together).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("flights"), F.max("ROW_NUM").alias("last")).collect()
        assert sum(t.flights for t in tasks) == n and max(t.last for t in tasks) == n - 1
        assert max(t.flights for t in tasks) < 150_000
