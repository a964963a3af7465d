"""Storing the star in a relational database over JDBC, and reading it back.

Connection settings (URL, user, password, driver) always come from the
caller.  Dimensions are written before the fact so the database's foreign keys
hold at every point, and the fact is inserted in batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas

FACT_BATCH_ROWS = 50_000


class DatabaseLoadError(RuntimeError):
    """A write failed; tables written before it stay in the database."""


def write_star_jdbc(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                    batch_rows: int = FACT_BATCH_ROWS, max_connections: int = 8) -> list[str]:
    """Append the star into existing, empty tables: dimensions first, then the fact.

    ``max_connections`` caps concurrent writers (``numPartitions``) so a large
    cluster does not open a connection per task.  Returns the tables written,
    in order.  On a database error raises ``DatabaseLoadError`` naming the
    table; tables written before it are left in place.
    """
    written = []
    for name in schemas.STAR_SCHEMAS:
        frame = schemas.conform(tables[name], schemas.STAR_SCHEMAS[name])
        options = {**properties, "numPartitions": str(max_connections)}
        if name == "f_flights":
            options["batchsize"] = str(batch_rows)
        try:
            frame.write.mode("append").jdbc(url, name, properties=options)
        except Exception as err:  # the driver's own exception types vary
            raise DatabaseLoadError(f"writing {name} failed after {written}: {err}") from err
        written.append(name)
    return written


def read_back_summary(spark: SparkSession, url: str, properties: Mapping[str, str]) -> DataFrame:
    """Row count and id sum of each stored table, computed by the database."""
    parts = [f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, SUM({schemas.ID_COLUMNS[name]}) "
             f"AS id_sum FROM {name}" for name in schemas.STAR_SCHEMAS]
    query = " UNION ALL ".join(parts)
    return (spark.read.format("jdbc").options(url=url, query=query, **properties).load()
                 .selectExpr("CAST(table_name AS STRING) AS table_name",
                             "CAST(row_count AS BIGINT) AS row_count",
                             "CAST(id_sum AS BIGINT) AS id_sum"))


def read_table_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str], name: str,
                    partitions: int = 8) -> DataFrame:
    """Read one stored star table back in parallel.

    The database returns the id column's range first; Spark then opens
    ``partitions`` connections, each reading one slice of that range, rather
    than pulling a fact-sized table through a single connection.
    """
    id_col = schemas.ID_COLUMNS[name]
    props = dict(properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, name, properties=props)
    return spark.read.jdbc(url, name, column=id_col, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=props)
