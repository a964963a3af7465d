"""Source and star schemas, their constraints, and conforming a frame to a schema.

The star's storage types follow the relational DDL the data model was designed
for: integer surrogate keys, whole-minute delays, single-precision air time,
one-byte flags and fixed-point coordinates.  ``flight_id`` is widened to 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the raw flight records the star uses; any other column is ignored.
FLIGHT_DATE_PARTS = ("YEAR", "MONTH", "DAY")
FLIGHT_CODES = ("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
REQUIRED_MEASURES = ("DEPARTURE_DELAY", "ARRIVAL_DELAY", "AIR_TIME")
OTHER_MEASURES = ("DISTANCE", "CANCELLED", "DIVERTED")

FLIGHTS_SOURCE = T.StructType([
    T.StructField("ROW_NUM", T.LongType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("DESTINATION_AIRPORT", T.StringType()),
    T.StructField("DEPARTURE_DELAY", T.DoubleType()),
    T.StructField("ARRIVAL_DELAY", T.DoubleType()),
    T.StructField("AIR_TIME", T.DoubleType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("CANCELLED", T.IntegerType()),
    T.StructField("DIVERTED", T.IntegerType()),
])

AIRLINES_SOURCE = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRLINE", T.StringType()),
])

AIRPORTS_SOURCE = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
])

COORDINATE = T.DecimalType(11, 8)

D_AIRLINES = T.StructType([
    T.StructField("airline_id", T.IntegerType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRLINE", T.StringType()),
])

D_AIRPORTS = T.StructType([
    T.StructField("airport_id", T.IntegerType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("LATITUDE", COORDINATE),
    T.StructField("LONGITUDE", COORDINATE),
])

D_TIME = T.StructType([
    T.StructField("time_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])

F_FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("airline_id", T.IntegerType()),
    T.StructField("origin_airport_id", T.IntegerType()),
    T.StructField("destination_airport_id", T.IntegerType()),
    T.StructField("DEPARTURE_DELAY", T.IntegerType()),
    T.StructField("ARRIVAL_DELAY", T.IntegerType()),
    T.StructField("AIR_TIME", T.FloatType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("CANCELLED", T.ByteType()),
    T.StructField("DIVERTED", T.ByteType()),
])

# Star tables in store order: dimensions before the fact that refers to them.
STAR_SCHEMAS = {
    "d_airlines": D_AIRLINES,
    "d_airports": D_AIRPORTS,
    "d_time": D_TIME,
    "f_flights": F_FLIGHTS,
}

ID_COLUMNS = {
    "d_airlines": "airline_id",
    "d_airports": "airport_id",
    "d_time": "time_id",
    "f_flights": "flight_id",
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str
    key: str


# Constraints of the star, as the relational DDL declares them.
PRIMARY_KEYS = {"d_airlines": "airline_id", "d_airports": "airport_id",
                "d_time": "time_id", "f_flights": "flight_id"}
NATURAL_KEYS = {"d_airlines": "IATA_CODE", "d_airports": "IATA_CODE", "d_time": "date"}
REQUIRED_COLUMNS = {
    "d_airlines": ("airline_id", "IATA_CODE", "AIRLINE"),
    "d_airports": ("airport_id", "IATA_CODE", "AIRPORT"),
    "d_time": ("time_id", "date"),
    "f_flights": ("flight_id", "time_id", "airline_id", "origin_airport_id",
                  "destination_airport_id"),
}
FOREIGN_KEYS = (
    ForeignKey("time_id", "d_time", "time_id"),
    ForeignKey("airline_id", "d_airlines", "airline_id"),
    ForeignKey("origin_airport_id", "d_airports", "airport_id"),
    ForeignKey("destination_airport_id", "d_airports", "airport_id"),
)
# Character limits of the text columns (VARCHAR lengths).
TEXT_LIMITS = {
    "d_airlines": {"IATA_CODE": 3, "AIRLINE": 255},
    "d_airports": {"IATA_CODE": 3, "AIRPORT": 255, "CITY": 100, "STATE": 2, "COUNTRY": 3},
}
# Numeric columns and the storage type each value must fit.
NUMERIC_LIMITS = {
    "d_airports": {"LATITUDE": COORDINATE, "LONGITUDE": COORDINATE},
    "f_flights": {"DEPARTURE_DELAY": T.IntegerType(), "ARRIVAL_DELAY": T.IntegerType(),
                  "DISTANCE": T.IntegerType(), "CANCELLED": T.ByteType(),
                  "DIVERTED": T.ByteType()},
}


def cast_to(column: Column | str, data_type: T.DataType) -> Column:
    """Cast for storage; delays and other doubles truncate toward zero."""
    return (F.col(column) if isinstance(column, str) else column).cast(data_type)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types.

    Selecting by name (never by position) keeps a frame whose columns come in a
    different order from swapping two same-typed measures on write.
    """
    return df.select(*[cast_to(field.name, field.dataType).alias(field.name)
                       for field in schema.fields])
