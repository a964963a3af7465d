"""Headed CSV sources: flight records and the lookup lists.

Columns are picked by header name, never by position, and every field is read
as text first.  Tokens that mean "missing" become null in every column, codes
stay text exactly as delivered (no trimming, no case folding), and numbers are
parsed from that text.  A missing input path fails when the frame is defined,
before any job or write.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.operators.joins import bounded_broadcast
from starmart.session import checkpoint_root

# Field values read as missing, besides an empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "NaN", "null")

# Reader options: a header row, quotes doubled inside quoted fields, and no
# trimming of blanks (a code ending in a blank is a different code).
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class MissingColumns(ValueError):
    """The file's header lacks columns the reader needs."""


def _text(name: str, null_tokens: Sequence[str]) -> Column:
    c = F.col(f"`{name}`")
    return F.when(c.isin(*null_tokens), F.lit(None).cast(T.StringType())).otherwise(c)


def _parse(text: Column, data_type: T.DataType) -> Column:
    """Text to ``data_type``.  Integers may arrive written as '12.0', so a
    failed integer parse falls back to a parse through double; text that is no
    number at all raises under ANSI mode."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(text.try_cast(data_type), text.cast(T.DoubleType()).cast(data_type))
    return text.cast(data_type)


def _first_line(spark: SparkSession, uri: str) -> tuple[str, str]:
    """A file's path and its header line, decompressed if its name asks for it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return path.toString(), reader.readLine() or ""
    finally:
        reader.close()


def _read_text(spark: SparkSession, paths: str | Sequence[str],
               options: dict[str, str] | None = None) -> list[DataFrame]:
    """The files as text columns, one frame per distinct header.

    Spark names the columns of all files by the first file's header, so files whose
    columns come in another order are read on their own.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **(options or {})})
    whole = reader.csv(paths if isinstance(paths, str) else list(paths))
    files = whole.inputFiles()
    if len(files) < 2:
        return [whole]
    by_header: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for path, header in pool.map(lambda uri: _first_line(spark, uri), sorted(files)):
            if header:
                by_header.setdefault(header, []).append(path)
    return [whole] if len(by_header) < 2 else [reader.csv(own) for own in by_header.values()]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _typed(raw: DataFrame, fields: Sequence[T.StructField], null_tokens: Sequence[str]) -> list[Column]:
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise MissingColumns(f"CSV header lacks {missing}")
    return [_parse(_text(f.name, null_tokens), f.dataType).alias(f.name) for f in fields]


def read_typed_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   null_tokens: Sequence[str] = NULL_TOKENS,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV file(s) and return ``schema``'s columns, by name, typed."""
    return _union([raw.select(*_typed(raw, schema.fields, null_tokens))
                   for raw in _read_text(spark, paths, options)])


def _number_lines(rows: DataFrame, name: str) -> DataFrame:
    """Number the data lines 1..n in file order, without moving or storing them.

    A first pass counts the lines of every file split, which gives each split's offset; a
    line's number is its split's offset and its place in the split.  Both passes must see
    the same splits.  How Spark splits files depends on the number of cores, which may change
    while a cluster grows, so the session is held to the present one; a line outside the
    split that was counted raises an error.
    """
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    checkpoint_root(spark)
    lines = F.sum("__lines").over(Window.orderBy("__file", "__block")) - F.col("__lines")
    splits = rows.groupBy("__file", "__block").agg(
        F.count(F.lit(1)).alias("__lines"), F.min("__row").alias("__first")).withColumn(
        "__before", lines).checkpoint()
    place = F.col("__row") - F.col("__first")
    number = F.when(place.between(0, F.col("__lines") - 1), F.col("__before") + place + 1)
    changed = F.raise_error(F.lit("the files changed, or were split anew, after their lines were counted"))
    return rows.join(bounded_broadcast(splits), ["__file", "__block"], "left").withColumn(
        name, F.coalesce(number, changed.cast(T.LongType())))


def read_flights_csv(spark: SparkSession, paths: str | Sequence[str],
                     null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Flight records as delivered: the source columns the star uses, typed.

    Files without a ``ROW_NUM`` column get one: data lines are numbered 1..n in file
    order (by path, then by place in the file).
    """
    parts = _read_text(spark, paths)
    if any("ROW_NUM" in raw.columns for raw in parts):
        return _union([raw.select(*_typed(raw, schemas.FLIGHTS_SOURCE.fields, null_tokens)) for raw in parts])
    fields = [f for f in schemas.FLIGHTS_SOURCE.fields if f.name != "ROW_NUM"]
    typed = _union([raw.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        *_typed(raw, fields, null_tokens)) for raw in parts])
    return _number_lines(typed, "ROW_NUM").select(*[f.name for f in schemas.FLIGHTS_SOURCE.fields])


def read_positioned_csv(spark: SparkSession, path: str, schema: T.StructType,
                        position: str = "position",
                        null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """A lookup list with each row's 1-based line number among the data lines.

    Position comes from the file path, the byte offset of the split a row was
    read from and the row's place within its split, which together follow file
    order.  The numbering is one global window, meant for lookup lists whose
    size is bounded.
    """
    ordered = _union([raw.select(
        *_typed(raw, schema.fields, null_tokens),
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row")) for raw in _read_text(spark, path)])
    window = Window.orderBy("__file", "__block", "__row")
    return ordered.select(F.row_number().over(window).cast(T.IntegerType()).alias(position),
                          *[f.name for f in schema.fields])


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airport lookup CSV with its file position (``position``)."""
    return read_positioned_csv(spark, path, schemas.AIRPORTS_SOURCE)


def read_airlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Carrier lookup CSV with its file position (``position``)."""
    return read_positioned_csv(spark, path, schemas.AIRLINES_SOURCE)


def read_csv_sources(spark: SparkSession, flights: str | Sequence[str], airlines: str,
                     airports: str):
    """The three sources from CSV; lookups carry ``LINE_NO`` from their file position."""
    from starmart.sources.tables import FlightSources
    # The small lists come first: if one is missing, no work is done on the flights.
    lookups = {"airlines": read_airlines_csv(spark, airlines), "airports": read_airports_csv(spark, airports)}
    return FlightSources(flights=read_flights_csv(spark, flights), **{
        name: frame.withColumnRenamed("position", "LINE_NO") for name, frame in lookups.items()})
