"""Shared steps of the text operators: stored intermediate tables and raw text bytes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_dir

# Java and SQL escapes of the white space that separates words: blank, tab, line
# feed, vertical tab, form feed and carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"

# Text bytes handled at once inside a task; numpy's work arrays are a few times this.
SLICE_BYTES = 2_000_000


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, label: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: what follows re-reads files when an executor is lost.
    ``settings`` are session settings that hold during the write only.
    """
    path = scratch_dir(df.sparkSession, label)
    with _with_settings(df.sparkSession, settings or {}):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: (rows, bytes, offsets).

    A single text longer than ``limit`` forms its own run.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield (slice(first, last), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last
