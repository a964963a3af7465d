"""Removing passages that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks trigger strings: the smallest hash among the ``TRIGGER``-byte
strings inside a window of ``LENGTH`` bytes.  Windows with the same trigger form a phrase,
so equal texts are cut into equal phrases wherever they stand.  The distinct phrases are
the dictionary, their occurrences the parse.  A window can only repeat if its trigger
does.  A phrase repeated in full settles all of its windows at once; windows of different
phrases around one trigger are compared in blocks first and one by one only where a
block's common middle repeats.  Every step groups by content and keeps the earliest
place, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored, text_or_empty, text_slices
from starmart.llm.words import RollingHash

LENGTH = 100
TRIGGER = 20
BLOCK = 6
_PHRASES = "doc_id bigint, start int, windows int, lead int, trigger bigint, phrase bigint"
_PHRASE_NAMES = ["doc_id", "start", "windows", "lead", "trigger", "phrase"]
_REACH = LENGTH - TRIGGER + 1       # trigger positions inside one window


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def find_phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of all texts: text, first window, windows, bytes to the trigger, two hashes."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashed = RollingHash(data)
    grams = hashed.windows(TRIGGER)
    # The place in the low bits makes the first of equal hashes the trigger.
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    trigger = (_smallest(order, _REACH) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(trigger) + 1, np.int32)
    filled = np.diff(offsets) >= LENGTH
    np.add.at(whole, offsets[:-1][filled], 1)
    np.add.at(whole, offsets[1:][filled] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(whole[:-1]))
    trigger = trigger[windows]
    new = np.ones(len(windows), bool)
    new[1:] = trigger[1:] != trigger[:-1]
    first = np.flatnonzero(new)
    start, count = windows[first], np.diff(np.append(first, len(windows)))
    text = np.searchsorted(offsets, start, side="right") - 1
    return (text, start - offsets[text], count, trigger[first] - start, grams[trigger[first]].view(np.int64),
            hashed.ranges(start, start + count + LENGTH - 1).view(np.int64))


def _phrase_table(docs: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part, data, offsets in text_slices(rows.column(1)):
                text, start, count, lead, trigger, phrase = find_phrases(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part].take(pa.array(text)), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)),
                     pa.array(trigger), pa.array(phrase)], names=_PHRASE_NAMES)

    return docs.mapInArrow(parse, _PHRASES)


def _block_table(texts: DataFrame, block: int) -> DataFrame:
    """Cut the windows listed per text into blocks: hash of each and of its common middle.

    Blocks are counted from the trigger, so equal windows fall into the same block of
    their phrases.  ``texts`` has doc_id, text and ``open``, the (start, windows, lead)
    of the phrases to cut.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part, data, offsets in text_slices(rows.column(1)):
                ranges = rows.column(2)[part]
                text = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
                start, count, lead = (
                    ranges.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
                pieces = lead // block - (lead - count + 1) // block + 1
                nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                text, start, count, lead = (np.repeat(x, pieces) for x in (text, start, count, lead))
                begin = np.where(nth > 0, lead % block + 1 + (nth - 1) * block, 0)
                count = np.minimum(lead % block + 1 + nth * block, count) - begin
                start, lead = start + begin, lead - begin
                place, hashed = start + offsets[text], RollingHash(data)
                nearest = place + lead - lead // block * block      # last window of a full block
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part].take(pa.array(text)), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)),
                     pa.array(hashed.ranges(nearest, nearest - block + 1 + LENGTH).view(np.int64)),
                     pa.array(hashed.ranges(place, place + count + LENGTH - 1).view(np.int64))],
                    names=_PHRASE_NAMES)

    return texts.mapInArrow(cut, _PHRASES)


def _settle(phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences that repeat an earlier equal phrase, and phrases left to compare.

    The latter are first occurrences of different phrases with the same trigger.
    """
    place = F.struct("doc_id", "start")
    firsts = stored(phrases.groupBy("trigger", "phrase").agg(
        F.min(F.struct("doc_id", "start", "windows", "lead")).alias("first"),
        F.count(F.lit(1)).alias("n")), "phrase-dictionary")
    repeats = phrases.join(firsts.where("n > 1").select("phrase", "first"), "phrase").where(
        place > F.struct("first.doc_id", "first.start")).select("doc_id", "start", "windows")
    shared = firsts.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeats, firsts.select("trigger", "first.*").join(shared.select("trigger"), "trigger")


def _repeated_triggers(phrases: DataFrame) -> DataFrame:
    often = phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return phrases.join(often.select("trigger"), "trigger")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Windows of ``LENGTH`` bytes that also start earlier: (doc_id, start, windows)."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    phrases = stored(_repeated_triggers(_phrase_table(texts)), "repeated-phrases")
    found, rest = _settle(phrases)
    for block in (BLOCK, 1):
        ranges = rest.groupBy("doc_id").agg(F.collect_set(
            F.struct("start", "windows", "lead")).alias("open"))
        blocks = _block_table(texts.join(ranges, "doc_id"), block)
        repeats, rest = _settle(stored(_repeated_triggers(blocks), "repeated-blocks"))
        found = found.union(repeats)
    return found


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop every byte covered by a 100-byte string that also starts earlier.

    Earlier means a smaller doc_id or an earlier place in the same document.  Returns one
    row per input row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and ``kept``, the remaining bytes, which can cut a character.  A null
    text counts as empty; texts under 100 bytes stay whole.  Rows that repeat a doc_id
    repeat the document.
    """
    marks = repeated_ranges(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "windows")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part, data, offsets in text_slices(rows.column(1)):
                ranges = rows.column(2)[part]
                text = np.repeat(np.arange(len(ranges)),
                                 ranges.value_lengths().fill_null(0).to_numpy())
                flat = ranges.flatten()
                start = flat.field(0).to_numpy() + offsets[text]
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, start + flat.field(1).to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = offsets[:-1][np.diff(offsets) > 0]
                begins[edge] = gone[edge]
                removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
                spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
                left, at = data[~gone].tobytes(), offsets - removed
                kept = [left[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0)[part], pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
                    pa.array(np.diff(spans)), pa.array([sha256(k).hexdigest() for k in kept]),
                    pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", text_or_empty().alias("text")).join(
        marks, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
             " kept_sha256 string, kept binary")
