"""Training examples packed into sequences under several limits at once.

A sequence holds a limited number of tokens, of segments and of tokens that bear loss.
Examples and the room left in a sequence are vectors over these limits, and the example
whose vector has the largest dot product with the room goes in next.  Long examples are
thus placed while there is much room, and examples rich in loss where the loss limit is
still far.  Where nothing fits, an example is cut, so sequences come out full.

Every task packs the rows it reads and moves none of them.  It holds a pool of waiting
pieces of bounded number, each shorter than a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import text_slices
from starmart.llm.token_ids import word_tokenizer

# Ends every document, and makes an empty one a token long.
END_ID = 1
# Pieces that wait for a place in a task.
POOL = 256
# Text bytes tokenized and tokens returned at once inside a task.
BATCH_BYTES = 4_000_000
BATCH_TOKENS = 1_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; every limit is at least 1."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """A run of an example's tokens; ``loss`` tells which of them bear loss (None: all)."""

    example: int
    start: int
    ids: np.ndarray
    loss: np.ndarray | None

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) if self.loss is None else int(self.loss.sum())

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """The most leading tokens that keep both limits."""
        if self.loss is None:
            return min(tokens, loss_tokens, len(self.ids))
        return int(np.searchsorted(np.cumsum(self.loss[:tokens]), loss_tokens, side="right"))

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        first, rest = ((None, None) if self.loss is None else (self.loss[:at], self.loss[at:]))
        return (Piece(self.example, self.start, self.ids[:at], first),
                Piece(self.example, self.start + at, self.ids[at:], rest))


class Packer:
    """Forms sequences out of the pieces added to it."""

    def __init__(self, limits: Limits, pool: int = POOL):
        self.limits, self.most = limits, pool
        self.whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Piece] = []
        self.demands = np.zeros((pool + limits.segments + 2, 3))

    def _wait(self, piece: Piece) -> None:
        if len(self.waiting) == len(self.demands):
            self.demands = np.vstack([self.demands, np.zeros_like(self.demands)])
        self.demands[len(self.waiting)] = piece.demand()
        self.waiting.append(piece)

    def _take(self, place: int) -> Piece:
        piece, last = self.waiting[place], self.waiting.pop()
        if place < len(self.waiting):
            self.waiting[place] = last
            self.demands[place] = self.demands[len(self.waiting)]
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Let ``piece`` wait; returns the sequences that can be formed now."""
        while len(piece.ids):
            at = piece.fitting(self.limits.tokens, self.limits.loss_tokens)
            part, piece = piece.cut(at)
            if at == self.limits.tokens:
                yield [part]
            else:
                self._wait(part)
            while len(self.waiting) > self.most:
                yield self._sequence()

    def finish(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield self._sequence()

    def _sequence(self) -> list[Piece]:
        """The next sequence: full, or as long as a power of two, which needs no padding."""
        held, room = [], self.whole.copy()
        while self.waiting and room[0] and room[1]:
            demands = self.demands[:len(self.waiting)]
            score = (demands / self.whole) @ (room / self.whole)
            fits = (demands <= room).all(axis=1)
            # The last segment has to fill the sequence.
            last = room[1] == 1 and demands[:, 0].max() > room[0]
            if fits.any() and not last:
                piece = self._take(int(np.where(fits, score, -1).argmax()))
            else:
                piece = self._take(int((demands[:, 0] if last else score).argmax()))
                piece, rest = piece.cut(piece.fitting(int(room[0]), int(room[2])))
                if len(rest.ids):
                    self._wait(rest)
                if not len(piece.ids):
                    break
            held.append(piece)
            room -= piece.demand()
        length = sum(len(p.ids) for p in held)
        if length < self.limits.tokens:
            self._shorten(held, length - (1 << (length.bit_length() - 1)))
        return held

    def _shorten(self, held: list[Piece], surplus: int) -> None:
        """Send the last ``surplus`` tokens back to the pool."""
        while surplus:
            piece = held.pop()
            if len(piece.ids) > surplus:
                piece, rest = piece.cut(len(piece.ids) - surplus)
                held.append(piece)
                piece = rest
            surplus -= len(piece.ids)
            self._wait(piece)


def _batch(rows: list[tuple], totals: dict[int, tuple]) -> pa.RecordBatch:
    sequence, offset, pieces = zip(*rows, strict=True)
    ends = np.cumsum([0, *(len(p.ids) for p in pieces)])
    doc_id, doc_tokens = zip(*(totals[p.example] for p in pieces), strict=True)
    return pa.record_batch({
        "doc_id": pa.array(doc_id, pa.int64()), "start": pa.array([p.start for p in pieces], pa.int64()),
        "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate([p.ids for p in pieces]), pa.int32())),
        "doc_tokens": pa.array(doc_tokens, pa.int64()),
        "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})


def _pack(examples: Iterator[tuple], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Pack one task's examples (id, token ids, loss mask or None).

    Sequences are numbered within a range of the task's own.
    """
    packer, sequence = Packer(limits), TaskContext.get().partitionId() << 33
    totals: dict[int, tuple] = {}
    rows, held = [], 0

    def formed() -> Iterator[list[Piece]]:
        for n, (doc_id, ids, loss) in enumerate(examples):
            totals[n] = (doc_id, len(ids))
            yield from packer.add(Piece(n, 0, ids, loss))
        yield from packer.finish()

    for pieces in formed():
        offset = 0
        for piece in pieces:
            rows.append((sequence, offset, piece))
            offset += len(piece.ids)
        sequence, held = sequence + 1, held + offset
        if held >= BATCH_TOKENS:
            yield _batch(rows, totals)
            # The newest example may still be in the middle of its sequences.
            open_ones = {p.example for p in packer.waiting} | {max(totals)}
            totals = {n: total for n, total in totals.items() if n in open_ones}
            rows, held = [], 0
    if rows:
        yield _batch(rows, totals)


def _given(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Examples that come with their token ids."""
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("doc_id", "ids", "loss")), strict=True):
            ids = row[1].values.to_numpy().astype(np.int32)
            mask = None
            if row[2].is_valid:
                mask = np.zeros(len(ids), bool)
                given = row[2].values.to_numpy(zero_copy_only=False)[:len(ids)]
                mask[:len(given)] = given
            yield row[0].as_py(), ids, mask


def _tokenized(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple]:
    """Documents as examples whose tokens all bear loss."""
    tokenizer = word_tokenizer(definition)
    for batch in batches:
        for rows, data, _ in text_slices(batch.column("text"), BATCH_BYTES):
            texts = batch.column("text")[rows]
            if len(data) > 2 * BATCH_BYTES:
                ids = tokenizer.encode_long(texts[0].as_py(), BATCH_BYTES)
                ends = [0, len(ids)]
            else:
                ids, ends = tokenizer.encode(texts)
            for doc_id, first, last in zip(batch.column("doc_id")[rows].to_pylist(), ends, ends[1:]):
                yield doc_id, np.append(ids[first:last], np.int32(END_ID)), None


PIECES = "doc_id bigint, start bigint, ids array<int>, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack ``examples``: doc_id, ids (token ids) and loss (which tokens bear loss).

    A null ``loss`` means all tokens, a missing or null entry none.  A null id counts as id 0,
    and an example without tokens has no piece.  Repeated rows are packed each on its own;
    other columns are ignored.

    Returns one row per piece: doc_id, start (tokens of its example before it), ids,
    doc_tokens (of the whole example), and its sequence_id and offset there.  Every sequence
    keeps all limits and is as long as ``limits.tokens`` or a power of two.  Sequence numbers
    follow the partitions of ``examples``, so read them from a stored table.
    """
    return examples.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.transform(F.coalesce("ids", F.array().cast("array<int>")),
                    lambda x: F.coalesce(x, F.lit(0))).alias("ids"),
        F.transform("loss", lambda x: F.coalesce(x, F.lit(False))).alias("loss")
    ).mapInArrow(lambda batches: _pack(_given(batches), limits), PIECES)


def pack_documents(documents: DataFrame, definition: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and pack them as ``pack_examples`` does.

    ``definition`` is the JSON text of a word-wise tokenizer.  ``END_ID`` follows every
    document, so an empty or null text is one token long.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pack(_tokenized(batches, definition), limits), PIECES)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        flat, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
        kept = batch.drop_columns(["ids"])
        yield pa.record_batch({
            **dict(zip(kept.schema.names, kept.columns, strict=True)),
            "length": pa.array(np.diff(ends), pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())})


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and CRC-32 of their ids (as 32-bit words) in place of them."""
    columns = [f"{name} {kind}" for name, kind in pieces.dtypes if name != "ids"]
    return pieces.mapInArrow(_checksums, ", ".join([*columns, "length bigint", "ids_crc32 bigint"]))
