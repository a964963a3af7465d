"""Text quality as the output of a small convolutional network over raw bytes.

A document is cut into chunks that overlap by half and together cover all of its
bytes.  Learned filters slide over every chunk, each keeps its strongest response
per chunk, and a logistic unit combines the mean of these over the document into one
probability.  A filter over single bytes is a table lookup per filter position, so
scoring needs numpy only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored, text_or_empty, text_slices

WIDTH = 6           # bytes that a filter sees
FILTERS = 12
STEP = 256          # chunks are two steps long and start one step apart
THRESHOLD = 0.3
# Bounds of the training sample, which fits in the driver's memory whole.
TRAIN_DOCS = 3000
TRAIN_MAX_BYTES = 32_768


@dataclass(frozen=True)
class ByteNetwork:
    """Filter tables (width, 256, filters), filter biases, output weights and bias."""

    tables: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts padded with zero bytes to whole steps, and the first step of each text.

    Every text ends in at least ``WIDTH - 1`` zeros, so no filter sees two texts.
    """
    lengths = np.diff(offsets)
    steps = (lengths + WIDTH - 1 + STEP - 1) // STEP
    first = np.concatenate([[0], np.cumsum(steps)])
    padded = np.zeros(first[-1] * STEP + WIDTH, np.uint8)
    for at, start, end in zip(first * STEP, offsets[:-1], offsets[1:], strict=False):
        padded[at:at + end - start] = data[start:end]
    return padded, first


def _responses(net: ByteNetwork, padded: np.ndarray, step: int, steps: int) -> np.ndarray:
    """Filter responses (steps, STEP, filters) of a run of steps."""
    start, n = step * STEP, steps * STEP
    index = padded[start:start + n + WIDTH - 1].astype(np.intp)
    total = np.take(net.tables[0], index[:n], axis=0)
    for k in range(1, WIDTH):
        total += np.take(net.tables[k], index[k:k + n], axis=0)
    return total.reshape(steps, STEP, -1)


def _pool(peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk maxima from step maxima, and which of a chunk's two steps holds each.

    Chunk i joins steps i and i + 1; a text's last step forms its last chunk alone.
    """
    following = np.concatenate([peaks[1:], peaks[-1:]])
    following[first[1:] - 1] = -np.inf
    return np.maximum(peaks, following), following > peaks


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality of each text, in [0, 1]."""
    padded, first = _windows(data, offsets)
    peaks = np.concatenate([
        _responses(net, padded, at, min(32, first[-1] - at)).max(axis=1)
        for at in range(0, first[-1], 32)])
    chunks, _ = _pool(peaks, first)
    hidden = np.maximum(chunks + net.bias, 0)
    mean = np.add.reduceat(hidden, first[:-1], axis=0) / np.diff(first)[:, None]
    return _sigmoid(mean @ net.weights + net.offset).astype(np.float64)


def train_network(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32,
                  rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by stochastic gradient steps (Adam) on whole texts.

    Only the strongest response of a filter in a chunk passes a gradient on, to the
    ``WIDTH`` table entries that produced it.  With one class only, or no texts,
    the result gives the share of label 1 (0.5 without texts).
    """
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32),
                      rng.normal(0, 0.1, FILTERS).astype(np.float32),
                      float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return ByteNetwork(net.tables, net.bias, net.weights * 0, net.offset)
    values = [net.tables, net.bias, net.weights, np.array([net.offset], np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    filters, turn = np.arange(FILTERS), 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, -(-len(order) // batch)):
            net = ByteNetwork(values[0], values[1], values[2], float(values[3][0]))
            part = [texts[i] for i in rows]
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in part])])
            padded, first = _windows(np.frombuffer(b"".join(part), np.uint8), offsets)
            response = _responses(net, padded, 0, first[-1])
            where = response.argmax(axis=1)
            peaks = np.take_along_axis(response, where[:, None], axis=1)[:, 0]
            chunks, second = _pool(peaks, first)
            hidden = np.maximum(chunks + net.bias, 0)
            count = np.diff(first)
            mean = np.add.reduceat(hidden, first[:-1], axis=0) / count[:, None]
            error = (_sigmoid(mean @ net.weights + net.offset) - labels[rows]) / len(rows)

            back = np.repeat(error[:, None] * net.weights / count[:, None], count, axis=0)
            back = (back * (hidden > 0)).astype(np.float32)
            step = np.arange(first[-1])[:, None] + second
            start = step * STEP + where[step, filters]
            tables = np.zeros_like(net.tables)
            for k in range(WIDTH):
                np.add.at(tables[k], (padded[start + k], np.broadcast_to(filters, start.shape)),
                          back)
            slopes = [tables, back.sum(axis=0), mean.T @ error, np.array([error.sum()])]
            turn += 1
            pace = rate * (0.5 * (1 + np.cos(np.pi * epoch / epochs)))
            for value, slope, (m, v) in zip(values, slopes, moments, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= pace * (m / (1 - 0.9 ** turn)) / (
                    np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)
    return ByteNetwork(values[0], values[1], values[2], float(values[3][0]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS,
                max_bytes: int = TRAIN_MAX_BYTES) -> ByteNetwork:
    """Train on at most ``max_docs`` labelled documents of up to ``max_bytes`` bytes.

    The sample is the one with the smallest hashes of ``doc_id``, so a rerun draws
    the same documents.  It is chosen by ids and lengths alone; only its own texts are
    then moved.  Rows without a label or text are left out, and an id counts once.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    short = F.octet_length("text") <= max_bytes
    chosen = stored(docs.where(short).select("doc_id").join(known, "doc_id").distinct()
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs), "training-ids")
    rows = (docs.where(short).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    return train_network([r["text"].encode() for r in rows],
                         np.array([r["quality"] for r in rows], np.float32))


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Append ``score`` to doc_id and text-derived rows: (doc_id, score).

    Whole texts are scored, one row per input row; a null text scores as empty.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            parts = [score_texts(net, data, offsets)
                     for _, data, offsets in text_slices(rows.column(1))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.concatenate(parts) if parts else [], pa.float64())],
                names=["doc_id", "score"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def is_held_out() -> Column:
    """Documents never used for training: one in five by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents that are not held out, then score every document.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    net = fit_quality(docs, labels.where(~is_held_out()))
    return score_quality(docs, net).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
