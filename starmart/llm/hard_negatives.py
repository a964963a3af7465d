"""Hard negatives: vectors of another label that score almost as high as a positive.

An anchor's positives are the best-scoring vectors of its own label.  Each positive opens
a window below its own score, and the best vectors of other labels inside it are its
hard negatives.  The windows of one anchor overlap, so they are not searched one by one.
The positives' scores, their upper limits, cut the scores into disjoint slots, and every
task keeps only the best few vectors of each slot.  In descending order the kept vectors
of all slots form one list; the part of it that begins at a positive's slot starts with
the answer to that positive's window.

Anchors are scored against all vectors in passes.  A pass holds as many anchors as fit a
fixed size, so what is sent to the tasks stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.vectors import vector_lists, whole_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A hard negative scores at least this share of its positive, in hundredths.
LEAST_PERCENT = 80
# Anchor vectors sent to the tasks at once, and scores worked out at once inside one.
PASS_BYTES = 64_000_000
BLOCK_CELLS = 2_000_000

NO_ID = np.iinfo(np.int64).max


def _merge(scores: np.ndarray, ids: np.ndarray, more_scores: np.ndarray, more_ids: np.ndarray,
           keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``keep`` of two lists per row: higher scores first, then smaller ids."""
    scores, ids = np.hstack([scores, more_scores]), np.hstack([ids, more_ids])
    order = np.lexsort((ids, -scores), axis=1)[:, :keep]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, keep: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """The best ``keep`` allowed columns of every row; ``ids`` ascend, so ties keep the first.

    A score and its place make one number, which orders both at once.  Scores too large
    for that are sorted instead.
    """
    n = scores.shape[1]
    keep = min(keep, n)
    if np.abs(scores).max(initial=0) * n < 2 ** 52:
        rank = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), -np.inf)
        top = np.argpartition(rank, n - keep, axis=1)[:, n - keep:]
    else:
        top = np.argsort(np.where(allowed, -scores, np.inf), axis=1, kind="stable")[:, :keep]
    held = np.take_along_axis(allowed, top, 1)
    return (np.where(held, np.take_along_axis(scores, top, 1), -np.inf),
            np.where(held, ids[top], NO_ID))


def _scan(batches: Iterator[pa.RecordBatch], anchors: tuple, limits: np.ndarray | None,
          keep: int, scale: int) -> Iterator[pa.RecordBatch]:
    """This task's best vectors per anchor, or per anchor and slot if ``limits`` are given.

    ``limits`` holds every anchor's slots as descending upper limits, filled up with
    minus infinity.  Without them, vectors of the anchor's label compete; with them,
    those of other labels.
    """
    anchor_ids, anchor_labels, matrix = anchors
    slots = 1 if limits is None else limits.shape[1]
    n_anchors, dims = matrix.shape
    best = np.full((slots, n_anchors, keep), -np.inf)
    owners = np.full((slots, n_anchors, keep), NO_ID)
    for batch in batches:
        usable, rows = whole_vectors(batch.column("vector"), scale, dims)
        ids = batch.column("id").to_numpy(zero_copy_only=False)[usable]
        labels = batch.column("label").to_numpy(zero_copy_only=False)[usable]
        order = np.argsort(ids, kind="stable")
        ids, labels, rows = ids[order], labels[order], rows[order]
        step = max(1, BLOCK_CELLS // max(len(ids), 1))
        for first in range(0, n_anchors if len(ids) else 0, step):
            block = slice(first, first + step)
            scores = matrix[block] @ rows.T
            same = anchor_labels[block, None] == labels
            for slot in range(slots):
                if limits is None:
                    allowed = same & (anchor_ids[block, None] != ids)
                else:
                    allowed = ~same & (scores <= limits[block, slot, None])
                    if slot + 1 < slots:
                        allowed &= scores > limits[block, slot + 1, None]
                best[slot, block], owners[slot, block] = _merge(
                    best[slot, block], owners[slot, block],
                    *_best(scores, ids, allowed, keep), keep)
    slot, anchor, place = np.nonzero(owners != NO_ID)
    for first in range(0, len(slot), 100_000):
        part = slice(first, first + 100_000)
        where = slot[part], anchor[part], place[part]
        yield pa.record_batch({
            "anchor_id": anchor_ids[where[1]], "slot": where[0].astype(np.int32),
            "id": owners[where], "score": best[where].astype(np.int64)})


def _whole_anchors(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        usable, matrix = whole_vectors(batch.column("vector"), scale)
        rows = batch.filter(pa.array(usable))
        yield pa.record_batch({"id": rows.column("id"), "label": rows.column("label"),
                               "vector": vector_lists(matrix)})


def _top(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` rows of every anchor and slot, from all tasks."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int,
          least_percent: int, scale: int) -> DataFrame:
    """Hard negatives of one pass of anchors; ``rows`` and ``anchors`` have id, label, vector."""
    spark = rows.sparkSession
    table = anchors.toArrow()
    vectors = table.column("vector").combine_chunks()
    block = (table.column("id").to_numpy(), table.column("label").to_numpy(),
             whole_vectors(vectors, 1)[1])
    sent = spark.sparkContext.broadcast(block)
    columns = "anchor_id bigint, slot int, id bigint, score bigint"
    near = stored(_top(rows.mapInArrow(
        lambda batches: _scan(batches, sent.value, None, positives, scale), columns), positives)
        .select("anchor_id", F.col("id").alias("positive_id"),
                F.col("score").alias("positive_score"), F.col("rank").alias("place")), "positives")

    row_of = {anchor: i for i, anchor in enumerate(block[0].tolist())}
    limits = np.full((len(row_of), positives), -np.inf)
    for anchor, scores in (near.groupBy("anchor_id").agg(F.collect_set("positive_score")).collect()):
        limits[row_of[anchor], :len(scores)] = sorted(scores, reverse=True)
    cuts = spark.sparkContext.broadcast(limits)
    slots = _top(rows.mapInArrow(
        lambda batches: _scan(batches, sent.value, cuts.value, negatives, scale), columns), negatives)
    # At most positives * negatives entries per anchor, best first.
    kept = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "id"))).alias("kept"))
    window = F.slice(F.filter("kept", lambda x: -x["below"] <= F.col("positive_score")), 1, negatives)
    close = F.filter(window, lambda x: -x["below"] * 100 >= F.col("positive_score") * least_percent)
    return near.join(kept, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(close).alias("at", "found")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"),
        F.col("found.id").alias("negative_id"), "positive_score",
        (-F.col("found.below")).alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                        scale: int = SCALE, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Hard negatives of the vectors that ``anchors`` selects, among all of ``vectors``.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.  A score is the
    inner product of two vectors in whole ``scale``-ths.  Higher scores come first, and
    among equal ones the smaller vec_id.  A positive's negatives score from
    ``least_percent`` hundredths of its score up to its score.

    Rows lacking an id, a label or a vector, and vectors with a null or non-finite
    component, take no part.  Missing components count as zero.  Repeated rows each take
    part; of several anchors with one id, the smallest label and vector stand for it.  An
    anchor without positives, or whose windows are empty, returns no rows.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                         & F.col("embedding").isNotNull())
    named = [F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
             F.col("embedding").alias("vector")]
    chosen = stored(rows.where(anchors).select(*named).mapInArrow(
        lambda batches: _whole_anchors(batches, scale), "id bigint, label bigint, vector array<int>")
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
        .select("id", "first.*"), "anchors")
    size = chosen.agg(F.coalesce(F.sum(F.size("vector") + positives + 2), F.lit(0))).first()[0] * 8
    # Anchors are dealt by hash, so passes are planned half full.
    passes = max(1, -(-2 * size // pass_bytes)) if size > pass_bytes else 1
    return reduce(DataFrame.union, [
        _mine(rows.select(*named), chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part),
              positives, negatives, least_percent, scale) for part in range(passes)])
