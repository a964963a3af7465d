"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

The n-grams of a document are ordered from rare to frequent, the same way everywhere.
Two documents that are similar enough share an n-gram within the first fifth of that
order, so only these prefixes are joined.  Filters on the length, on the number of
n-grams that the prefixes have in common and on how the rest is spread over the hash
range discard most candidates, sketches of the sets the rest of them.  Each remaining pair is verified once on the whole sets.

A group of near copies shares many n-grams, but its pairs are not all needed to find
who belongs together: first every member is compared with the most typical document under
the same n-gram, the one whose n-grams most others share, and only documents that are
still apart are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import stored, text_or_empty, text_slices
from starmart.llm.words import scramble, shingle_sets
from starmart.operators.joins import bounded_broadcast

WORDS = 5
PERCENT = 80
# N-grams above this share of all occurrences count as frequent; at most 1 / share can.
FREQUENT_SHARE = 2.0 ** -18
# An n-gram in more prefixes than this is common, however large the corpus.  Common ones are
# marked in a table of fixed size and go last.
COMMON_HOLDERS = 8
COMMON_BITS = 27
RANGE_BITS = 8
RANGES = 1 << RANGE_BITS
# Every n-gram flips one bit of its document's sketch, so two sketches differ in at most as
# many bits as the sets differ in n-grams.
SKETCH_BITS = 512


def _frequent_ngrams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams with more than their share of occurrences, ascending, and their counts.

    An n-gram above the share in the corpus is above it in some run of texts, so only
    those are sent; their summed counts can miss runs, which only blurs the order.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for _, data, offsets in text_slices(rows.column(0)):
                grams, _ = shingle_sets(data, offsets, words)
                values, counts = np.unique(grams, return_counts=True)
                often = counts > max(1, len(grams) * FREQUENT_SHARE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(values[often].view(np.int64), 0)),
                     pa.array(np.append(counts[often], 0)),
                     pa.array(np.append(np.zeros(often.sum(), np.int64), len(grams)))],
                    names=["gram", "n", "everything"])

    found = stored(docs.select(text_or_empty().alias("text")).mapInArrow(
        count, "gram bigint, n bigint, everything bigint").groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("everything").alias("everything")), "frequent-ngrams")
    total = found.agg(F.sum("everything")).first()[0] or 0
    kept = found.where(F.col("n") > max(1, total * FREQUENT_SHARE)).select("gram", "n").toArrow()
    gram, n = kept.column(0).to_numpy().view(np.uint64), kept.column(1).to_numpy()
    order = np.argsort(gram)
    return gram[order], n[order]


def _common_marks(prefixes: DataFrame) -> np.ndarray:
    """Bits set in the slots of n-grams that more than ``COMMON_HOLDERS`` prefixes hold.

    N-grams that share a slot are marked together.  That changes the order, the same way
    for all documents, and so never the result.
    """
    slot = F.col("gram").bitwiseAND((1 << COMMON_BITS) - 1) + 1
    found = (prefixes.select(F.explode("prefix").alias("gram")).groupBy("gram").count()
             .where(F.col("count") > COMMON_HOLDERS).select(slot.alias("slot"))
             .groupBy((F.bitmap_bucket_number("slot") - 1).alias("at"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    marks = np.zeros((1 << (COMMON_BITS - 15), 4096), np.uint8)
    for row in found.toLocalIterator():
        marks[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def ngram_profiles(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Size, identity, ordered prefix, range counts and sketch of every document's n-gram set.

    Columns: doc_id, n_shingles, identity (equal for equal sets), prefix, ranges, sketch.
    """
    frequent = _frequent_ngrams(docs, words)
    unmarked = np.zeros(1 << (COMMON_BITS - 3), np.uint8)
    marks = _common_marks(_profiles(docs, words, percent, frequent, unmarked, prefix_only=True))
    return stored(_profiles(docs, words, percent, frequent, marks), "ngram-profiles")


def _profiles(docs: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray],
              marks: np.ndarray, prefix_only: bool = False) -> DataFrame:
    """``ngram_profiles``, or their prefixes alone, with n-grams ordered by frequency, then unmarked ones first."""
    sent = docs.sparkSession.sparkContext.broadcast((*frequent, marks))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, common = sent.value
        for rows in batches:
            for part, data, offsets in text_slices(rows.column(1)):
                grams, first = shingle_sets(data, offsets, words)
                sizes = np.diff(first)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                place = np.searchsorted(known, grams)
                often = np.where(np.append(known, 0)[place] == grams, np.append(counts, 0)[place], 0)
                slot = (grams & np.uint64((1 << COMMON_BITS) - 1)).astype(np.int64)
                marked = common[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
                order = np.lexsort((grams, marked, often, owner))
                lengths = np.where(sizes, sizes - (percent * sizes + 99) // 100 + 1, 0)
                inside = np.arange(len(grams)) - first[owner] < lengths[owner]
                prefix = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                    pa.array(grams[order][inside].view(np.int64)))
                if prefix_only:
                    yield pa.record_batch({"prefix": prefix})
                    continue
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(grams))])
                identity = scramble(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
                bit = (grams // np.uint64(2**64 // SKETCH_BITS)).astype(np.int64)
                held = np.bincount(owner * SKETCH_BITS + bit, minlength=len(sizes) * SKETCH_BITS)
                ranges = held.reshape(-1, SKETCH_BITS // RANGES).sum(axis=1).astype(np.int32)
                sketch = np.packbits((held & 1).astype(np.uint8)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0)[part], pa.array(sizes), pa.array(identity.view(np.int64)), prefix,
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1) * RANGES, pa.int32()),
                        pa.array(ranges)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1) * (SKETCH_BITS // 64), pa.int32()),
                        pa.array(sketch))],
                    names=["doc_id", "n_shingles", "identity", "prefix", "ranges", "sketch"])

    columns = ("prefix array<bigint>" if prefix_only else
               "doc_id bigint, n_shingles bigint, identity bigint, prefix array<bigint>,"
               " ranges array<int>, sketch array<bigint>")
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(profile, columns)


def _ngram_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part, data, offsets in text_slices(rows.column(1)):
                grams, first = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part], pa.ListArray.from_arrays(
                        pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))],
                    names=["doc_id", "grams"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        sets, "doc_id bigint, grams array<bigint>")


def _enough(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return (100 + percent) * common >= percent * (size_a + size_b)


def _pairs_sharing_ngrams(left: DataFrame, percent: int) -> DataFrame:
    """A row (a, b, sizes) for every prefix n-gram that two documents of different groups share.

    ``left`` has columns gram, node, size, joined (the group found so far) and sketch.  Pairs
    whose sizes or sketches differ too much for a link never leave the join.
    """
    right = left.withColumnsRenamed({c: f"{c}_b" for c in left.columns})
    differing = sum((F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("sketch_b", F.lit(k))))
                     for k in range(SKETCH_BITS // 64)), F.lit(0))
    return left.join(right, (F.col("gram") == F.col("gram_b")) & (F.col("node") < F.col("node_b"))
                     & (F.col("joined") != F.col("joined_b"))
                     & (100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
                     & ((100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("size_b")))
                     ).select(F.col("node").alias("a"), F.col("node_b").alias("b"), "size", "size_b")


def _verify(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, words: int, percent: int
            ) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, after the suffix filter."""
    light = profiles.select("doc_id", "n_shingles", "ranges")
    for side in ("a", "b"):
        pairs = pairs.join(light.withColumnsRenamed(
            {"doc_id": side, "n_shingles": f"size_{side}", "ranges": f"ranges_{side}"}), side)
    most = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y)),
                       F.lit(0), lambda x, y: x + y)
    sizes = F.col("size_a"), F.col("size_b")
    likely = stored(pairs.where(_enough(most, *sizes, percent))
                    .select("a", "b", "size_a", "size_b").distinct(), "similar-candidates")
    needed = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = stored(_ngram_sets(docs.join(bounded_broadcast(needed), "doc_id", "left_semi"), words)
                  .dropDuplicates(["doc_id"]), "similar-sets")
    joined = likely.join(sets.withColumnsRenamed({"doc_id": "b", "grams": "grams_b"}), "b").join(
        sets.withColumnsRenamed({"doc_id": "a", "grams": "grams_a"}), "a")
    return stored(joined.where(_enough(
        F.size(F.array_intersect("grams_a", "grams_b")), *sizes, percent)).select("a", "b"),
        "similar-pairs")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` per cent.

    Returns one row per input row: doc_id, n_shingles (distinct n-grams) and
    component_id, the smallest doc_id reachable over links.  A text with fewer than
    ``words`` words is one n-gram of all its words; a null text, or one without words,
    has none and stays alone.  ``doc_id`` names a document: rows that repeat it repeat
    the document.
    """
    profiles = ngram_profiles(docs.select("doc_id", "text"), words, percent)
    # Documents with equal sets are one node, named by the smallest of them.
    copies = stored(profiles.where("n_shingles > 0").groupBy("identity").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"), "equal-sets")
    placed = profiles.join(bounded_broadcast(copies), "identity", "left").withColumn(
        "node", F.coalesce("first_id", "doc_id"))
    prefixes = placed.where("doc_id = node and n_shingles > 0").select(
        "node", F.col("n_shingles").alias("size"), F.explode("prefix").alias("gram"))
    counts = prefixes.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = stored(prefixes.join(counts, "gram"), "shared-ngrams")
    typical = shared.groupBy("node").agg((F.sum("holders") / F.first("size")).alias("typical"))
    pivots = shared.select("gram", "node").join(typical, "node").groupBy("gram").agg(
        F.max(F.struct("typical", -F.col("node")))["col2"].alias("pivot"))

    stars = shared.join(pivots.select("gram", (-F.col("pivot")).alias("pivot")), "gram").where(
        "pivot <> node").select(F.least("pivot", "node").alias("a"),
                                F.greatest("pivot", "node").alias("b")).distinct()
    stars = stored(stars, "typical-pairs")
    links = _verify(stars, profiles, docs, words, percent)
    groups = connected_components(links)
    apart = stored(shared.drop("holders").join(
        groups, F.col("node") == F.col("id"), "left").select(
        "gram", "node", "size", F.coalesce("component", "node").alias("joined")),
        "apart-ngrams")
    open_grams = apart.groupBy("gram").agg(F.min("joined").alias("x"), F.max("joined").alias("y")
                                           ).where("x < y").select("gram")
    sketches = profiles.select(F.col("doc_id").alias("node"), "sketch").dropDuplicates(["node"])
    left = apart.join(open_grams, "gram").join(sketches, "node")
    # Beyond the n-grams common to both prefixes, at most the longer rest can be common.
    rest = F.greatest(*[F.floor((F.col(size) * percent + 99) / 100) - 1
                        for size in ("size", "size_b")])
    crossing = _pairs_sharing_ngrams(left, percent).groupBy("a", "b", "size", "size_b").agg(
        F.count(F.lit(1)).alias("common")).where(
        _enough(F.col("common") + rest, F.col("size"), F.col("size_b"), percent)).select(
        "a", "b").join(stars, ["a", "b"], "left_anti")
    groups = connected_components(
        links.union(_verify(crossing, profiles, docs, words, percent)))
    return placed.join(groups, F.col("node") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
