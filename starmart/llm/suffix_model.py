"""Language-model scores from a probabilistic suffix tree over bytes.

The tree keeps a context of up to ``DEPTH`` bytes when it is frequent enough and its
next-byte distribution diverges from that of the context without its oldest byte.
Distributions are smoothed towards the shorter context, and every byte of a text is
scored in the longest kept context that ends before it.

The tree grows with the corpus, so it is never held in one place: it is a table with the
log probability of every run of ``DEPTH + 1`` bytes that the texts contain.  The texts are
dealt into parts, and every part is scored with the runs that it contains.  Between tasks
a part's runs travel as packed blocks, one for each bucket of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import shuffle_partitions, stored, text_or_empty, text_slices
from starmart.llm.words import LOWER, RollingHash, Words, find_words, scramble

DEPTH = 6           # the tree's table has about three times the rows for each further byte
# Occurrences of a kept context, whatever the size of the corpus.
LEAST_COUNT = 2
LEAST_DIVERGENCE = 0.003
PRIOR = 20.0
# Words above this share of all tokens travel with the tasks: at most 1 / HEAD_SHARE.
HEAD_SHARE = 1e-5
# Text bytes scored with one table of runs; smaller parts repeat more of the common runs.
PART_BYTES = 24_000_000
# Distinct runs whose counts a task merges before it hands them on, enough for a usual part.
MOST_COUNTS = 3_000_000
# Text bytes handled at once; the work arrays take tens of times as much.
TEXT_BYTES = 1_000_000
BATCH_ROWS = 100_000
# Runs in a packed block.  Batches are limited by rows, so large blocks would make large batches.
BLOCK_RUNS = 8192
# Texts and runs cross to Python in small batches, and a shuffle's files go once its result is stored.
FRUGAL = {"spark.sql.execution.arrow.maxRecordsPerBatch": "250",
          "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
END = 0
_BLANK = 0x20
_ZERO = 0x0A        # stands for byte 0 of a text; no word contains a line feed


_ODD = np.uint64(0x9E3779B97F4A7C15)


def _stream(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words of each text joined by one blank, then an end byte.

    Returns the bytes and the position of each text's end byte.
    """
    gap_at = np.delete(words.ends, words.first[1:][np.diff(words.first) > 0] - 1)
    flag = np.zeros(len(data) + 1, np.int8)
    np.add.at(flag, words.starts, 1)
    np.add.at(flag, words.ends, -1)
    keep = np.cumsum(flag[:-1], dtype=np.int8).astype(bool)
    text = LOWER[data]
    text[text == END] = _ZERO
    text[gap_at] = _BLANK
    keep[gap_at] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets[1:]]
    return np.insert(text[keep], kept, END), kept + np.arange(len(kept))


def _grams(stream: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte, itself and the DEPTH bytes before it; nothing older than an end byte."""
    padded = np.concatenate([np.zeros(DEPTH, np.uint8), stream])
    key = np.zeros(len(stream), np.uint64)
    for k in range(DEPTH + 1):
        key = (key << np.uint64(8)) | padded[k:k + len(stream)]
    for k in range(1, DEPTH + 1):
        after = ends + k
        after = after[after < len(stream)]
        # The end byte lies k bytes back; a nearer one has been dealt with already.
        key[after] &= np.uint64((1 << (8 * (k + 1))) - 1)
    return key


class _Counter:
    """Sums of counts by 64-bit key, merged at once into two arrays in key order."""

    def __init__(self) -> None:
        self.keys, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, weight: int = 1) -> None:
        values, counts = np.unique(keys, return_counts=True)
        self.merge(values, counts * weight)

    def merge(self, values: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of distinct keys in ascending order."""
        place = np.searchsorted(self.keys, values)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == values[known]
        self._counts[place[known]] += counts[known]
        self.keys = np.insert(self.keys, place[~known], values[~known])
        self._counts = np.insert(self._counts, place[~known], counts[~known])

    def take_whole(self) -> tuple[np.ndarray, np.ndarray]:
        """The sums so far; the counter starts anew."""
        keys, counts = self.keys, self._counts
        self.__init__()
        return keys, counts

    def take(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The sums so far, a batch at a time; the counter starts anew."""
        keys, counts = self.take_whole()
        for rows in _batches(len(keys)):
            yield keys[rows], counts[rows]


def _pack(values: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones and so on: like bytes compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _batches(n: int, size: int = BATCH_ROWS) -> Iterator[slice]:
    """Slices of ``n`` rows, small enough to cross to Spark without large buffers."""
    return (slice(k, k + size) for k in range(0, n, size))


def _bucket(keys: np.ndarray, buckets: int, is_word: bool) -> np.ndarray:
    """Runs by the two bytes before their last one, words by hash in buckets of their own."""
    if is_word:
        return (buckets + keys % np.uint64(buckets)).astype(np.int32)
    pair = (keys >> np.uint64(8)) & np.uint64(0xFFFF)
    return (scramble(pair) % np.uint64(buckets)).astype(np.int32)


def count_parts(dealt: DataFrame, parts: int, buckets: int) -> DataFrame:
    """Counts of each part's byte runs and words in blocks: (part, bucket, keys, n).

    ``dealt`` has the columns text, learnt and part.  Texts not learnt from add runs with count 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, part = {False: _Counter(), True: _Counter()}, 0

        def take(most: int) -> Iterator[pa.RecordBatch]:
            for is_word, counter in counters.items():
                if len(counter.keys) > most:
                    keys, counts = counter.take_whole()
                    bucket = _bucket(keys, buckets, is_word)
                    order = np.argsort(bucket, kind="stable")
                    for whole in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                        for own in (whole[runs] for runs in _batches(len(whole), BLOCK_RUNS)):
                            yield pa.RecordBatch.from_pydict({
                                "part": pa.array([part], pa.int32()),
                                "bucket": pa.array([bucket[own[0]]], pa.int32()),
                                "keys": [_pack_keys(keys[own])], "n": [_pack(counts[own])]})

        for rows in batches:
            if rows.num_rows:
                part = rows.column("part")[0].as_py()
            for learnt in (True, False):
                texts = rows.column("text").filter(pc.equal(rows.column("learnt"), learnt))
                for _, data, offsets in text_slices(texts, TEXT_BYTES):
                    words = find_words(data, offsets)
                    stream, ends = _stream(data, offsets, words)
                    counters[False].add(_grams(stream, ends), int(learnt))
                    if learnt:
                        counters[True].add(RollingHash(LOWER[data]).ranges(words.starts, words.ends))
                    yield from take(MOST_COUNTS)
        yield from take(0)

    return dealt.select("text", "learnt", "part").repartitionById(parts, F.col("part")).mapInArrow(
        count, "part int, bucket int, keys binary, n binary")


def _merge_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one bucket's counts over all parts."""
    counter, bucket, waiting = _Counter(), 0, []

    def merge() -> None:
        keys, counts = (np.concatenate(column) for column in zip(*waiting))
        waiting.clear()
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        counter.merge(keys[first], np.add.reduceat(counts[order], first))

    for blocks in batches:
        for block in range(blocks.num_rows):
            bucket, keys, counts = (column[block].as_py() for column in blocks.columns)
            waiting.append((_unpack_keys(keys), _unpack(counts, np.int64)))
            # Merging copies all sums, so it waits for about as many new counts.
            if sum(len(keys) for keys, _ in waiting) > BATCH_ROWS + len(counter.keys):
                merge()
    if waiting:
        merge()
    for keys, counts in counter.take():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), bucket, np.int32)), pa.array(keys.view(np.int64)),
             pa.array(counts)], names=["bucket", "key", "n"])


def _short_contexts(grams: DataFrame) -> np.ndarray:
    """Next-byte probabilities after every single byte, 256 x 256."""
    pair = F.col("key").bitwiseAND(0xFFFF)
    rows = grams.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(1 << 16)
    n[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    n = n.reshape(256, 256)
    single = (n.sum(0) + PRIOR / 256) / (n.sum() + PRIOR)
    return (n + PRIOR * single) / (n.sum(1, keepdims=True) + PRIOR)


def _log_probabilities(keys: np.ndarray, n: np.ndarray, short: np.ndarray) -> np.ndarray:
    """log10 probability of each run's last byte in the longest kept context before it.

    ``keys`` holds every run whose last context byte pair is among them, so the counts
    of all contexts of two and more bytes are complete.  Single bytes are always kept.
    """
    levels = []
    for depth in range(DEPTH, 1, -1):
        shorter, up = np.unique(keys & ((1 << (8 * depth)) - 1), return_inverse=True)
        levels.append((depth, keys, n, up))
        keys, n = shorter, np.bincount(up, n, len(shorter))
    best = chance = short.reshape(-1)[keys]
    tested = []
    for depth, keys, n, up in reversed(levels):
        contexts, owner = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(owner, n, len(contexts))
        base = chance[up]
        chance = (n + PRIOR * base) / (total[owner] + PRIOR)
        # Bytes never seen after a context all lose the same share of their probability.
        left = PRIOR / (total + PRIOR)
        unseen = np.maximum(1 - np.bincount(owner, base, len(contexts)), 0)
        divergence = left * np.log(left) * unseen + np.bincount(
            owner, chance * np.log(chance / base), len(contexts))
        past_start = (contexts >> (8 * (depth - 2))) & 255 == END
        kept = (total >= LEAST_COUNT) & (divergence >= LEAST_DIVERGENCE) & ~past_start
        tested.append((up, owner, kept, chance))
    for (_, owner, kept, _), (up, longer_owner, longer_kept, _) in zip(
            tested[-2::-1], tested[:0:-1], strict=True):
        kept[owner[up[longer_kept[longer_owner]]]] = True   # the tree needs every shorter context
    for up, owner, kept, chance in tested:
        best = np.where(kept[owner], chance, best[up])
    return np.log10(best)


class _Lookup:
    """Values by 64-bit key for many keys at once, each of which must be present."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashed = keys.view(np.uint64) * _ODD
        order = np.argsort(hashed)
        self._hashed, self._values = hashed[order], values[order]
        bits = max(1, len(keys).bit_length() - 1)
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(
            self._hashed, np.arange(1 << bits, dtype=np.uint64) << self._shift).astype(np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        hashed = keys * _ODD
        at = self._first[hashed >> self._shift]
        missed = np.flatnonzero(self._hashed[at] != hashed)
        while len(missed):
            at[missed] += 1
            missed = missed[self._hashed[at[missed]] != hashed[missed]]
        return self._values[at]


def build_tree(runs: DataFrame, blocks: DataFrame, buckets: int) -> DataFrame:
    """The tree as a table, dealt to the parts that need it: (part, keys, log_p).

    ``runs`` holds the count ``n`` of every run of DEPTH + 1 bytes (bucket, key, n),
    ``blocks`` the packed runs of each part (part, bucket, keys).
    """
    short = _short_contexts(runs)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, lookup = [], None
        for mixed in batches:
            is_count = mixed.column("part").is_null()
            blocks = mixed.select(["part", "keys"]).filter(pc.invert(is_count))
            if lookup is None:          # a bucket's counts come before its blocks
                counts.append(mixed.select(["key", "n"]).filter(is_count))
                if blocks.num_rows:
                    keys, n = (pa.Table.from_batches(counts).column(c).to_numpy() for c in range(2))
                    lookup = _Lookup(keys, _log_probabilities(keys, n, short).astype(np.float32))
                    counts = []
            for block in range(blocks.num_rows):
                keys = blocks.column(1)[block].as_py()
                yield pa.RecordBatch.from_arrays(
                    [blocks.column(0)[block:block + 1], pa.array([keys]),
                     pa.array([_pack(lookup(_unpack_keys(keys)))])], names=["part", "keys", "log_p"])

    return runs.unionByName(blocks, allowMissingColumns=True).repartitionById(
        buckets, F.col("bucket")).sortWithinPartitions(F.col("part").asc_nulls_first()).select(
        "part", "keys", "key", "n").mapInArrow(test, "part int, keys binary, log_p binary")


def is_held_out() -> Column:
    """One document in ten, by checksum of its id; the model never sees these."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def score_corpus(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and score them all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    A text's tokens are its words, lower-cased in A-Z, and one end.  ``base_score``
    sums their log10 frequencies with 0.1 added to every count, ``score`` is the
    tree's log10 probability of the same sequence.  A null or empty text is its end
    only.  Without any training text all distributions are even.
    """
    texts, size = docs.agg(
        F.count_if(~is_held_out()), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = 1 + size // PART_BYTES
    dealt = docs.select("doc_id", text_or_empty().alias("text"), (~is_held_out()).alias("learnt")
                        ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))
                                     .cast("int"))
    buckets = shuffle_partitions(docs.sparkSession)
    blocks = stored(count_parts(dealt, parts, buckets), "part-counts", FRUGAL)
    counts = stored(blocks.select("bucket", "keys", "n").repartitionById(2 * buckets, F.col("bucket"))
                    .mapInArrow(_merge_task, "bucket int, key bigint, n bigint"),
                    "counts", FRUGAL)
    is_word = F.col("bucket") >= buckets
    words = counts.where(is_word).select("key", "n")
    tree = build_tree(counts.where(~is_word), blocks.where(~is_word).select("part", "bucket", "keys"), buckets)
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = n_words + texts, n_distinct + bool(texts)
    scale = total + 0.1 * (distinct + 1)
    least = max(1, int(HEAD_SHARE * total))
    head = words.where(F.col("n") > least).orderBy("key").toArrow()
    known, seen = head.column(0).to_numpy(), head.column(1).to_numpy()
    end_score = float(np.log10((texts + 0.1) / scale))
    model = docs.sparkSession.sparkContext.broadcast((known, seen))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = model.value
        logs = np.log10((np.append(seen, 0) + 0.1) / scale)
        entries, lookup = [], None
        for mixed in batches:
            is_text = mixed.column("keys").is_null()
            rows = mixed.select(["doc_id", "text"]).filter(is_text)
            if lookup is None:          # a part's runs come before its texts
                blocks = mixed.select(["keys", "log_p"]).filter(pc.invert(is_text))
                entries += [(_unpack_keys(keys.as_py()), _unpack(log_p.as_py(), np.float32))
                            for keys, log_p in zip(*blocks.columns)]
                if rows.num_rows:
                    lookup = _Lookup(*(np.concatenate(column) for column in zip(*entries)))
                    entries = []        # free the arrays behind the lookup
            for part, data, offsets in text_slices(rows.column(1), TEXT_BYTES):
                found = find_words(data, offsets)
                stream, ends = _stream(data, offsets, found)
                sums = np.concatenate([[0], np.cumsum(
                    lookup(_grams(stream, ends)), dtype=np.float64)])
                bounds = np.concatenate([[0], ends + 1])
                hashed = RollingHash(LOWER[data]).ranges(found.starts, found.ends).view(np.int64)
                place = np.searchsorted(known, hashed)
                common = np.append(known, 0)[place] == hashed
                common &= place < len(known)
                usual = np.concatenate([[0], np.cumsum(np.where(common, logs[place], 0))])
                rare = np.concatenate([[0], np.cumsum(~common)])[found.first]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0)[part],
                    pa.array(np.diff(found.first) + 1),
                    pa.array(np.diff(usual[found.first]) + end_score),
                    pa.array(np.diff(sums[bounds])),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()),
                                             pa.array(hashed[~common])),
                ], names=["doc_id", "n_tokens", "common_score", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    mixed = tree.unionByName(dealt.drop("learnt"), allowMissingColumns=True)
    scored = stored(mixed.repartitionById(parts, F.col("part")).sortWithinPartitions(
        F.col("keys").isNull()).select("doc_id", "text", "keys", "log_p").mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, common_score double, score double,"
               " rare array<bigint>").withColumn("row", F.monotonically_increasing_id()),
        "corpus-scores", FRUGAL)
    rare = scored.select("row", F.explode("rare").alias("key")).join(
        words.where(F.col("n") <= least), "key", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / scale)).alias("rare_score"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("unknown"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - (0 if texts else 1))
        .alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
