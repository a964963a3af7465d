"""Quality rules, the classifier, language-model scores and mixing."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import mix_sources, repetition_rates
from starmart.llm.quality_classifier import classify_quality
from starmart.llm.quality_rules import FENCE, MEASURES, adaptive_fences, apply_quality_rules, measure_texts
from starmart.llm.suffix_model import END, _Counter, _stream, _unpack, _unpack_keys, count_parts, score_corpus
from starmart.llm.words import find_words

GAP = re.compile(r"[\x20\x09-\x0D]+")


def _words(text: str | None) -> list[str]:
    return [w for w in GAP.split(text or "") if w]


def _measures(text: str | None) -> tuple:
    words = _words(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if _words(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_rule_counts_match_brute_force(docs, texts):
    found = apply_quality_rules(docs).collect()
    assert len(found) == len(texts)
    expected = {r[0]: _measures(r[1]) for r in texts}
    assert {r.doc_id: tuple(r)[1:7] for r in found} == expected
    assert all(r.base_failed != r.kept or r.failed for r in found)


def test_unusual_text_fails_its_groups_range(spark):
    rows = [(i, f"plain words number {i} in a row with nothing else than more plain words", "en", "a")
            for i in range(300)] + [(999, "w# " * 3 + "x* y% z$ a& b| c< d> e# f# g# h#", "en", "a")]
    found = apply_quality_rules(spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string")).where("not kept").collect()
    assert [(r.doc_id, r.base_failed) for r in found] == [(999, False)]
    assert "symbols_per_word" in found[0].failed


def test_limits_follow_each_groups_own_habits(spark):
    """Prose and price lists, made up here: what is usual in one is far outside the other."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        words = ["w" * int(n) for n in rng.integers(2, 9, 40)]
        marks = int(rng.integers(0, 12)) if i % 2 else int(rng.random() < 0.05)
        rows.append((i, " ".join([f"no{i}", *words, *["$5"] * marks]), "en", "prices" if i % 2 else "prose"))
    rows += [(1000, rows[0][1] + " $5 $6 $7 $8 $9 $1 $2 $3", "en", source) for source in ("prices", "prose")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    fences = {r.source: r for r in adaptive_fences(measure_texts(docs)).collect()}
    for source, fence in fences.items():
        own = [_measures(r[1]) for r in rows if r[3] == source]
        for name, values in (("symbols_per_word", [m[2] / m[0] for m in own if not m[5]]),
                             ("word_length", [m[1] / m[0] for m in own if not m[5]])):
            tail, least = MEASURES[name]["tail"], MEASURES[name]["least"]
            low, middle, high = np.quantile(values, [1 - tail, 0.5, tail], method="inverted_cdf")
            assert fence[f"{name}_high"] == pytest.approx(high + max(FENCE * (high - middle), least), abs=0.02)
            assert fence[f"{name}_low"] == pytest.approx(low - max(FENCE * (middle - low), least), abs=0.02)
    assert fences["prices"].symbols_per_word_high > 3 * fences["prose"].symbols_per_word_high
    verdicts = apply_quality_rules(docs).where("doc_id = 1000").select("kept", "failed").collect()
    assert sorted((r.kept, *r.failed) for r in verdicts) == [(False, "symbols_per_word"), (True,)]


def test_classifier_separates_held_out_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/../sf0.01/labels.parquet")
    found = classify_quality(docs, labels)
    assert found.count() == docs.count()
    held = found.where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good = np.array([r.score for r in held if r.quality == 1])
    bad = np.array([r.score for r in held if r.quality == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.95


def test_classifier_scores_odd_texts(docs, spark):
    nothing = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in classify_quality(docs, nothing).collect()} == {0.5}
    assert classify_quality(docs.limit(0), nothing).count() == 0


def test_language_model_base_matches_word_counts(docs, texts):
    found = {r.doc_id: r for r in score_corpus(docs).collect()}
    tokens = {r[0]: [*_words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in texts}
    train = Counter(t for r in texts if crc32(str(r[0]).encode()) % 10 for t in tokens[r[0]])
    total = train.total()
    for doc_id, own in tokens.items():
        base = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (len(train) + 1))) for t in own)
        row = found[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            crc32(str(doc_id).encode()) % 10 == 0, len(own), sum(t in train for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_counting_holds_each_distinct_run_once():
    keys = np.random.default_rng(2).integers(0, 2**56, 200_000, dtype=np.uint64)
    counter = _Counter()
    tracemalloc.start()
    try:
        for k in range(21):
            counter.add(np.append(keys, np.uint64(2**60 + k % 2)), k % 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * len(keys)
    batches = list(counter.take())
    found = dict(zip(*(np.concatenate(x).tolist() for x in zip(*batches))))
    assert found == dict.fromkeys(keys.tolist(), 21) | {2**60: 11, 2**60 + 1: 10}
    assert not list(counter.take())


def test_packed_runs_of_a_part_are_whole_and_small(docs, texts):
    blocks = count_parts(docs.selectExpr("coalesce(text, '') AS text", "true AS learnt",
                                         "int(doc_id % 2) AS part"), 2, 4).where("bucket < 4").collect()
    found, size = Counter(), 0
    for block in blocks:
        keys, counts = _unpack_keys(block["keys"]).tolist(), _unpack(block["n"], np.int64).tolist()
        found.update({(block.part, key): n for key, n in zip(keys, counts, strict=True)})
        size += sum(pa.compress(block[name], "lz4").size for name in ("keys", "n"))
    expected = Counter()
    for doc_id, text, *_ in texts:
        words = " ".join(_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        stream = bytes(6) + words.encode().replace(b"\0", b"\n") + b"\0"
        expected.update((doc_id % 2, int.from_bytes(stream[k:k + 7])) for k in range(len(stream) - 6))
    assert found == expected
    assert size < 8 * len(found)        # less than the bare keys


def test_only_the_end_of_a_text_is_an_end_symbol():
    texts = [b"one\x00two  Three", b"\x00", b"", b" four\n"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    stream, ends = _stream(data, offsets, find_words(data, offsets))
    assert np.flatnonzero(stream == END).tolist() == ends.tolist()
    assert bytes(stream) == b"one\ntwo three\x00\n\x00\x00four\x00"


def test_language_model_beats_word_frequencies_on_unseen_text(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.1/documents.parquet")
    row = score_corpus(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1]


def test_language_model_learns_rare_runs_in_a_large_corpus(spark):
    """A sequence seen 40 times is predicted just as well among millions of other bytes."""
    other = spark.range(1000, 1100).select(
        "id", F.repeat(F.lit("plain words in a row "), 4000).alias("text"))
    docs = spark.range(60).select("id", F.lit("82315 82315").alias("text")).union(other).toDF(
        "doc_id", "text")
    row = score_corpus(docs).where("held_out and doc_id < 60").first()
    assert row.score > -6       # twelve bytes, each nearly certain after those before it


def test_language_model_moves_runs_in_small_blocks(spark):
    """Many blocks cross to Python at once, so a part with many runs has many small ones."""
    text = " ".join(map(str, np.random.default_rng(3).integers(10**9, 10**10, 10_000)))
    dealt = spark.createDataFrame([(text, True, 0)], "text string, learnt boolean, part int")
    blocks = count_parts(dealt, 1, 1).where("bucket = 0").collect()
    assert max(len(b["keys"]) for b in blocks) <= 8 * 8192
    keys = np.concatenate([_unpack_keys(b["keys"]) for b in blocks])
    assert len(np.unique(keys)) == len(keys) > 50_000
    assert sum(_unpack(b["n"], np.int64).sum() for b in blocks) == len(text) + 1


def test_language_model_looks_six_bytes_back(spark):
    """After the same five bytes, only the byte before them tells what follows."""
    docs = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "xabcdep").otherwise("yabcdeq")).toDF(
        "doc_id", "text")
    unseen = next(i for i in range(10**6, 2 * 10**6) if crc32(str(i).encode()) % 10 == 0)
    docs = docs.union(spark.createDataFrame([(unseen, "xabcdeq")], docs.schema))
    scores = {r.text: r.score for r in score_corpus(docs).where("held_out").join(
        docs, "doc_id").select("text", "score").distinct().collect()}
    assert scores["xabcdep"] > -0.5 and scores["yabcdeq"] > -0.5     # only the first byte is open
    assert scores["xabcdeq"] < -2


def test_mix_reaches_weights_and_repeats_exactly(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("same length").alias("text"),
        F.when(F.col("id") % 6 == 0, "small").when(F.col("id") % 2 == 0, "large").alias("source"))
    weights = {"small": 5.0, "large": 1.0}
    mixed = mix_sources(docs, weights)
    shares = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert shares.keys() == weights.keys()
    assert shares["small"] == pytest.approx(5 / 6, abs=0.05)
    counts = mixed.where("source = 'small'").groupBy("doc_id").count().collect()
    kinds, mean = Counter(r["count"] for r in counts), 5.0
    assert kinds[5] / 1000 == pytest.approx(math.exp(-mean) * mean**5 / 120, abs=0.05)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs, weights).collect()))


def test_mix_keeps_columns_and_draws_large_rates(docs, spark):
    assert set(mix_sources(docs).columns) == set(docs.columns)
    assert mix_sources(docs.limit(0)).count() == 0
    assert repetition_rates(docs).count() == docs.select("source").distinct().count()
    few = spark.createDataFrame([(1, "abc", "s")], "doc_id bigint, text string, source string")
    assert 850 < mix_sources(few, size=1000.0).count() < 1150
