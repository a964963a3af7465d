"""Rule-based quality filter whose thresholds follow each language and source.

Every text is measured once.  Quantile sketches of the measures are built per
language and source and merged into one per language and one of all texts; a
group with too few texts borrows the next wider one.  A text fails when a measure
lies far outside the usual range of its group.  Most texts have no symbols and no
repeats at all, so the range of such a measure follows the few that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import GAP_CHARS, WORD_GAP, stored, text_or_empty
from starmart.operators.joins import bounded_broadcast

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

# Measures with a fence.  ``tail`` is the quantile that still counts as usual: lower for
# measures that spoil more texts.  ``least`` is the smallest margin beyond it, for groups
# whose texts are all alike: one symbol in 20 words, a tenth of a letter, and so on.
MEASURES = {
    "symbols_per_word": {"tail": 0.9, "least": 0.05},
    "word_length": {"tail": 0.95, "least": 0.1},
    "dup_line_share": {"tail": 0.98, "least": 0.05},
    "repeat_word_share": {"tail": 0.98, "least": 0.02},
}
FENCE = 3.0
MIN_GROUP = 200
SKETCH_K = 1000


def _covered_words(starts: Column) -> Column:
    """Number of words inside windows starting at the given ascending positions."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda acc, p: F.struct(
            (p + WINDOW).alias("end"),
            (acc["words"] + p + WINDOW - F.greatest(acc["end"], p)).alias("words")),
        lambda acc: acc["words"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts behind the rules: one row per row of ``docs``, in Spark's own functions.

    Columns: doc_id, lang, source, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words.  Each step is a projection of its own because a
    lambda evaluates anything but a plain column again for every element.
    """
    gap = F.lit(GAP_CHARS)
    text = F.col("text")
    split = docs.select(
        "doc_id", "lang", "source", text_or_empty().alias("text")).select(
        "doc_id", "lang", "source", "text", F.btrim(text, gap).alias("trimmed"))
    words = split.select(
        "doc_id", "lang", "source",
        (F.length("text") - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")
        .alias("n_symbols"),
        F.length(F.translate(text, GAP_CHARS, "")).cast("long").alias("word_chars"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, gap) != "").alias("lines"),
        F.when(F.col("trimmed") == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split("trimmed", WORD_GAP), lambda w: F.xxhash64(w))).alias("words"))
    h = F.col("words")
    grams = words.select(
        "doc_id", "lang", "source", "n_symbols", "word_chars",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
        .alias("grams"))
    counts = ["doc_id", "lang", "source", "n_symbols", "word_chars", "n_words", "n_lines",
              "n_dup_lines"]
    ordered = grams.select(
        *counts,
        F.when(F.size("grams") > F.size(F.array_distinct("grams")),
               F.sort_array(F.transform("grams", lambda g, i: F.struct(
                   g.alias("g"), i.alias("i"))))).alias("ordered"))
    o = F.col("ordered")
    repeated = ordered.select(*counts, F.array_sort(F.transform(
        F.filter(o, lambda x, k: ((k > 0) & (F.get(o, k - 1)["g"] == x["g"]))
                 | F.coalesce(F.get(o, k + 1)["g"] == x["g"], F.lit(False))),
        lambda x: x["i"])).alias("starts"))
    return repeated.select(*counts, F.coalesce(
        _covered_words(F.col("starts")), F.lit(0).cast("long")).alias("n_repeat_words"))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _ratios(measured: DataFrame) -> DataFrame:
    words = F.nullif(F.col("n_words"), F.lit(0))
    return measured.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "word_length": F.col("word_chars") / words,
        "dup_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeat_word_share": F.col("n_repeat_words") / words})


def adaptive_fences(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure per (lang, source).

    The usual values reach up to the measure's ``tail`` quantile and down to the opposite
    one; each side is widened by ``FENCE`` times that quantile's distance from the median.
    Only texts that pass the base rule count.  Groups under ``MIN_GROUP`` such texts take
    the merged sketch of their language, and small languages that of all texts.
    """
    own = stored(_ratios(measured).where(~_base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES]),
        "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return own.groupBy(*[F.col(k).alias(f"{k}_key") for k in keys]).agg(
            F.sum("n").alias("wide_n"),
            *[F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in MEASURES])

    def widen(groups: DataFrame, wider: DataFrame, on: Column) -> DataFrame:
        small = F.col("n") < MIN_GROUP
        return groups.join(wider, on, "left").select(
            "lang", "source", F.when(small, F.col("wide_n")).otherwise(F.col("n")).alias("n"),
            *[F.when(small, F.col(f"wide_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES])

    groups = widen(own, merged("lang"), F.col("lang").eqNullSafe(F.col("lang_key")))
    groups = widen(groups, F.broadcast(merged()), F.lit(True))
    fences = []
    for m, rule in MEASURES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
                             for q in (1 - rule["tail"], 0.5, rule["tail"]))
        least = F.lit(rule["least"])
        fences += [(low - F.greatest(FENCE * (middle - low), least)).alias(f"{m}_low"),
                   (high + F.greatest(FENCE * (high - middle), least)).alias(f"{m}_high")]
    return stored(groups.select("lang", "source", *fences), "quality-fences")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, and ``failed``, the names of
    the measures outside their group's range.  A null text counts as empty and
    fails the base rule; null languages and sources form groups of their own.
    """
    measured = stored(measure_texts(docs), "quality-measures")
    fences = bounded_broadcast(adaptive_fences(measured).withColumnsRenamed(
        {"lang": "fence_lang", "source": "fence_source"}))
    joined = _ratios(measured).join(
        fences, F.col("lang").eqNullSafe(F.col("fence_lang"))
        & F.col("source").eqNullSafe(F.col("fence_source")), "left")
    failed = F.filter(F.array(*[
        F.when(~F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(m))
        for m in MEASURES]), lambda x: x.isNotNull())
    base_failed = _base_failed()
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed"))
