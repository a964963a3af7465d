"""Dropping lines that recur across documents, found as log templates.

A tree of fixed depth sorts lines by their number of words and then by their first
words; words with a digit are variable fields and match any other.  From the most common
line of a leaf to the rarest, a line belongs to the first template that it agrees with in
most of the other words, or else becomes a template itself.  A template that occurs in several
documents is boilerplate: it stays in the first of them and is dropped from the rest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import GAP_CHARS, WORD_GAP, shuffle_partitions, stored, text_or_empty
from starmart.operators.joins import bounded_broadcast

LEADING = 3
AGREEMENT = 0.7
MIN_WORDS = 3
MIN_DOCS = 2
_GAP, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
_FIELD = rf"(?<!{_WORD})[^\x20\x09-\x0D0-9]*+[0-9]{_WORD}*+"
_ENOUGH_WORDS = rf"^{_GAP}*+(?:{_WORD}++{_GAP}++){{{MIN_WORDS - 1}}}{_WORD}"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line of at least ``MIN_WORDS`` words: doc_id, line, masked text, leaf, body."""
    lines = docs.select("doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "raw"))
    masked = F.when(F.col("raw").rlike("[0-9]"), F.regexp_replace("raw", _FIELD, "<*>")
                    ).otherwise(F.col("raw"))
    words = F.split(F.btrim(masked, F.lit(GAP_CHARS)), WORD_GAP)
    return lines.where(F.col("raw").rlike(_ENOUGH_WORDS)).select(
        "doc_id", "line", masked.alias("masked"), words.alias("words")).select(
        "doc_id", "line", "masked",
        F.xxhash64(F.size("words"), F.slice("words", 1, LEADING)).alias("leaf"),
        F.xxhash64("words").alias("body"))


def _match_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Templates of lines that come leaf by leaf, the most common first.

    Two lines that may differ in k words are equal in at least one of k + 1 sections, so
    a line is compared only with the templates that share a section with it.
    """
    leaf, models, places = None, [], defaultdict(list)
    for rows in batches:
        found = []
        words = rows.column("words")
        flat, bounds = words.values.to_numpy(), words.offsets.to_numpy()
        for k, (own_leaf, body) in enumerate(zip(
                rows.column("leaf").to_pylist(), rows.column("body").to_pylist(), strict=True)):
            if own_leaf != leaf:
                leaf, models, places = own_leaf, [], defaultdict(list)
            own = flat[bounds[k]:bounds[k + 1]].copy()
            least = math.ceil(AGREEMENT * len(own))
            sections = len(own) - least + 1
            cuts = [i * len(own) // sections for i in range(sections + 1)]
            keys = [(i, own[cuts[i]:cuts[i + 1]].tobytes()) for i in range(sections)]
            near = sorted({m for key in keys for m in places.get(key, ())})
            template = next((models[m][0] for m in near
                             if np.count_nonzero(models[m][1] == own) >= least), None)
            if template is None:
                for key in keys:
                    places[key].append(len(models))
                models.append((body, own))
            else:
                found.append((body, template))
        yield pa.RecordBatch.from_arrays(
            [pa.array([pair[i] for pair in found], pa.int64()) for i in range(2)],
            names=["body", "template"])


def _merged_bodies(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that follow another line's template: (body, template).

    Only one occurrence of every line that shares its leaf with others is read again.
    """
    site = F.xxhash64("doc_id", "line", "body")
    bodies = lines.groupBy("leaf", "body").agg(F.count(F.lit(1)).alias("n"),
                                               F.min(site).alias("site"))
    leaves = bodies.groupBy("leaf").agg(F.count(F.lit(1)).alias("bodies")).where("bodies > 1")
    sites = stored(bodies.join(leaves.select("leaf"), "leaf").select("site", "n"), "mixed-leaves")
    words = F.split(F.btrim("masked", F.lit(GAP_CHARS)), WORD_GAP)
    rest = F.size("words") - LEADING
    texts = stored(_lines(docs).select(site.alias("site"), "leaf", "body", "masked")
                   .join(bounded_broadcast(sites), "site").dropDuplicates(["body"])
                   .select("leaf", "n", "body", words.alias("words"))
                   .where(F.ceil(AGREEMENT * rest) < rest)      # shorter ones may not differ at all
                   .select("leaf", "n", "body", F.transform(
                       F.slice("words", LEADING + 1, 1_000_000_000), lambda w: F.xxhash64(w))
                           .alias("words")), "mixed-lines")
    return stored(texts.repartition(shuffle_partitions(docs.sparkSession), "leaf")
                  .sortWithinPartitions("leaf", F.desc("n"), F.desc("body"))
                  .select("leaf", "body", "words")
                  .mapInArrow(_match_task, "body bigint, template bigint"), "merged-lines")


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_docs`` documents.

    Returns the rows and columns of ``docs`` with the shortened ``text`` and
    ``dropped_lines``, their number.  The document with the smallest doc_id keeps its
    lines, so one copy of every text survives.  Lines under three words always stay,
    since ordinary prose repeats them by chance; a null text stays null.  Rows that repeat a doc_id repeat the document.
    """
    lines = stored(_lines(docs).drop("masked"), "line-hashes")
    templates = lines.join(_merged_bodies(docs, lines), "body", "left").select(
        "doc_id", "line", F.coalesce("template", "body").alias("template"))
    recurring = templates.select("template", "doc_id").distinct().groupBy("template").agg(
        F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_doc")).where(
        F.col("docs") >= min_docs)
    dropped = templates.join(recurring, "template").where("doc_id > first_doc").groupBy(
        F.col("doc_id").alias("dropped_from")).agg(F.collect_set("line").alias("dropped"))
    rows = docs.select(F.struct("*").alias("row"))      # its columns may have any names
    parts = rows.join(dropped, F.col("row.doc_id") == F.col("dropped_from"), "left").withColumn(
        "parts", F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "dropped")
    shorter = F.array_join(F.transform(stay, lambda i: F.get(F.col("parts"), i)), "\n")
    return parts.select(
        *[F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(shorter).alias("text")
          if c == "text" else F.col("row").getField(c).alias(c)
          for c in docs.columns if c != "dropped_lines"],
        F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"))
