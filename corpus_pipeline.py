"""A training corpus from raw documents, in five stages.

Documents of low quality go first, then lines that recur across documents and near
duplicates.  What is left is mixed to the sources' target weights and encoded.  Each
stage takes (spark, docs, source_dir) and its result is stored before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.mixing import mix_sources
from starmart.llm.quality_classifier import THRESHOLD, fit_quality, is_held_out, score_quality
from starmart.llm.segmentation import encode_pieces, load_vocabulary
from starmart.llm.similarity_join import similar_documents
from starmart.llm.tables import stored
from starmart.operators.joins import bounded_broadcast
from starmart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    labels = read_table(spark, source_dir, "labels").where(~is_held_out())
    scores = score_quality(docs, fit_quality(docs, labels))
    rejected = stored(scores.where(F.col("score") < THRESHOLD).select("doc_id").distinct(),
                      "rejected")
    return docs.join(bounded_broadcast(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without recurring lines; those that consist of such lines only go."""
    shorter = drop_recurring_lines(docs)
    return shorter.where("dropped_lines = 0 or trim(text) <> ''").withColumn(
        "n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The smallest doc_id of every group of near duplicates."""
    copies = stored(similar_documents(docs).where("doc_id <> component_id").select("doc_id")
                    .distinct(), "near-copies")
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in shuffled order."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of the best segmentations of every document."""
    return encode_pieces(docs, load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [("quality classifier", keep_good_quality), ("line dedup", drop_boilerplate),
          ("n-gram Jaccard join", keep_one_of_each), ("source mixing", mix),
          ("piece encoding", encode)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
