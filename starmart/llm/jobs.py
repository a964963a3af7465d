"""The text operators applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.clustering import cluster_vectors
from starmart.llm.exact_dedup import content_sort_dedup
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.mixing import mix_sources
from starmart.llm.packing import pack_documents, with_checksums
from starmart.llm.quality_classifier import classify_quality
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.repeated_passages import remove_repeated_passages
from starmart.llm.segmentation import encode_pieces, load_vocabulary
from starmart.llm.similarity_join import similar_documents
from starmart.llm.suffix_model import score_corpus
from starmart.sources.tables import read_table


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with identical text and the one of each that stays."""
    return content_sort_dedup(read_table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts per document and the adaptive verdict."""
    return apply_quality_rules(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of good quality of every document, learnt from the labelled ones."""
    return classify_quality(read_table(spark, source_dir, "documents"),
                            read_table(spark, source_dir, "labels"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents repeated to lift small sources, in shuffled order."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from the corpus itself."""
    return score_corpus(read_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return similar_documents(read_table(spark, source_dir, "documents"))


def piece_segmentations(spark: SparkSession, source_dir: str, model_file: str | None = None
                        ) -> DataFrame:
    """The best segmentations of every document into the pieces of a public vocabulary."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, source_dir, "documents"), load_vocabulary(path))


def recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte passages found earlier."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector, with the digest of its centroid's components."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
                     ) -> DataFrame:
    """Where the tokens of every document lie in training sequences, with their checksums."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return with_checksums(pack_documents(read_table(spark, source_dir, "documents"), definition))
