"""Exact de-duplication by sorting the contents.

Rows are dealt out by sampled splitters over the text's beginning and a digest, which
keeps the splitters short however long the texts are.  Each partition is sorted
externally so that equal texts become neighbours, and the window compares neighbouring
texts in full.  A text with more rows than a fair partition holds is
cut into slices of that size, so no group of copies meets in one task; the slices'
results, one row each, are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import shuffle_partitions, stored, text_or_empty


SPLITTER_CHARS = 32


def content_sort_dedup(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Group the rows of ``docs`` by identical text and keep the largest ``doc_id``.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    A null text equals the empty text.  Of rows repeated with one doc_id exactly
    one is kept; a null doc_id is smaller than any other.  Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    partitions = partitions or shuffle_partitions(spark)
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    fair = max(1, -(-docs.count() // partitions))

    # At most `partitions` digests can exceed the fair share, which bounds the broadcast.
    digest = F.xxhash64("text").alias("digest")
    large = (rows.groupBy(digest).count().where(F.col("count") > fair)
             .select("digest", F.ceil(F.col("count") / fair).alias("slices")))
    dealt = (rows.withColumn("digest", digest)
             .join(F.broadcast(large), "digest", "left")
             .withColumn("slice", F.when(F.col("slices").isNull(), F.lit(-1)).otherwise(
                 F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")))
             .select("doc_id", F.substring("text", 1, SPLITTER_CHARS).alias("beginning"), "digest",
                     "slice", "text")
             .repartitionByRange(partitions, "beginning", "digest", "slice"))

    equal = Window.partitionBy("beginning", "digest", "slice", "text")
    latest = equal.orderBy(F.col("doc_id").desc_nulls_last())
    runs = stored(dealt.select(
        "doc_id", "slice",
        F.row_number().over(latest).alias("place"),
        F.first("doc_id").over(latest).alias("slice_keep"),
        F.count(F.lit(1)).over(equal).alias("slice_size"),
        F.sha2("text", 256).alias("text_sha256")), "exact-dedup")

    heads = (runs.where((F.col("slice") >= 0) & (F.col("place") == 1))
             .groupBy("text_sha256")
             .agg(F.max("slice_keep").alias("all_keep"), F.sum("slice_size").alias("all_size")))
    keep = F.when(F.col("slice") >= 0, F.col("all_keep")).otherwise(F.col("slice_keep"))
    return (runs.join(F.broadcast(heads), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("all_size", "slice_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
        "text_sha256"))
