"""Every stage of the corpus pipeline, and every operator, on odd and on missing rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.exact_dedup import content_sort_dedup
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.mixing import mix_sources
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.repeated_passages import remove_repeated_passages
from starmart.llm.similarity_join import similar_documents
from starmart.llm.suffix_model import score_corpus


@pytest.fixture(scope="module")
def unnamed(docs):
    """The made-up rows and some of them again without any id, language or source."""
    nothing = {c: F.lit(None).cast(t) for c, t in docs.dtypes if c != "text"}
    return docs.union(docs.where("doc_id in (3, 5, 8, 16)").withColumns(nothing).select(docs.columns))


@pytest.fixture(scope="module")
def source_dir(spark, docs, tmp_path_factory):
    """A folder with the made-up documents and labels for some, one of them null."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.when(F.col("doc_id") != 4, 1).alias("quality")).distinct().write.parquet(
        f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, unnamed, source_dir, name, stage):
    kept = stage(spark, unnamed, source_dir)
    last = stage is corpus_pipeline.STAGES[-1][1]
    assert last or kept.columns == unnamed.columns
    assert kept.count() > 0
    assert stage(spark, unnamed.limit(0), source_dir).count() == 0


def test_one_of_each_group_stays(spark, docs, source_dir):
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, source_dir).collect()}
    assert kept >= {0, 5} and not kept & {8, 9, 10}


def test_all_stages_in_a_row(spark, source_dir, texts):
    encoded = corpus_pipeline.run(spark, source_dir)
    assert encoded.count() == encoded.where("restored").count() > 0


@pytest.mark.parametrize("operator", [
    content_sort_dedup, drop_recurring_lines, apply_quality_rules, remove_repeated_passages,
    similar_documents, score_corpus])
def test_rows_without_id_are_returned(unnamed, operator):
    found = operator(unnamed)
    assert found.count() == unnamed.count()
    assert found.where("doc_id is null").count() == 5      # document 5 comes twice


@pytest.mark.parametrize("operator", [drop_recurring_lines, mix_sources])
def test_columns_may_have_any_names(docs, operator):
    names = ["row", "draws", "cumulative", "copies", "rated_source", "dropped", "parts",
             "dropped_from", "template", "a.b"]
    wide = docs.withColumns({name: F.lit(k) for k, name in enumerate(names)})
    found = operator(wide)
    assert set(found.columns) >= set(names)
    assert {tuple(r) for r in found.select([f"`{name}`" for name in names]).collect()} == {
        tuple(range(len(names)))}
