"""The corpus pipeline stage by stage, and from end to end."""

from pyspark.sql import functions as F

import corpus_pipeline

from conftest import data_dir

CLASHING = ["score", "lang_pred", "lang_spans", "_row", "_copy", "place", "copy", "row", "personal_data", "terms", "spans"]


def test_columns_with_clashing_names_come_back_unchanged(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.5 * docs.count(), name
        assert kept.where(" or ".join(f"`{c}` is distinct from concat('{c} ', doc_id)" for c in CLASHING)).count() == 0, name


def test_personal_data_stage_masks_texts_and_counts_them_again(spark):
    """Addresses made up for this test."""
    rows = [(1, "Write to ana@example.org soon", 99), (2, None, 0), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert "ana@example.org" not in found[1].text and "[EMAIL]" in found[1].text
    assert found[1].n_chars == len(found[1].text)
    assert found[2].text is None and found[3].text == ""


def test_benchmark_stage_drops_documents_that_hold_an_item(spark):
    folder = data_dir("sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    rows = [(1, f"Something before. {item} Something after."), (2, "A text of its own, about nothing in particular."), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, folder).collect()} == {2, 3}


def test_run_packs_every_document_that_is_left(spark):
    pieces = corpus_pipeline.run(spark, data_dir("odd"))
    whole = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("length"), F.count("*").alias("n"))
    assert whole.where("length % doc_tokens != 0").count() == 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("length")).where("length > 2048").count() == 0
