"""The corpus pipeline on documents with repeated rows, NULLs and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["n", "size", "use", "of", "plan", "docs", "score", "rows", "statistics", "label", "component_id", "key"]


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small tables, each tenth document twice, with a row of NULLs and more columns."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    nothing = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    more = docs.union(docs.where("doc_id % 10 = 0")).union(nothing)
    more.select("*", *[F.lit("x").alias(c) for c in CLASHING if c not in docs.columns]).write.parquet(
        f"{path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_hand_on_all_columns_and_single_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        ids = [r[0] for r in docs.select("doc_id").collect()]
        assert ids and set(ids) <= kept, name
        kept = set(ids)
        if name == "near duplicates":
            assert len(ids) == len(kept)
            texts = docs
    whole = {r.doc_id: r.text for r in texts.collect()}
    assert all(r.text == whole[r.doc_id] for r in docs.collect())
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    words = F.sum(size)
    half = sum(r[1] for r in texts.groupBy("source").agg(F.max(size) / 2).collect())
    assert abs(docs.agg(words).first()[0] - 1.5 * texts.agg(words).first()[0]) <= half + 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_pipeline_of_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "Some text.", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").collect() == docs.collect()


def test_texts_in_other_languages_go(spark, mid_dir):
    # Made up for this test, but for the labelled documents that the languages are learned from.
    more = [(-1, "Съешь же ещё этих мягких французских булок, да выпей чаю."), (-3, "No"), (-4, "12:30"), (-5, None),
            (-2, "A folyó a hegyekben ered, és a város régi hídja alatt folyik tovább.")]
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    every = docs.union(spark.createDataFrame(more, "doc_id long, text string").withColumn("lang", F.lit(None)))
    kept = {r[0] for r in corpus_pipeline.known_language(spark, every, "").select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-3}
    letters = docs.where("text RLIKE '[A-Za-zÀ-ÿ]'")
    assert kept - {-3} == {r[0] for r in letters.select("doc_id").collect()}
