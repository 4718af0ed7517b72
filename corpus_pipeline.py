"""From raw documents to packed training sequences, in stages that each write a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jaccard_join, language, mixing, packing, quality
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to the labelled ones, rejects."""
    measured = write_table(quality.document_statistics(docs), work_path(spark, "statistics"))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality.score(measured, quality.fit(measured.join(labels, "doc_id")))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words and those in none of the labelled languages.

    Short texts that several of the languages share stay.  Without a single labelled document there is nothing to tell languages by, and all stay."""
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs
    found = language.identify(docs, language.train(docs))
    told = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("surplus_bits") < language.FOREIGN))
    return docs.join(told.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id count as one document, of which one row stays."""
    groups = write_table(jaccard_join.similar_groups(docs), work_path(spark, "groups"))
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    single = docs.join(first.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(first.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(repeated).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' target weights, in training order."""
    return mixing.training_order(docs, mixing.mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens, packed within stretches of the training order.

    ``row`` tells the uses of a document apart."""
    return packing.pack(mixing.with_stretches(docs), stretch="stretch")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before wrote.

    Documents without an id can't be told apart and are left out.  Other columns
    may have any names; all stages but the last hand them on."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), work_path(spark, "stage"))
    return STAGES[-1][1](spark, docs, sf_dir)
