"""The training-data jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (jaccard_join, language, licenses, mixing, near_vectors, packing, quality, sharding,
                         token_counts as counting, top_k)
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _fold(folds: int):
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return counting.token_counts(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when a training run of 1.5 passes uses each document, in that order."""
    return mixing.mix(_documents(spark, data_dir)).orderBy(F.asc_nulls_last("position"), "doc_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _documents(spark, data_dir)
    return licenses.license_notices(docs, licenses.train(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join.similar_groups(_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return near_vectors.near_groups(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    found = language.identify(docs, language.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two of three folds of the labelled ones."""
    measured = write_table(quality.document_statistics(_documents(spark, data_dir)), work_path(spark, "statistics"))
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    model = quality.fit(measured.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return quality.score(measured, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 24 shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
