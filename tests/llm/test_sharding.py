"""Shuffled shards: a real permutation, even shards, the same result on every layout."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import sharding


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 10, 17, 100, 1000, 4097])
def test_permutation_reaches_every_place_once_and_can_be_undone(spark, rows):
    there = spark.range(rows).select("id", sharding.permuted(F.col("id"), rows, 3).alias("place"))
    got = there.select("id", "place", sharding.permuted(F.col("place"), rows, 3, back=True).alias("again")).collect()
    assert sorted(r.place for r in got) == list(range(rows))
    assert all(r.again == r.id for r in got)


def test_neighbours_part_and_seeds_differ(spark):
    places = [r[0] for r in spark.range(5000).select(sharding.permuted(F.col("id"), 5000)).collect()]
    together = sum(a % 10 == b % 10 for a, b in zip(places, places[1:]))
    assert 350 < together < 650
    assert places != [r[0] for r in spark.range(5000).select(sharding.permuted(F.col("id"), 5000, 1)).collect()]


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i, f"text {i}") for i in range(200)] + [(7, "copy")] * 100 + [(None, None)] * 3 + [(8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = sharding.shuffle_into_shards(docs, ["doc_id", "text"], 7).collect()
    again = sharding.shuffle_into_shards(docs.repartition(5, "text"), ["doc_id", "text"], 7).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert sorted(map(repr, ((r.doc_id, r.text) for r in first))) == sorted(map(repr, rows))
    slots = [sorted(r.slot for r in first if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    copies = [sum(r.shard == s for r in first if r.text == "copy") for s in range(7)]
    assert max(copies) < 30


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", "x", 5)], "doc_id long, shard string, row string, number int")
    assert sharding.shuffle_into_shards(docs, ["doc_id"], 3).collect() == [(1, "x", 5, 0, 0)]
    assert sharding.shuffle_into_shards(docs.where("doc_id > 1"), ["doc_id"], 3).count() == 0


def test_written_shards_hold_every_row_by_slot(spark, tmp_path):
    sharded = sharding.shuffle_into_shards(spark.range(500), ["id"], 4)
    back = sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert {(r.id, r.shard, r.slot) for r in back.collect()} == {(r.id, r.shard, r.slot) for r in sharded.collect()}
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(str(f)).collect()]
        assert slots == list(range(125))


def test_document_shards(spark, small_dir):
    from tessera.llm import jobs
    got = jobs.document_shards(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    want = sorted((d.doc_id, len((d.text or "").encode()) + 8, zlib.crc32((d.text or "").encode())) for d in docs)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == want
    assert {r.shard for r in got} == set(range(24))
