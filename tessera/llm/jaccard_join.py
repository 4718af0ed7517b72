"""Exact near-duplicate search: all documents whose word shingles overlap enough.

A document's set of five-word shingles is XOR-hashed into a long bit sketch that
is cut into parts.  Two sets that differ in d shingles differ in at most d parts,
so similar documents must agree in some of their parts; those agreements are found
by an equality join in bands of similar set size.  A short parity sketch, whose
Hamming distance can't exceed the number of differing shingles, drops most chance
agreements before the sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import columns
from tessera.session import ship_package, work_path, write_table

SKETCH_WORDS = 16  # 64-bit words in the short parity sketch
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)


class _Hashes(dict):
    """64-bit hash of each distinct word; starts again empty when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _32)) * _M2
    return x ^ (x >> _32)


def shingle_set(text: bytes | None, hashes: dict, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    A-Z count as a-z and words end at ASCII white space.  A shorter text is
    one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    width = min(width, len(h))
    last = len(h) - width + 1
    out = h[:last] * _M1
    for i in range(1, width):
        out = (out ^ h[i:last + i]) * _M1
        out ^= out >> _32
    return np.unique(_mixed(out + np.uint64(width)))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum()) if len(large) else 0
    return 100 * shared >= percent * (len(a) + len(b) - shared) > 0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that hash to each of the sketch's bits."""
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar sets share at least one.

    Sizes are banded by powers of two.  A pair meets in the band of its larger
    set, so a set near its band's end also takes part in the next band.  In a
    band every set has the same number of parts; one that may differ from its
    partners in d shingles sends its d + 1 fullest parts, in an order that
    depends on the parts alone, which is enough for two similar sets to meet.
    """
    n, out = len(shingles), []
    for band in (n.bit_length(), n.bit_length() + 1):
        top = 2 ** band - 1
        partner = min(top, 100 * n // percent)
        if partner < 2 ** (band - 1):
            continue
        differ = (100 - percent) * (n + partner) // (100 + percent)
        parts = int(1.35 * (100 - percent) * 2 * top / (100 + percent)) + 4
        part = ((shingles >> _32) * np.uint64(parts)) >> _32
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        held = np.zeros(parts, np.uint64)
        size = np.zeros(parts, np.uint64)
        at = part[starts].astype(np.int64)
        held[at] = np.bitwise_xor.reduceat(shingles, starts)
        size[at] = np.diff(starts, append=n)
        key = _mixed(held ^ ((np.arange(parts, dtype=np.uint64) << np.uint64(6)) + np.uint64(band)) * _M1)
        order = (np.minimum(size, np.uint64(255)) << np.uint64(56)) | (key >> np.uint64(8))
        out.append(key[np.argpartition(order, parts - differ - 1)[parts - differ - 1:]])
    return np.concatenate(out).view(np.int64)


def signatures(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, print, sketch, keys) of every row of ``docs``."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            sets = [shingle_set(text, hashes) for (text,) in columns(batch, "text")]
            keys = [part_keys(s, percent) if len(s) else s.view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_WORDS,
                                         np.concatenate([*map(sketch, sets), np.zeros(0, np.int64)])),
                pa.ListArray.from_arrays(ends, np.concatenate([*keys, np.zeros(0, np.int64)])),
            ], ["doc_id", "n_shingles", "print", "sketch", "keys"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(step, "doc_id long, n_shingles long, print long, sketch array<long>, keys array<long>"))


def _plausible(a: str, b: str, percent: int):
    """Sizes and sketches allow the pair to be similar."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS))
    return ((100 * n >= percent * m) & (100 * m >= percent * n)
            & ((100 + percent) * differ <= (100 - percent) * (n + m)))


def verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, print_a, print_b) whose texts' shingle sets are similar."""
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, held = _Hashes(), None, None
        for batch in batches:
            found = []
            for a, b, pa_, pb, ta, tb in columns(batch, "a", "b", "print_a", "print_b", "text_a", "text_b"):
                if (a, pa_) != last:
                    last, held = (a, pa_), shingle_set(ta, hashes)
                other = shingle_set(tb, hashes)
                of = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in (held, other)]
                if of == [pa_, pb] and similar(held, other, percent):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (pairs.join(text.toDF("b", "text_b"), "b").join(text.toDF("a", "text_a"), "a")
            .mapInArrow(step, "a long, b long"))


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100; ``component_id`` is the smallest doc_id that links
    lead to.  Equal sets count as one text, so copies never multiply pairs.
    In each group of agreeing parts, the texts are first compared with the
    smallest one; only texts that are still in different components are then
    compared with each other.  No link between different components is lost.

    NULL or wordless texts have n_shingles 0 and stand alone; repeated rows
    come back as often as they came in; a NULL doc_id has component NULL.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = write_table(signatures(docs, percent), work_path(spark, "signatures"))
    texts = (rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "print")
             .agg(F.min("doc_id").alias("node")))
    nodes = write_table(
        rows.join(texts, ["n_shingles", "print"]).where("doc_id = node")
        .select("node", "n_shingles", "print", "sketch", "keys"), work_path(spark, "nodes"))

    same = Window.partitionBy("key")
    meeting = write_table(
        nodes.select("node", F.explode("keys").alias("key"))
        .select("key", "node", F.min("node").over(same).alias("least"), F.max("node").over(same).alias("most"))
        .where("least < most").select("key", "node", "least"), work_path(spark, "meetings"))
    about = nodes.select("node", "n_shingles", "print", "sketch")
    first = (meeting.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
             .join(about.alias("x"), F.col("a") == F.col("x.node")).join(about.alias("y"), F.col("b") == F.col("y.node"))
             .where(_plausible("x", "y", percent))
             .select("a", "b", F.col("x.print").alias("print_a"), F.col("y.print").alias("print_b")))
    links = write_table(verified(first, docs, percent), work_path(spark, "links"))
    reached = connected_components(links)

    placed = (meeting.join(reached, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    split = placed.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    apart = write_table(placed.join(split.select("key"), "key").join(about, "node"), work_path(spark, "apart"))
    second = (apart.alias("x").join(apart.alias("y"), "key")
              .where((F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
                     & _plausible("x", "y", percent))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.print").alias("print_a"),
                      F.col("y.print").alias("print_b")).distinct())
    more = write_table(verified(second, docs, percent), work_path(spark, "links"))
    final = connected_components(reached.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    placed = (texts.join(final, "node", "left")
              .select("n_shingles", "print", F.coalesce("component", "node").alias("component")))
    return (rows.select("doc_id", "n_shingles", "print").join(placed, ["n_shingles", "print"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))
