"""Exact top-k search by inner product over all vectors.

Queries and candidates are scored block by block.  Instead of keeping scores, each
pass counts them in bins of one global histogram per query and then looks only
into the bin that holds the k-th best, until that bin is a single value.  A last
pass takes the scores from there up, ties going to the smaller id.  Queries are
sent to the candidates in rounds of a fixed size, so candidates never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import all_finite, dimension, matrix
from tessera.session import ship_package, work_path, write_table

BLOCK = 4096  # vectors in a block
BINS = 256
ROUND = 64 << 20  # bytes of queries sent to every task at a time
_AT_ONCE = 256  # queries scored at a time inside a task


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v) with components floor(scale * x), for vectors of finite numbers only."""
    good = vectors.where(all_finite("embedding")).select("vec_id", "embedding")
    return (good.where(F.size("embedding") == dimension(good, "embedding"))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("v")))


def _blocks(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Rows of (vec_id, v) gathered in ``n`` blocks of about equal size, sorted by id."""
    of = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = F.sort_array(F.collect_list(F.struct("vec_id", "v")))
    return (rows.groupBy(of.alias(name)).agg(held.alias("held"))
            .select(name, F.col("held.vec_id").alias(f"{name}_ids"), F.flatten("held.v").alias(f"{name}_values")))


def _scores(cell: dict, start: int) -> np.ndarray:
    """Scores of some of a cell's queries with its candidates; the query's own id gets the least number."""
    q, c = cell["q"][start:start + _AT_ONCE], cell["c"]
    exact = q.shape[1] * np.abs(q).max() * np.abs(c).max() < 2 ** 53
    out = (q @ c.T).astype(np.int64) if exact else q.astype(np.int64) @ c.astype(np.int64).T
    out[cell["q_ids"][start:start + _AT_ONCE, None] == cell["c_ids"]] = np.iinfo(np.int64).min
    return out


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(k)[i].values for k, n in enumerate(batch.schema.names)}
            cell = {f"{s}_ids": row[f"{s}_ids"].to_numpy() for s in "qc"}
            cell |= {s: matrix_of(row[f"{s}_values"], len(cell[f"{s}_ids"])) for s in "qc"}
            yield cell | {"low": row["low"].to_numpy(), "need": row["need"].to_numpy()}


def matrix_of(values: pa.Array, rows: int) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = BLOCK,
          round_bytes: int = ROUND) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best partners among all other vectors.

    ``vectors`` has (vec_id, embedding); scores are inner products of the
    components floor(scale * x).  Vectors that are NULL, hold NULL or non-finite
    components or have another length than most take no part.  A repeated
    query id is answered once; rows of the query's own id are no partners.
    Each round broadcasts at most ``round_bytes`` of queries, or one ``block`` of them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = write_table(quantised(vectors, scale), work_path(spark, "quantised"))
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    n, n_asked = (max(1, -(-df.count() // block)) for df in (rows, asked))
    norm, width = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)),
                           F.max(F.size("v"))).first()
    queries = write_table(_blocks(asked, "q", n_asked), work_path(spark, "queries"))
    candidates = write_table(_blocks(rows, "c", n), work_path(spark, "candidates"))
    at_once = max(1, round_bytes // (8 * block * (width or 1)))
    best = work_path(spark, "best")
    for first in range(0, n_asked, at_once):
        some = range(first, min(first + at_once, n_asked))
        found = _best(queries.where(F.col("q").between(some[0], some[-1])), candidates, some, k, norm or 0.0)
        found.write.mode("append").parquet(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _best(queries: DataFrame, candidates: DataFrame, blocks: range, k: int, norm: float) -> DataFrame:
    """(query_id, vec_id, score) with the ``k`` best of each query in the given blocks, and some ties of the k-th."""
    spark = queries.sparkSession
    top = int(norm) + 1  # no score lies outside -top..top
    width = 1
    while width * BINS <= 2 * top:  # powers of BINS, so that finer bins fill a coarser one exactly
        width *= BINS
    state = queries.select("q", F.explode("q_ids").alias("query_id"), F.lit(-top).cast("long").alias("low"),
                           F.lit(k).cast("long").alias("need"))

    def with_state(state: DataFrame) -> DataFrame:
        held = F.sort_array(F.collect_list(F.struct("query_id", "low", "need")))
        state = state.groupBy("q").agg(held.alias("held")).select("q", "held.low", "held.need")
        asked = F.broadcast(queries.join(state, "q"))  # a few blocks of queries
        return (candidates.withColumn("q", F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))).join(asked, "q")
                .select("q_ids", "q_values", "c_ids", "c_values", "low", "need"))

    while True:
        def count(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for cell in _cells(batches):
                for start in range(0, len(cell["q"]), _AT_ONCE):
                    scores, low = _scores(cell, start), cell["low"][start:start + _AT_ONCE, None]
                    inside = (scores >= low) & (scores < low + width * BINS)
                    query, _ = np.nonzero(inside)
                    bins = ((scores - low)[inside] // width)
                    found = np.bincount(query * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
                    higher = found[:, ::-1].cumsum(1)[:, ::-1] - found
                    query, bins = np.nonzero((found > 0) & (higher < cell["need"][start:start + _AT_ONCE, None]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell["q_ids"][start + query]), pa.array(bins), pa.array(found[query, bins])],
                        ["query_id", "bin", "n"])

        counts = (with_state(state).mapInArrow(count, "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        # The bin of the k-th best is the lowest with fewer than k scores above it.
        hit = (counts.withColumn("above", F.coalesce(F.sum("n").over(down), F.lit(0)))
               .join(state.select("query_id", "need"), "query_id").where("above < need")
               .groupBy("query_id").agg(F.min(F.struct("bin", "above")).alias("hit")))
        state = write_table(
            state.join(hit, "query_id", "left")
            .select("q", "query_id", (F.col("low") + F.coalesce("hit.bin", F.lit(0)) * width).alias("low"),
                    (F.col("need") - F.coalesce("hit.above", F.lit(0))).alias("need")), work_path(spark, "bins"))
        if width == 1:
            break
        width //= BINS

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            for start in range(0, len(cell["q"]), _AT_ONCE):
                scores, low = _scores(cell, start), cell["low"][start:start + _AT_ONCE, None]
                level = scores == low
                level &= level.cumsum(1) <= cell["need"][start:start + _AT_ONCE, None]  # ids are sorted
                query, at = np.nonzero((scores > low) | level)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell["q_ids"][start + query]), pa.array(cell["c_ids"][at]), pa.array(scores[query, at])],
                    ["query_id", "vec_id", "score"])

    return with_state(state).mapInArrow(take, "query_id long, vec_id long, score long")
