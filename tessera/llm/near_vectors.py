"""Groups of near-duplicate vectors by inverted lists and product quantisation.

Vectors are filed under their nearest coarse centre; what remains is coded by
subspace.  Every vector looks into all lists that can hold a near one, estimates
distances from tables of code distances, and only pairs that the estimate leaves
possible are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.vectors import all_finite, dimension, matrix
from tessera.session import ship_package, work_path, write_table

SAMPLE = 20_000  # vectors that the index is fitted on; every vector is indexed
LISTS = 1024
CELL = 2048  # members of a list compared in one task
_AT_ONCE = 256


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(x: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    """Indices of the k nearest centres, nearest first."""
    far = (centres * centres).sum(1) - 2 * x @ centres.T
    return np.argsort(far, 1, kind="stable")[:, :k]


def _k_means(x: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    x = np.unique(x, axis=0)  # copies would start as equal centres and stay equal
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        at = _nearest(x, centres)[:, 0]
        n = np.bincount(at, minlength=len(centres))
        sums = np.stack([np.bincount(at, x[:, d], len(centres)) for d in range(x.shape[1])], 1)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


@dataclass
class Index:
    """Coarse centres, and for each subspace its dimensions and code words."""

    centres: np.ndarray
    spaces: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, spaces: int = 8) -> Index:
        centres = _k_means(x, max(1, min(lists, len(x))))
        rest = x - centres[_nearest(x, centres)[:, 0]]
        cut = [d for d in np.array_split(np.arange(x.shape[1]), spaces) if len(d)]
        return cls(centres, cut, [_k_means(rest[:, d], min(256, len(x))) for d in cut])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and how far each vector is from what its code stands for."""
        codes = np.stack([_nearest(rest[:, d], w)[:, 0] for d, w in zip(self.spaces, self.words)], 1)
        told = np.zeros_like(rest)
        for i, (d, w) in enumerate(zip(self.spaces, self.words)):
            told[:, d] = w[codes[:, i]]
        return codes.astype(np.uint8), np.linalg.norm(rest - told, axis=1)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of coded vectors (rows) to uncoded ones, summed from tables; off by less than 0.005."""
        total = np.zeros((len(codes), len(rest)), np.float32)
        for i, (d, w) in enumerate(zip(self.spaces, self.words)):
            part = rest[:, d]
            table = (w * w).sum(1)[:, None] + (part * part).sum(1) - 2 * w @ part.T
            total += table.astype(np.float32)[codes[:, i]]
        return np.sqrt(np.maximum(total, 0, out=total), out=total)


def _star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in the links a-b, and the smallest id that each reaches by them."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def near_groups(vectors: DataFrame, least: float = 0.9, members: int = CELL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors link when their cosine is at least ``least``; n_links counts the
    linked ids and component_id is the smallest id that links lead to; kept marks
    that one.  No link is missed: a vector skips a list only if the list's radius
    or the border between the two lists puts all its members out of reach.  In
    evenly spread vectors that rules out few lists, so the comparisons then grow
    with the square of their number.  Lists have about ``members`` vectors while
    1,024 lists are enough.  Long lists are cut into cells, each compared in a
    task of its own, and only one row per vector leaves a cell.  NULL, zero or
    non-finite vectors, and those of another length than most, link with nothing.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(kind).alias("v"))
    good = rows.where(all_finite("v")).where(F.exists("v", lambda x: x != 0)).where("vec_id IS NOT NULL")
    width = dimension(good, "v")
    good = write_table(good.where(F.size("v") == width).dropDuplicates(["vec_id"]), work_path(spark, "vectors"))
    n = good.count()
    everyone = rows.select("vec_id")
    if not n:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                               F.col("vec_id").isNotNull().alias("kept"))
    draw = F.pmod(F.xxhash64("vec_id", F.lit("index")), F.lit(1_000_000)) * n
    sample = good.where(draw < SAMPLE * 1_000_000).select("v").toArrow()["v"]
    sample = matrix(sample, width) if len(sample) else matrix(good.limit(1).select("v").toArrow()["v"], width)
    index = Index.fit(_unit(sample), min(LISTS, -(-n // members)))
    reach = np.sqrt(2 - 2 * least)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(matrix(batch.column(1), width))
            home = np.zeros(len(x), np.int32)
            for start in range(0, len(x), 1000):
                home[start:start + 1000] = _nearest(x[start:start + 1000], index.centres)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home), pa.array(np.linalg.norm(x - index.centres[home], axis=1))],
                ["vec_id", "v", "home", "off"])

    filed = write_table(good.select("vec_id", "v").mapInArrow(file, f"vec_id long, v {kind}, home int, off double"),
                        work_path(spark, "filed"))
    radius = np.full(len(index.centres), -np.inf)
    for home, off in filed.groupBy("home").agg(F.max("off")).collect():
        radius[home] = off

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the lists, from the vector's own one on, that can hold a near vector."""
        centres, order = index.centres, np.arange(len(index.centres))
        square = (centres * centres).sum(1)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x, home = _unit(matrix(part.column(1), width)), part.column(2).to_numpy()
                far = np.maximum(1 + square - 2 * x @ centres.T, 0)
                own = centres[home]
                between = np.sqrt(np.maximum(square + square[home][:, None] - 2 * own @ centres.T, 0))
                possible = ((np.sqrt(far) <= radius + reach + 1e-6) & (order > home[:, None])
                            & (far - far[np.arange(len(x)), home][:, None] <= 2 * reach * between + 1e-6))
                possible[np.arange(len(x)), home] = True
                ends = np.concatenate(([0], np.cumsum(possible.sum(1)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.ListArray.from_arrays(ends, np.nonzero(possible)[1].astype(np.int32))],
                    ["vec_id", "v", "home", "lists"])

    asking = filed.select("vec_id", "v", "home").mapInArrow(ask, f"vec_id long, v {kind}, home int, lists array<int>")
    asked = asking.select("home", F.explode("lists").alias("list"))
    cuts = write_table(asked.groupBy("list").agg(
        F.ceil(F.count_if(F.col("home") == F.col("list")) / CELL).alias("across"),
        F.ceil(F.count("*") / (4 * CELL)).alias("down")), work_path(spark, "cuts"))
    draw = F.xxhash64("vec_id")
    member = F.when(F.col("home") == F.col("list"), F.transform(F.sequence(F.lit(1), "down"), lambda j: F.struct(
        F.pmod(draw, "across").alias("i"), (j - 1).alias("j"), F.lit(True).alias("member"))))
    question = F.transform(F.sequence(F.lit(1), "across"), lambda i: F.struct(
        (i - 1).alias("i"), F.pmod(draw, "down").alias("j"), F.lit(False).alias("member")))
    cells = (asking.select("vec_id", "v", "home", F.explode("lists").alias("list")).join(F.broadcast(cuts), "list")
             .withColumn("cell", F.explode(F.concat(F.coalesce(member, F.array()), question)))
             .select("list", "cell.i", "cell.j", "cell.member", "home", "vec_id", "v"))

    def compare(cell: pa.Table) -> pa.Table:
        own, ids, x = cell["member"].to_numpy(), cell["vec_id"].to_numpy(), _unit(matrix(cell["v"], width))
        at = cell["list"][0].as_py()
        inside = cell["home"].to_numpy() == at
        centre, held, others = index.centres[at], np.flatnonzero(own), np.flatnonzero(~own)
        codes, error = index.encode(x[held] - centre)
        limit = (reach + error + 0.005).astype(np.float32)[:, None]
        count, stars = np.zeros(len(ids), np.int64), [(ids[:0], ids[:0])]
        for start in range(0, len(others) if len(held) else 0, _AT_ONCE):
            part = others[start:start + _AT_ONCE]
            b, a = np.nonzero(index.distances(x[part] - centre, codes) <= limit)
            a, b = part[a], held[b]
            new = ~inside[a] | (ids[a] < ids[b])  # pairs inside a list meet twice
            a, b = a[new], b[new]
            ok = np.zeros(len(a), bool)
            for i in range(0, len(a), 50_000):
                some = slice(i, i + 50_000)
                ok[some] = np.einsum("ij,ij->i", x[a[some]], x[b[some]]) >= least
            a, b = a[ok], b[ok]
            count += np.bincount(np.concatenate((a, b)), minlength=len(ids))
            stars.append(_star(ids[a], ids[b]))
        node, root = _star(*map(np.concatenate, zip(*stars)))
        total, linked = np.zeros(len(node), np.int64), count > 0
        np.add.at(total, np.searchsorted(node, ids[linked]), count[linked])
        return pa.table({"vec_id": node, "n": total, "root": root})

    found = write_table(cells.groupBy("list", "i", "j").applyInArrow(compare, "vec_id long, n long, root long"),
                        work_path(spark, "near"))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    reached = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (everyone.join(links, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
