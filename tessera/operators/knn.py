"""Exact k-nearest-neighbour search without comparing all pairs.

Reference rows are cut at medians into balls of near rows, each known by the box
around it; a ball with too many rows is cut again, so dense regions get more balls.
Every query is first compared with the nearest ball, which bounds the distance of
its k-th neighbour, and then only with the balls whose box lies within that bound.
Few large balls mean few copies of the queries; inside a task NumPy cuts a ball once
more and leaves out what lies too far away.  The result equals brute force, ties
broken by the smaller key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package, work_path, write_table

LEAF_ROWS = 20_000  # a ball with more distinct rows is cut
HALVINGS = 5  # a cut makes up to 2 ** HALVINGS balls
LEVELS = 10  # deeper balls stay whole; ids of balls fill a long integer by then
CUT_ROWS = 5000  # rows of a ball, drawn by a hash of the key, whose medians cut it
GROUP_QUERIES = 20_000  # queries compared with one ball in one task
PIECE_ROWS = 400  # rows that a task compares or leaves out together
PAIRS = 2_000_000  # distances held at once
ROUNDING = 1 + 1e-9  # bounds and distances are computed in different ways


def _halved(places: np.ndarray) -> tuple[int, float]:
    """The widest axis and a value on it that leaves about half of the rows above; infinite if all are at one place."""
    axis = int(np.argmax(np.ptp(places, axis=0)))
    values = np.sort(places[:, axis])
    below = values[values < values[-1]]
    return axis, float(min(values[(len(values) - 1) // 2], below[-1])) if len(below) else math.inf


def _cuts(drawn: pd.DataFrame) -> pd.DataFrame:
    """Where a ball is halved, again and again; the halves of part n are the parts 2n and 2n + 1."""
    halvings = int(drawn["halvings"].iloc[0])
    axes, values, parts = [], [], {1: np.stack(drawn["at"])}
    for n in range(1, 2 ** halvings):
        places = parts.pop(n)
        axis, value = _halved(places) if len(places) else (0, math.inf)
        above = places[:, axis] > value
        parts[2 * n], parts[2 * n + 1] = places[~above], places[above]
        axes.append(axis + 1)
        values.append(value)
    return pd.DataFrame({"ball": drawn["ball"].iloc[:1], "halvings": halvings, "axes": [axes], "values": [values]})


def _ball_tree(rows: DataFrame, leaf_rows: int, seed: int) -> tuple[DataFrame, list[DataFrame]]:
    """(rows with their ``ball``, one table of cuts per level); ``rows`` has row_key and at."""
    spark = rows.sparkSession
    rows = write_table(rows, work_path(spark, "balls")).withColumn("ball", F.lit(0).cast("long"))
    levels: list[DataFrame] = []
    while len(levels) < LEVELS:
        large = rows.groupBy("ball").count().where(F.col("count") > leaf_rows).select(
            "ball", "count", F.least(F.ceil(F.log2(F.col("count") / leaf_rows)), F.lit(HALVINGS)).cast("int").alias("halvings"))
        large = write_table(large, work_path(spark, "large_balls"))
        if large.isEmpty():
            break
        drawn = rows.join(F.broadcast(large), "ball").where(
            F.pmod(F.xxhash64("row_key", F.lit(seed + len(levels))), F.col("count")) < CUT_ROWS)
        cuts = write_table(drawn.select("ball", "halvings", "at").groupBy("ball").applyInPandas(
            _cuts, "ball long, halvings int, axes array<int>, values array<double>"), work_path(spark, "cuts"))
        levels.append(cuts)
        part = F.aggregate(F.sequence(F.lit(1), F.col("halvings")), F.lit(1), lambda n, _: 2 * n + (
            F.element_at("at", F.element_at("axes", n)) > F.element_at("values", n)).cast("int"))
        rows = rows.join(F.broadcast(cuts), "ball", "left").select(
            "row_key", "at", F.when(F.col("halvings").isNull(), F.col("ball")).otherwise(
                F.col("ball") * 2 ** (HALVINGS + 1) + part).alias("ball"))
    return rows, levels


def _gaps(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distance of every place to every box."""
    squares = np.zeros((len(at), len(low)))
    for a, lo, hi in zip(at.T, low.T, high.T):
        squares += np.maximum(np.maximum(lo - a[:, None], a[:, None] - hi), 0) ** 2
    return np.sqrt(squares)


class _Boxes:
    """The boxes around all balls, one small row for thousands of reference rows."""

    def __init__(self, rows: DataFrame, width: int, k: int) -> None:
        ends = [F.array(*[end(F.col("at")[i]) for i in range(width)]).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
        found = rows.groupBy("ball").agg(*ends, F.count(F.lit(1)).alias("size")).orderBy("ball").collect()
        self.balls, self.sizes = (np.array([r[c] for r in found], dtype="int64") for c in ("ball", "size"))
        self.low, self.high = (np.array([r[c] for r in found], dtype="float64").reshape(-1, width) for c in ("low", "high"))
        self.k = k

    def deal(self, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries with the nearest balls that hold k rows together or, once they have a finite ``bound``, with all others within it."""
        step = max(1, PAIRS // max(1, len(self.balls)))
        for part in parts:
            for start in range(0, len(part) if len(self.balls) else 0, step):
                some = part.iloc[start:start + step]
                gaps = _gaps(np.stack(some["at"]), self.low, self.high)
                order = np.argsort(gaps, axis=1, kind="stable")
                sizes = self.sizes[order]
                chosen = np.cumsum(sizes, axis=1) - sizes < self.k
                if "bound" in some:
                    near = np.take_along_axis(gaps, order, 1) <= some["bound"].to_numpy()[:, None] * ROUNDING
                    chosen = near & ~chosen
                query, place = np.nonzero(chosen)
                yield some.iloc[query].assign(ball=self.balls[order[query, place]])


def _pieces(places: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The rows in pieces of near ones."""
    axis, value = _halved(places[rows]) if len(rows) > PIECE_ROWS else (0, math.inf)
    above = places[rows, axis] > value
    if above.any():
        yield from _pieces(places, rows[~above])
        yield from _pieces(places, rows[above])
    else:
        yield rows


def _nearest(places: np.ndarray, at: np.ndarray, k: int, bound: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """(query, row, distance) of rows within the ``bound`` of a query or, without bounds, of its k nearest rows and ties."""
    middle = places.mean(axis=0)
    a, b = at - middle, places - middle
    a2, b2 = (a ** 2).sum(axis=1), (b ** 2).sum(axis=1)
    left = np.column_stack([a, a2, np.ones(len(a))])
    right = np.column_stack([-2 * b, np.ones(len(b)), b2]).T  # left @ right: squared distances, up to rounding
    slack = 1e-12 * (a2 + b2.max())
    for rows in [np.arange(len(b))] if bound is None else _pieces(places, np.arange(len(b))):
        asked = np.arange(len(a))
        if bound is not None:
            asked = asked[_gaps(at, places[rows].min(axis=0)[None], places[rows].max(axis=0)[None])[:, 0] <= bound * ROUNDING]
        step = max(1, PAIRS // len(rows))
        for start in range(0, len(asked), step):
            some = asked[start:start + step]
            squares = left[some] @ right[:, rows]
            if bound is not None:
                most = (bound[some] * ROUNDING) ** 2
            else:
                most = np.partition(squares, k - 1, axis=1)[:, k - 1] if k < len(rows) else np.full(len(some), np.inf)
            query, row = np.nonzero(squares <= (most + 2 * slack[some])[:, None])
            query, row = some[query], rows[row]
            exact = np.zeros(len(query))
            for x, y in zip(at.T, places.T):
                exact += (x[query] - y[row]) ** 2
            yield query, row, np.sqrt(exact)


def _compared(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest rows in each of the given balls, as (query_key, row_key, distance).

    A ball with very many queries is compared with them in several tasks."""
    counts = queries.groupBy("ball").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("groups"))  # one row per ball
    dealt = queries.join(F.broadcast(counts), "ball").withColumn("group", F.pmod(F.xxhash64("query_key"), F.col("groups")).cast("int"))
    copied = rows.join(F.broadcast(counts), "ball").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    keys = {name: df.schema[name].dataType.simpleString() for df, name in [(queries, "query_key"), (rows, "row_key")]}

    def compare(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if near.empty or asked.empty:
            return pd.DataFrame({"query_key": [], "row_key": [], "distance": []})
        bound = asked["bound"].to_numpy() if "bound" in asked else None
        query, row, distance = map(np.concatenate, zip(*_nearest(np.stack(near["at"]), np.stack(asked["at"]), k, bound)))
        found = pd.DataFrame({"query": query, "row_key": near["row_key"].to_numpy()[row], "distance": distance})
        found = found.sort_values(["query", "distance", "row_key"])
        found = found[found.groupby("query").cumcount() < k]
        return found.assign(query_key=asked["query_key"].to_numpy()[found["query"]])[["query_key", "row_key", "distance"]]

    return (copied.select("ball", "group", "row_key", "at").groupBy("ball", "group")
            .cogroup(dealt.drop("groups").groupBy("ball", "group"))
            .applyInPandas(compare, f"query_key {keys['query_key']}, row_key {keys['row_key']}, distance double"))


def _places(df: DataFrame, key: str, name: str, features: Sequence[str]) -> DataFrame:
    """Keys and places of the rows; one without a value in some feature is near nothing."""
    at = F.array(*[F.col(c).cast("double") for c in features])
    return df.select(F.col(key).alias(name), at.alias("at")).where(F.forall("at", lambda x: x.isNotNull() & ~F.isnan(x)))


def knn_neighbours(ref: DataFrame, qry: DataFrame, key: str, features: Sequence[str], k: int = 5,
                   leaf_rows: int = LEAF_ROWS, seed: int = 7, extra: Sequence[str] = ()) -> DataFrame:
    """The k nearest reference rows (Euclidean, ties by smaller key) of every
    query row: (query key, rank, neighbour key, distance, *extra).

    ``key`` is unique in either table.  Of reference rows at the same place only
    the k with the smallest keys can be neighbours; the others are left out first,
    so a ball can always be cut.  With many features distances hardly differ and
    most balls stay in reach: bound the reference rows then.
    """
    spark = ref.sparkSession
    ship_package(spark)
    same_place = Window.partitionBy("at").orderBy("row_key")
    rows = (_places(ref, key, "row_key", features).withColumn("copy", F.row_number().over(same_place))
            .where(F.col("copy") <= k).drop("copy"))
    rows, _ = _ball_tree(rows, leaf_rows, seed)
    boxes = _Boxes(rows, len(features), k)
    asked = _places(qry, key, "query_key", features)
    schema = f"query_key {asked.schema['query_key'].dataType.simpleString()}, at array<double>"
    first = write_table(_compared(rows, asked.mapInPandas(boxes.deal, f"{schema}, ball long"), k), work_path(spark, "nearest"))
    w = Window.partitionBy("query_key").orderBy("distance", "row_key")
    found = first
    if len(boxes.balls) > 1:
        bound = first.withColumn("rank", F.row_number().over(w)).where(F.col("rank") == k).select("query_key", F.col("distance").alias("bound"))
        rest = asked.join(bound, "query_key").mapInPandas(boxes.deal, f"{schema}, bound double, ball long")
        found = first.union(_compared(rows, rest, k))
    found = (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
             .select(F.col("query_key").alias(key), F.col("rank").cast("int"), F.col("row_key").alias("neighbour"), "distance"))
    if not extra:
        return found
    return found.join(ref.select(F.col(key).alias("neighbour"), *extra), "neighbour").select(
        key, "rank", "neighbour", "distance", *extra)


def knn_classify(ref: DataFrame, qry: DataFrame, key: str, features: Sequence[str], label: str,
                 k: int = 5) -> DataFrame:
    """Majority class of the k nearest reference rows (smallest class on
    ties) and the distance of the k-th neighbour."""
    nb = knn_neighbours(ref, qry, key, features, k, extra=[label])
    votes = nb.groupBy(key, label).agg(F.count(F.lit(1)).alias("_v"))
    best = votes.groupBy(key).agg(F.min(F.struct((-F.col("_v")).alias("_nv"), F.col(label))).alias("_b"))
    far = nb.groupBy(key).agg(F.max("distance").alias("max_distance"))
    return best.join(far, key).select(key, F.col(f"_b.{label}").alias("prediction"), "max_distance")


def knn_regress(ref: DataFrame, qry: DataFrame, key: str, features: Sequence[str], target: str,
                k: int = 5) -> DataFrame:
    nb = knn_neighbours(ref, qry, key, features, k, extra=[target])
    return nb.groupBy(key).agg(F.avg(target).alias("prediction"))

