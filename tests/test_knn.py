"""K-nearest-neighbour search against brute force, ties by key."""

from __future__ import annotations

import random

import numpy as np

from tessera.operators import knn
from tessera.operators.knn import _ball_tree, knn_classify, knn_neighbours
from tessera.session import write_table


def test_neighbours_match_brute_force(spark):
    rng = random.Random(2)
    pts = [(i, *[round(rng.random(), 1) for _ in range(4)], rng.randint(1, 3)) for i in range(400)]
    df = spark.createDataFrame(pts, "id long, a double, b double, c double, d double, y int")
    ref, qry = df.where("id % 5 <> 0"), df.where("id % 5 = 0")
    got = knn_neighbours(ref, qry, "id", ["a", "b", "c", "d"], k=5, leaf_rows=20).collect()
    got_map = {}
    for r in got:
        got_map.setdefault(r.id, []).append((r.rank, r.neighbour))
    arr = np.array([p[1:5] for p in pts])
    for q in [p for p in pts if p[0] % 5 == 0]:
        d = [(float(np.sqrt(((arr[j] - arr[q[0]]) ** 2).sum())), j) for j in range(len(pts)) if j % 5 != 0]
        want = [j for _, j in sorted(d)[:5]]
        assert [n for _, n in sorted(got_map[q[0]])] == want


def test_majority_vote_smallest_class_on_ties(spark):
    ref = spark.createDataFrame([(1, 0.0, 2), (2, 0.1, 1), (3, 5.0, 3), (4, 6.0, 3)], "id long, a double, y int")
    qry = spark.createDataFrame([(10, 0.05, 0)], "id long, a double, y int")
    r = knn_classify(ref, qry, "id", ["a"], "y", k=2).first()
    assert r.prediction == 1


def test_neighbours_on_a_line_with_repeated_points(spark):
    import numpy as np
    from tessera.operators.knn import knn_neighbours
    random = np.random.default_rng(3)
    x = np.outer(random.integers(0, 300, 800) / 7, random.normal(size=10))
    cols = [f"f{i}" for i in range(10)]
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)],
                               "id long, " + ", ".join(f"{c} double" for c in cols))
    got = {}
    for r in knn_neighbours(df, df.where("id < 200"), "id", cols, 5, leaf_rows=30).collect():
        got.setdefault(r.id, []).append(r.distance)
    for i in range(200):
        assert np.allclose(sorted(got[i]), np.sort(np.linalg.norm(x - x[i], axis=1))[:5])


def test_dense_ball_among_far_points(spark):
    random = np.random.default_rng(9)
    x = np.concatenate([random.normal(size=(1500, 3)) * 1e-3, random.normal(size=(200, 3)) * 50, np.zeros((400, 3))])
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id long, a double, b double, c double")
    rows, levels = _ball_tree(df.selectExpr("id AS row_key", "array(a, b, c) AS at").where("id < 1700"), 50, 1)
    assert len(levels) > 1 and rows.groupBy("ball").count().agg({"count": "max"}).first()[0] <= 50
    got = {}
    for r in knn_neighbours(df, df.where("id % 7 = 0"), "id", ["a", "b", "c"], 4, leaf_rows=50).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbour))
    assert len(got) == 300
    for i, found in got.items():
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        assert [n for _, n in sorted(found)] == np.lexsort((np.arange(len(x)), d))[:4].tolist()


def test_fewer_rows_than_neighbours(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "id long, a double")
    assert knn_neighbours(df, df, "id", ["a"], 5).count() == 4
    assert knn_neighbours(df.where("id > 2"), df, "id", ["a"], 5).count() == 0


def test_queries_are_not_stored_once_for_every_ball(spark, monkeypatch):
    written = []

    def write(df, path):
        written.append(write_table(df, path))
        return written[-1]

    monkeypatch.setattr(knn, "write_table", write)
    cols = [f"f{i}" for i in range(6)]
    points = np.random.default_rng(4).normal(size=(1500, 6))
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, " + ", ".join(f"{c} double" for c in cols))
    found = knn_neighbours(df, df, "id", cols, 3, leaf_rows=100)
    assert max(t.count() for t in written) == 1500 * 3
    nearest = {r.id: r.neighbour for r in found.where("rank = 2").collect()}
    for i, p in enumerate(points):
        assert nearest[i] == np.argsort(np.linalg.norm(points - p, axis=1))[1]
