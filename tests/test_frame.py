"""Splits, folds, samples, pivots and slicing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import frame


def test_holdout_split_is_complete_and_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = frame.holdout_split(df.repartition(3), "k", [0.7, 0.3], ["train", "test"], 1)
    b = frame.holdout_split(df.repartition(9), "k", [0.7, 0.3], ["train", "test"], 1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n_test = a.where("split = 'test'").count()
    assert abs(n_test - 1500) <= 4 * math.sqrt(5000 * 0.3 * 0.7) + 1


def test_stratified_split_quota(spark):
    rows = [(i, 1 if i < 700 else 2 if i < 990 else 3) for i in range(1000)]
    out = frame.stratified_split(spark.createDataFrame(rows, "id long, c int"), "id", "c", 0.2, 1)
    counts = {r.c: r.n for r in out.where("split = 'test'").groupBy("c").agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == 200
    for c, n_c in [(1, 700), (2, 290), (3, 10)]:
        assert counts.get(c, 0) in (math.floor(0.2 * n_c), math.ceil(0.2 * n_c))


def test_stratified_folds_balance(spark):
    rows = [(i, i % 3) for i in range(1003)]
    out = frame.stratified_folds(spark.createDataFrame(rows, "id long, c int"), "id", "c", 5, 2017).toPandas()
    per = out.groupby(["c", "fold"]).size().unstack()
    assert (per.max(axis=1) - per.min(axis=1)).max() <= 1
    sizes = out.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 5
    assert not (out.sort_values("id")["fold"].diff().fillna(1) == 1).all()


def test_sample_n_is_exact(spark):
    df = spark.range(3000).withColumnRenamed("id", "k")
    s = frame.sample_n(df, "k", 1000, 786)
    assert s.count() == 1000 and s.distinct().count() == 1000
    assert frame.sample_n(df, "k", 5000, 786).count() == 3000


def test_pivot_margins_golden(spark):
    df = spark.createDataFrame([("x", "p", 1.0), ("x", "p", 2.0), ("x", "q", 9.0), ("y", "p", 4.0)],
                               "i string, c string, v double")
    got = {r.i: (r.p, r.q, r.All) for r in frame.pivot_margins(df, "i", "c", "v", ["p", "q"]).collect()}
    assert got["x"] == (1.5, 9.0, 4.0) and got["y"] == (4.0, 0.0, 4.0)
    assert abs(got["All"][0] - 7 / 3) < 1e-12 and got["All"][1:] == (9.0, 4.0)


def test_period_bounds():
    import datetime as dt
    assert frame.period_bounds("2010-08", "2011-02") == (dt.date(2010, 8, 1), dt.date(2011, 3, 1))
    assert frame.period_bounds("2010", "2010-12-31") == (dt.date(2010, 1, 1), dt.date(2011, 1, 1))
    assert frame.period_bounds("2010-12", "2010-12")[1] == dt.date(2011, 1, 1)


def test_margins_count_unlisted_levels(spark):
    from tessera.operators.frame import pivot_margins
    df = spark.createDataFrame([("x", "A", 1.0), ("x", "D", 9.0), ("y", "D", 4.0)], "k string, t string, v double")
    got = {r.k: (r.A, r.All) for r in pivot_margins(df, "k", "t", "v", ["A"]).collect()}
    assert got == {"x": (1.0, 5.0), "y": (0.0, 4.0), "All": (1.0, 14.0 / 3)}
