"""Quantiles, bins, elapsed days, guarded correlation, running sums and global ranks."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.columns import elapsed_days, safe_corr
from tessera.operators.stats import (exact_quantiles, global_row_number, outlier_fences, quantile_bins,
                                     running_sums)


def test_interpolated_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = exact_quantiles(df, ["v"], [0.05, 0.5])["v"]
    assert abs(q[0] - 1.15) < 1e-12 and abs(q[1] - 2.5) < 1e-12


def test_quantile_bins_follow_value_edges(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "v int")
    got = [r.b for r in quantile_bins(df, "v", [1, 2, 3, 4, 5], "b").orderBy("v").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_coinciding_edges_take_lowest_bin(spark):
    df = spark.createDataFrame([(1,)] * 8 + [(2,), (3,)], "v int")
    got = sorted(r.b for r in quantile_bins(df, "v", [1, 2, 3, 4, 5], "b").collect())
    assert got.count(1) == 8


def test_outlier_fences_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    lo, up = outlier_fences(df, ["v"], 0.25, 0.75)["v"]
    assert (lo, up) == (-1.0, 7.0)


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 12, 9, 12), dt.datetime(2011, 12, 11)),
                                (dt.datetime(2011, 12, 11, 12), dt.datetime(2011, 12, 11))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()] == [1, -1]


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert df.agg(safe_corr("x", "y")).first()[0] is None


def test_running_sums_match_pandas(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), i, float(rng.randint(-5, 5))) for i in range(3000)]
    rows += [("hot", i, 1.0) for i in range(5000)]  # one heavy group
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(5)
    got = running_sums(df, ["g"], "k", ["v"]).toPandas().sort_values(["g", "k"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).sort_values(["g", "k"]).reset_index(drop=True)
    want = pdf.groupby("g")["v"].cumsum()
    assert (got["cum_v"].to_numpy() == want.to_numpy()).all()


def test_global_row_number_with_heavy_ties(spark):
    rows = [(1, i) for i in range(4000)] + [(rng, 10_000 + rng) for rng in range(2, 300)]
    df = spark.createDataFrame(rows, "f int, id int").repartition(7)
    got = global_row_number(df, ["f", "id"], "rk").toPandas().sort_values("rk")
    want = sorted(rows)
    assert got["rk"].tolist() == list(range(1, len(rows) + 1))
    assert list(zip(got["f"], got["id"])) == want


def test_row_number_does_not_depend_on_partitioning(spark):
    rows = [(i % 13, i) for i in range(2000)]
    a = global_row_number(spark.createDataFrame(rows, "f int, id int").repartition(3), ["f", "id"], "r")
    b = global_row_number(spark.createDataFrame(rows, "f int, id int").repartition(11), ["f", "id"], "r")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where(F.col("r").isNull()).count() == 0


def test_ordered_row_number_across_batches_and_ties(spark):
    from tessera.operators.stats import ordered_row_number
    rows = [("a", i % 7, f"v{i:06d}") for i in range(25_000)] + [("b", 1, f"w{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "g string, n int, v string").repartition(4)
    got = ordered_row_number(df, ["g"], [F.col("n").desc(), F.col("v").asc()], "r").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "n", "v"]).sort_values(["g", "n", "v"], ascending=[True, False, True])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    merged = got.merge(pdf, on=["g", "n", "v"], suffixes=("", "_want"))
    assert len(merged) == len(rows) and (merged["r"] == merged["r_want"]).all()


def test_rank_quantiles_equal_percentile(spark):
    rng = random.Random(12)
    rows = [(float(rng.randint(0, 500)) if rng.random() > 0.1 else None, rng.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.95, 0.99, 1.0]
    by_rank = exact_quantiles(df, ["a", "b"], probs)
    for i, c in enumerate("ab"):
        want = pd.Series([r[i] for r in rows if r[i] is not None]).quantile(probs)
        assert all(abs(x - y) < 1e-9 for x, y in zip(want, by_rank[c]))


def test_grouped_quantile_interpolates(spark):
    from tessera.operators.stats import grouped_quantile
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("b", None), ("c", 2.0), ("c", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    med = {r.g: r.q for r in grouped_quantile(df, ["g"], "v", 0.5, "q").collect()}
    assert med == {"a": 2.5, "b": 5.0, "c": 2.0}
    q05 = {r.g: r.q for r in grouped_quantile(df, ["g"], "v", 0.05, "q").collect()}
    assert abs(q05["a"] - 1.15) < 1e-12
