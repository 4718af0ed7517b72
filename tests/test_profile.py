"""Profiling edge cases on hand-made rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import profile


def test_correlation_of_constant_and_sparse_columns_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, None, 2.0), (1.0, 2.0, 5.0, 4.0), (1.0, 3.0, None, 6.0)],
                               "x double, y double, z double, w double")
    got = {(r.col_a, r.col_b): (r.corr, r.n) for r in profile.correlation_matrix(df).collect()}
    assert got[("x", "y")] == (None, 3)
    assert got[("z", "y")] == (None, 1)
    assert abs(got[("y", "w")][0] - 1.0) < 1e-12 and got[("w", "y")] == got[("y", "w")]


def test_category_target_golden(spark):
    rows = [("Falcon", 310.0), ("Falcon", 330.0), ("Falcon", 340.0), ("Parrot", 24.0), ("Parrot", 28.0)]
    df = spark.createDataFrame(rows, "animal string, speed double")
    got = {r.level: r for r in profile.category_target_summary(df, ["animal"], "speed").collect()}
    assert abs(got["Falcon"].target_mean - 326.6666666) < 1e-6 and got["Falcon"]["count"] == 3
    assert got["Falcon"].ratio == 60.0 and got["Parrot"].ratio == 40.0 and got["Parrot"].target_mean == 26.0


def test_histogram_ignores_nulls_and_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)] + [(None,)], "v double")
    got = {r.bin: r["count"] for r in profile.numeric_histograms(df, bins=5, cat_length=3, excluded=()).collect()}
    assert sum(got.values()) == 11 and got[5] == 3


def test_t_test_p_value(spark):
    rows = [(True, float(v)) for v in [1, 2, 3, 4]] + [(False, float(v)) for v in [3, 4, 5, 6]]
    df = spark.createDataFrame(rows, "g boolean, v double")
    r = profile.pooled_t_test(df, {"v": F.col("v")}, F.col("g")).first()
    assert abs(r.t - (-2.0 / math.sqrt(5 / 3 * 0.5))) < 1e-12
    assert 0.05 < r.p < 0.1
