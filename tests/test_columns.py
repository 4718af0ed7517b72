"""Scalar column helpers: recoding, splitting, rounding and NaN handling."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.columns import (bin_by_edges, case_map, contains_literal, nan_to_null, regex_map,
                                       round_half_even, split_once)


def test_recoding_and_split(spark):
    df = spark.createDataFrame([("Movie", "a_b_c"), ("TV Show", "plain"), (None, None)], "kind string, code string")
    pre, rest = split_once("code", "_")
    rows = df.select(case_map("kind", {"Movie": "minutes", "TV Show": "seasons"}, "unknown").alias("unit"),
                     regex_map("code", [(r"^a_", "starts_a"), (r"_c$", "ends_c")], "other").alias("tag"),
                     pre.alias("pre"), rest.alias("rest"), contains_literal("code", "b_").alias("has")).collect()
    assert [tuple(r) for r in rows] == [("minutes", "starts_a", "a", "b_c", True),
                                        ("seasons", "other", "plain", None, False),
                                        ("unknown", "other", None, None, False)]


def test_round_half_even_and_nan(spark):
    df = spark.createDataFrame([(2.5, float("nan")), (0.125, 1.0)], "a double, b double")
    rows = df.select(round_half_even("a").alias("r0"), round_half_even("a", 2).alias("r2"),
                     nan_to_null("b").alias("b")).collect()
    assert [tuple(r) for r in rows] == [(2.0, 2.5, None), (0.0, 0.12, 1.0)]


def test_bins_take_lowest_on_equal_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    got = [r.b for r in df.select(bin_by_edges("v", [1.0, 2.0, 2.0, 3.0], ["x", "y", "z"]).alias("b")).collect()]
    assert got == ["x", "x", "z"] and F is not None
