"""Encoders, scaling, downcasting and row statistics on small hand-made rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import features


def test_rare_null_level_becomes_rare(spark):
    df = spark.createDataFrame([(i, "a") for i in range(9)] + [(9, None)], "id int, c string")
    got = {r.id: r.c for r in features.rare_encode(df, ["c"], 0.2).collect()}
    assert got[9] == "Rare" and got[0] == "a"


def test_one_hot_has_nan_indicator(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a")], "id long, c string")
    got = features.one_hot_long(df, "id", ["c"]).collect()
    assert sorted({r.indicator for r in got}) == ["c_a", "c_b", "c_nan"]
    assert all(sum(r.value for r in got if r.id == i) == 1 for i in (1, 2))


def test_one_hot_over_several_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, "b", None), (2, None, "x"), (2, None, "x")], "id long, c string, d string")
    got = sorted((r.id, r.indicator, r.value) for r in features.one_hot_long(df, "id", ["c", "d"]).collect())
    first = [(1, "c_b", 1), (1, "c_nan", 0), (1, "d_nan", 1), (1, "d_x", 0)]
    second = [(2, "c_b", 0), (2, "c_nan", 1), (2, "d_nan", 0), (2, "d_x", 1)]
    assert got == sorted(first + 2 * second)


def test_house_features_hold_every_level_and_scaled_numbers(spark, small_dir):
    houses = spark.read.parquet(f"{small_dir}/house_sales.parquet")
    got = features.house_features(houses).checkpoint()
    n = houses.count()
    per_feature = got.groupBy("feature").agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    for r in per_feature.where("feature <> 'sale_price'").collect():
        assert r.n == n, r.feature
        assert r.lo is None or 0 <= r.lo <= r.hi <= 1 or r.lo == r.hi, r.feature
    zones = got.where("feature LIKE 'ms_zoning_%'").groupBy("id").agg(F.sum("value").alias("set"))
    assert zones.where("set <> 1").isEmpty()


def test_one_hot_decode_round_trip_and_all_zero(spark):
    df = spark.createDataFrame([(1, 1, 0, 0, 1), (2, 0, 1, 0, 0), (3, 0, 0, 0, 0)],
                               "id long, a_A_1 int, a_A_2 int, b_B_1 int, b_B_2 int")
    got = {r.id: (r.a, r.b) for r in features.one_hot_decode(df, "id", df.columns[1:]).collect()}
    assert got == {1: ("A_1", "B_2"), 2: ("A_2", "B_1"), 3: ("A_1", "B_1")}


def test_label_codes_sort_null_last(spark):
    df = spark.createDataFrame([(1, "Y", None), (2, "N", "x"), (3, "Y", "x")], "id long, a string, b string")
    got = {(r.id, r.column_name): r.code for r in features.label_encode_binary(df, "id", ["a", "b"]).collect()}
    assert got[(1, "a")] == 1 and got[(2, "a")] == 0
    assert got[(1, "b")] == 1 and got[(2, "b")] == 0


def test_min_max_constant_is_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0), (3, 5.0, None)], "id int, c double, v double")
    got = {r.id: (r.c, r.v) for r in features.min_max_scale(df, ["c", "v"], keep=["id"]).collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 1.0), 3: (0.0, None)}


def test_downcast_needs_strict_containment(spark):
    df = spark.createDataFrame([(127, 126, 5.0), (-128, -127, 6.0)], "a bigint, b bigint, d double")
    plan = {r.column_name: r.to_type for r in features.downcast_plan(df).collect()}
    assert plan == {"a": "smallint", "b": "tinyint", "d": "double"}


def test_row_stats_skip_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, None, 3.0), (2, None, None, 4.0)], "id int, a double, b double, c double")
    got = {r.id: r for r in features.row_stats(df, "id", ["a", "b", "c"]).collect()}
    assert got[1].row_min == 1.0 and got[1].row_max == 3.0 and abs(got[1].row_std - math.sqrt(2)) < 1e-12
    assert got[2].row_std is None


def test_balanced_weights_sum(spark):
    df = spark.createDataFrame([(i, 1 if i < 8 else 2) for i in range(10)], "id int, y int")
    out = features.balanced_weights(df, "y").groupBy("y").agg(F.sum("weight").alias("w")).collect()
    assert all(abs(r.w - 5.0) < 1e-12 for r in out)


def test_fill_group_mean_and_mode(spark):
    df = spark.createDataFrame([(1, "n", None, "b"), (2, "n", 4.0, "a"), (3, "m", None, None), (4, "n", 2.0, "b")],
                               "id int, g string, v double, s string")
    got = {r.id: (r.v, r.s) for r in features.fill_missing(df, "v", ["g"], ["s"]).collect()}
    assert got == {1: (3.0, "b"), 2: (4.0, "a"), 3: (None, "b"), 4: (2.0, "b")}
