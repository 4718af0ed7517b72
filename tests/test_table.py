"""Table helpers on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import table


def test_from_columns_golden(spark):
    years = list(range(2011, 2021))
    durations = [103, 101, 99, 100, 100, 95, 95, 96, 93, 90]
    df = table.from_columns(spark, {"year": years, "duration": durations})
    assert df.count() == 10 and df.columns == ["year", "duration"]


def test_slices_and_membership(spark):
    df = spark.createDataFrame([(1, "a", None, 2.0), (2, "b", "x", 3.0)], "id int, s string, t string, v double")
    assert table.slice_columns(df, "s", "t").columns == ["s", "t"]
    assert table.slice_columns(df, 1, 3).columns == ["s", "t"]
    assert table.filter_in(df, "t", ["x"], negate=True).count() == 1
    assert table.select_like(df, "v", "continuous").columns == ["v"]


def test_clean_names_collide(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, `a-b` int")
    with pytest.raises(ValueError):
        table.clean_column_names(df)
    assert table.clean_column_names(df, {"a-b": "c"}).columns == ["ab", "c"]


def test_head_tail_slice_append(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    assert [r.k for r in table.tail(df, 3, ["k"]).collect()] == [7, 8, 9]
    assert [r.k for r in table.slice_rows(df, 2, 5, ["k"]).collect()] == [2, 3, 4]
    both = table.append([df, df.withColumn("extra", F.lit(1))])
    assert both.count() == 20 and both.where("extra IS NULL").count() == 10


def test_argmax_first_maximum(spark):
    df = spark.createDataFrame([([0.1, 0.7, 0.7],)], "p array<double>")
    assert df.select(table.argmax("p")).first()[0] == 1


def test_argmin_rows_null_rules(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("a", 3, 3), ("b", 4, None), ("b", 5, 1), (None, 6, 7)],
                               "g string, id int, v int")
    got = {r.g: (r.id, r.v) for r in table.argmin_rows(df, ["g"], "v", ["id"]).collect()}
    assert got == {"a": (2, 3), None: (6, 7)}
