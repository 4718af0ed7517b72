"""Model jobs on the binary task: who is scored, in which range, how well, and what is written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.models import auc_value
from tessera.plans import modelling
from tessera.session import checkpoint_dir


@pytest.fixture(scope="module")
def task(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/binary_task.parquet").select("id", "target").cache()


def _ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def _written(spark, name, schema=None):
    reader = spark.read.option("header", True)
    return (reader.schema(schema) if schema else reader).csv(f"{checkpoint_dir(spark)}/tables/{name}/*")


def test_scores_and_submission_of_the_rows_without_target(spark, small_dir, task):
    scored = modelling.binary_train_and_score(spark, small_dir)
    assert _ids(scored) == _ids(task.where("target IS NULL"))
    assert scored.where("target BETWEEN 0 AND 1").count() == scored.count()
    assert _written(spark, "binary_submission").columns == ["id", "target"]
    sent = _written(spark, "binary_submission", "id long, target double")
    assert {tuple(r) for r in sent.collect()} == {(r.id, r.target) for r in scored.collect()}


def test_every_labelled_row_is_predicted_by_the_fold_that_held_it_out(spark, mid_dir):
    task = spark.read.parquet(f"{mid_dir}/binary_task.parquet").select("id", "target")  # enough rows to learn from
    got = modelling.kfold_oof_predictions(spark, mid_dir).cache()
    held = got.where("kind = 'oof'")
    assert _ids(held) == _ids(task.where("target IS NOT NULL"))
    assert _ids(got.where("kind = 'test' AND fold IS NULL")) == _ids(task.where("target IS NULL"))
    assert got.where("prediction BETWEEN 0 AND 1").count() == got.count()
    assert {r[0] for r in held.select("fold").distinct().collect()} == set(range(5))
    assert auc_value(held.join(task, "id").withColumn("label", F.col("target")), "label", "prediction") >= 0.75


def test_most_important_features_come_first(spark, small_dir):
    rows = modelling.feature_importance(spark, small_dir).orderBy("rank").collect()
    shares = [r.importance for r in rows]
    assert [r.rank for r in rows] == list(range(1, 21)) and len({r.feature for r in rows}) == 20
    assert shares == sorted(shares, reverse=True) and min(shares) >= 0 and sum(shares) <= 1 + 1e-9


def test_soft_vote_weighs_both_models(spark, small_dir, task):
    rows = modelling.soft_vote(spark, small_dir)
    assert _ids(rows) == _ids(task.where("target IS NULL"))
    for r in rows.collect():
        assert 0 <= r.p_model1 <= 1 and 0 <= r.p_model2 <= 1
        assert r.target == pytest.approx((r.p_model1 + 2 * r.p_model2) / 3)
