"""Boosting keeps the model of its best round; house prices are predicted from their features."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tessera.operators import metrics, models
from tessera.plans import housing, modelling
from tessera.plans.modelling import cover_type_scoring, early_stopping_fit, house_price_scoring, multiclass_baseline


def _points(spark, n=600):
    """Three classes by angle, with a few wrong labels."""
    random = np.random.default_rng(0)
    x = random.normal(size=(n, 2))
    angle = np.floor((np.arctan2(x[:, 1], x[:, 0]) + np.pi) / (2 * np.pi) * 3).clip(0, 2).astype(int)
    label = np.where(random.random(n) < 0.05, random.integers(0, 3, n), angle)
    rows = [(i, float(a), float(b), int(y) * 10, ["train", "valid", "test"][i % 3]) for i, ((a, b), y) in enumerate(zip(x, label))]
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, a double, b double, label int, split string"))


def _loss(rows, classes):
    return -np.mean([np.log(r.probabilities[classes.index(r.label)]) for r in rows])


def test_early_stopping_lists_the_rounds(spark, small_dir):
    got = early_stopping_fit(spark, small_dir, patience=4).orderBy("round").collect()
    assert [r.round for r in got] == list(range(1, len(got) + 1))
    best = [r.round for r in got if r.is_best]
    assert best == [len(got) - 4] and min(got, key=lambda r: r.validation_loss).round == best[0]


def test_cover_types_are_predicted_better_than_by_their_shares(spark, mid_dir):
    got = cover_type_scoring(spark, mid_dir, max_rounds=8).toPandas()
    n = spark.read.parquet(f"{mid_dir}/cover_task.parquet").count()
    assert abs(len(got) - 0.2 * n) <= 4 * np.sqrt(0.16 * n) + 1
    probabilities = np.stack(got["probabilities"])
    classes = sorted(spark.read.parquet(f"{mid_dir}/cover_task.parquet").toPandas()["cover_type"].unique())
    assert np.allclose(probabilities.sum(1), 1) and (got["prediction"] == np.array(classes)[probabilities.argmax(1)]).all()
    shares = got["cover_type"].value_counts(normalize=True)
    assert (got["prediction"] == got["cover_type"]).mean() > shares.max()
    true = probabilities[np.arange(len(got)), [classes.index(c) for c in got["cover_type"]]]
    assert -np.log(true).mean() < -(shares * np.log(shares)).sum()


def test_house_prices_are_predicted_better_than_by_their_mean(spark, mid_dir):
    houses = spark.read.parquet(f"{mid_dir}/house_sales.parquet").select("id", "sale_price").toPandas()
    got = house_price_scoring(spark, mid_dir).toPandas()
    tested, scored = got[got["part"] == "test"], got[got["part"] == "score"]
    priced = houses[houses["sale_price"].notna()]
    assert sorted(scored["id"]) == sorted(houses.loc[houses["sale_price"].isna(), "id"])
    assert scored["sale_price"].isna().all() and np.isfinite(got["prediction"]).all()
    assert abs(len(tested) - 0.2 * len(priced)) <= 4 * np.sqrt(0.16 * len(priced)) + 1
    mean = priced.loc[~priced["id"].isin(tested["id"]), "sale_price"].mean()
    error = np.sqrt(((tested["prediction"] - tested["sale_price"]) ** 2).mean())
    assert error < 0.7 * np.sqrt(((mean - tested["sale_price"]) ** 2).mean())


def test_houses_are_gathered_by_id_alone(spark, small_dir):
    wide, names = modelling._house_wide(spark, small_dir)
    assert "feature#" not in "".join(re.findall(r"Aggregate\(keys=\[(.*?)\]", wide._jdf.queryExecution().executedPlan().toString()))
    row = wide.orderBy("id").first()
    prepared = {r.feature: r.value for r in housing.house_feature_prep(spark, small_dir).where(F.col("id") == row.id).collect()}
    assert prepared.pop("sale_price", None) == row.sale_price
    assert [row[c] for c in names] == [prepared.get(n) or 0.0 for n in sorted(prepared)] == list(row.features)


def test_trials_are_grown_together_and_one_that_fails_is_listed(spark, small_dir, monkeypatch):
    grown, tried = modelling._trials, []

    def trials(data, draws, seed):
        tried.append(len(draws))
        if any(d["max_depth"] == 12 for d in draws):
            raise ValueError("too deep")
        return grown(data, draws, seed)

    monkeypatch.setattr(modelling, "_trials", trials)
    monkeypatch.setattr(modelling.random.Random, "randint", lambda self, lo, hi: hi if not tried and self.random() < 0.3 else lo)
    got = modelling.hyperparameter_search(spark, small_dir, n_trials=4, parallelism=4).orderBy("trial").collect()
    assert tried[0] == 4 and [r.trial for r in got] == [0, 1, 2, 3]
    assert all((r.state == "FAIL") == (r.params["max_depth"] == "12") == (r.value is None) for r in got)
    assert all(0 <= r.value <= 1 for r in got if r.state == "COMPLETE")


def test_few_rows_get_few_tasks(spark):
    rows = models.for_fits(spark.range(0, 12_000, 1, 24))
    assert rows.rdd.getNumPartitions() == 3 and rows.count() == 12_000
    assert models.for_fits(spark.range(0)).count() == 0


def test_aucs_of_several_models_are_found_together(spark):
    rows = spark.range(200).selectExpr("id", "int(id % 3 = 0) AS y", "id % 4 = 0 AS held", "double(id * 7 % 11 + id % 3) AS a",
                                       "double(id % 5) AS b")
    tables = [rows.withColumn("s", rows[c]) for c in "ab"]
    got = models.auc_values(tables, "y", "s", "held")
    assert len(got) == 4
    for (i, held), value in got.items():
        assert np.isclose(value, metrics.auc(tables[i].where(tables[i].held == held), "y", "s"))
