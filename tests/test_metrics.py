"""Metrics against brute-force pair counting and hand-computed cases."""

from __future__ import annotations

import random

from tessera.operators import metrics


def _pairs_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    tot = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return tot / (len(pos) * len(neg))


def test_auc_golden(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert metrics.auc(df, "y", "s") == 0.875


def test_feature_aucs_match_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 20)), rng.random()) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    got = {r.feature: r.auc for r in metrics.feature_aucs(df, "y", ["a", "b"]).collect()}
    assert abs(got["a"] - _pairs_auc([(y, a) for y, a, _ in rows])) < 1e-12
    assert abs(got["b"] - _pairs_auc([(y, b) for y, _, b in rows])) < 1e-12


def test_roc_curve_points(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    pts = sorted((r.threshold if r.threshold is not None else 9.0, r.fpr, r.tpr)
                 for r in metrics.roc_curve(spark.createDataFrame(rows, "y int, s double"), "y", "s").collect())
    assert pts == [(0.1, 1.0, 1.0), (0.5, 0.5, 1.0), (0.9, 0.0, 0.5), (9.0, 0.0, 0.0)]


def test_multiclass_auc_matches_brute_force(spark):
    rng = random.Random(11)
    classes = [1, 2, 3]
    rows = []
    for _ in range(300):
        y = rng.choice(classes)
        w = [rng.random() + (1.0 if k == y else 0.0) for k in classes]
        rows.append((y, [x / sum(w) for x in w]))
    df = spark.createDataFrame(rows, "label int, probs array<double>")
    got = {r.mode: r.auc for r in metrics.multiclass_auc(df, "label", "probs", classes).collect()}
    ovr = sum(_pairs_auc([(1 if y == k else 0, p[k - 1]) for y, p in rows]) for k in classes) / 3
    ovo = []
    for a, b in [(1, 2), (1, 3), (2, 3)]:
        sub = [(y, p) for y, p in rows if y in (a, b)]
        ovo.append((_pairs_auc([(1 if y == a else 0, p[a - 1]) for y, p in sub])
                    + _pairs_auc([(1 if y == b else 0, p[b - 1]) for y, p in sub])) / 2)
    assert abs(got["ovr"] - ovr) < 1e-12 and abs(got["ovo"] - sum(ovo) / 3) < 1e-12


def test_macro_metrics_and_report(spark):
    rows = [("s", 1, 1), ("s", 1, 2), ("s", 2, 2), ("s", 3, 2)]
    df = spark.createDataFrame(rows, "split string, label int, prediction int")
    m = metrics.macro_metrics(df).first()
    # class 1: p 1, r .5; class 2: p 1/3, r 1; class 3: p 0, r 0
    f1 = [2 * 0.5 / 1.5, 2 * (1 / 3) / (4 / 3), 0.0]
    assert abs(m.accuracy - 0.5) < 1e-12
    assert abs(m.macro_precision - (1 + 1 / 3) / 3) < 1e-12 and abs(m.macro_recall - 0.5) < 1e-12
    assert abs(m.macro_f1 - sum(f1) / 3) < 1e-12
    rep = {r.label: r for r in metrics.classification_report(df.drop("split")).collect()}
    assert rep["accuracy"].support == 4 and abs(rep["weighted avg"].recall - 0.5) < 1e-12


def test_binary_metrics_zero_denominators(spark):
    df = spark.createDataFrame([("t", 0, 0), ("t", 0, 0)], "split string, label int, prediction int")
    r = metrics.binary_metrics(df).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == (1.0, 0.0, 0.0, 0.0)
