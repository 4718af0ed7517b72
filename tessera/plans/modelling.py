"""Model jobs: train and score, out-of-fold prediction, early stopping,
importances, soft voting, leaderboards, cross-validation, validation curves
and hyperparameter searches, all on MLlib."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import boosting, frame, metrics, models
from tessera.plans import cover as cover_plan
from tessera.plans import housing
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table

BINARY_FEATURES = [f"f{i}" for i in range(35)]
# independent model fits submitted to Spark at the same time
PARALLEL_FITS = 4


def _binary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = read_table(spark, data_dir, "binary_task")
    df = models.assemble(df, BINARY_FEATURES).withColumn("label", F.col("target"))
    return df.where(F.col("target").isNotNull()), df.where(F.col("target").isNull())


def _write_submission(df: DataFrame, spark: SparkSession, name: str) -> str:
    path = work_path(spark, name)
    df.select("id", "target").write.mode("overwrite").option("header", True).csv(path)
    return path


def binary_train_and_score(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Holdout AUC of boosted trees on a 70/30 split, then a refit on every
    labelled row scores the rest; the scores are written as a CSV submission."""
    labelled, to_score = _binary(spark, data_dir)
    split = frame.holdout_split(labelled, "id", [0.7, 0.3], ["train", "test"], seed).cache()
    gbt = GBTClassifier(maxIter=25, stepSize=0.2, maxDepth=4, seed=seed)
    hold = models.decision_score(gbt.fit(split.where("split = 'train'")).transform(split.where("split = 'test'")))
    holdout_auc = models.auc_value(hold, "label", "score")
    final = gbt.fit(labelled)
    scored = models.decision_score(final.transform(to_score)).select("id", F.col("score").alias("target"))
    scored = write_table(scored, work_path(spark, "binary_scores"))
    _write_submission(scored, spark, "binary_submission")
    split.unpersist()
    write_table(spark.createDataFrame([("holdout_auc", float(holdout_auc))], "metric string, value double"),
                work_path(spark, "binary_holdout_report"))
    return scored


def feature_importance(spark: SparkSession, data_dir: str, num: int = 20) -> DataFrame:
    labelled, _ = _binary(spark, data_dir)
    model = GBTClassifier(maxIter=25, stepSize=0.2, maxDepth=4, seed=1).fit(labelled)
    imp = models.feature_importances(model, BINARY_FEATURES)
    top = sorted(imp, key=lambda kv: (-kv[1], kv[0]))[:num]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(top)],
                                 "rank int, feature string, importance double")


def weighted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of min-max scaled importances: 0.45 boosted trees, 0.35 forest, 0.20 tree."""
    from pyspark.ml.classification import DecisionTreeClassifier
    labelled, _ = _binary(spark, data_dir)
    labelled = labelled.cache()
    fitted = [GBTClassifier(maxIter=25, stepSize=0.2, maxDepth=4, seed=1).fit(labelled),
              RandomForestClassifier(numTrees=30, maxDepth=8, seed=1).fit(labelled),
              DecisionTreeClassifier(maxDepth=5, seed=1).fit(labelled)]
    labelled.unpersist()
    scaled = []
    for m in fitted:
        vals = dict(models.feature_importances(m, BINARY_FEATURES))
        lo, hi = min(vals.values()), max(vals.values())
        scaled.append({f: ((v - lo) / (hi - lo) if hi > lo else 0.0) for f, v in vals.items()})
    rows = [(f, scaled[0][f], scaled[1][f], scaled[2][f],
             0.45 * scaled[0][f] + 0.35 * scaled[1][f] + 0.20 * scaled[2][f]) for f in BINARY_FEATURES]
    rows.sort(key=lambda r: (-r[4], r[0]))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                 "rank int, feature string, imp_model1 double, imp_model2 double, imp_model3 double, "
                                 "weighted double")


def soft_vote(spark: SparkSession, data_dir: str, weights=(1.0, 2.0)) -> DataFrame:
    labelled, to_score = _binary(spark, data_dir)
    labelled = labelled.cache()
    m1 = GBTClassifier(maxIter=25, stepSize=0.2, maxDepth=4, seed=1).fit(labelled)
    m2 = RandomForestClassifier(numTrees=30, maxDepth=8, seed=1).fit(labelled)
    labelled.unpersist()
    p1 = models.decision_score(m1.transform(to_score)).select("id", F.col("score").alias("p_model1"))
    p2 = models.decision_score(m2.transform(to_score)).select("id", F.col("score").alias("p_model2"))
    w1, w2 = weights
    out = p1.join(p2, "id").withColumn("target", (w1 * F.col("p_model1") + w2 * F.col("p_model2")) / (w1 + w2))
    out = write_table(out, work_path(spark, "soft_vote"))
    _write_submission(out, spark, "soft_vote_submission")
    return out


def kfold_oof_predictions(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2017) -> DataFrame:
    """Out-of-fold predictions for labelled rows and fold-averaged predictions
    for the rows to score; fold AUCs, importances and models are written."""
    labelled, to_score = _binary(spark, data_dir)
    folded = models.for_fits(frame.stratified_folds(labelled, "id", "target", k, seed).select("id", "label", "features", "fold"))
    base = work_path(spark, "kfold")
    fitted, _ = boosting.fit(folded, "label", [0.0, 1.0], "fold", [boosting.Settings((fold,), seed=seed) for fold in range(k)], 25)
    oof_parts, importances = [], []
    for fold, model in enumerate(fitted):
        write_table(model.table(spark), f"{base}/model_fold{fold}")
        oof_parts.append(folded.where(F.col("fold") == fold).select(
            "id", F.lit("oof").alias("kind"), "fold", model.probabilities()[1].alias("prediction"), "label", F.lit(0).alias("all")))
        importances += [(fold, f, v) for f, v in model.importances(BINARY_FEATURES)]
    oof = write_table(reduce(DataFrame.union, oof_parts), f"{base}/oof")
    report = [(fold, auc) for (_, fold), auc in sorted(models.auc_values([oof], "label", "prediction", "fold").items())]
    report.append((None, models.auc_values([oof], "label", "prediction", "all").get((0, 0))))
    write_table(spark.createDataFrame(report, "fold int, auc double"), f"{base}/auc")
    write_table(spark.createDataFrame(importances, "fold int, feature string, importance double"), f"{base}/importances")
    mean = sum((m.probabilities()[1] for m in fitted), F.lit(0.0)) / k
    test = write_table(to_score.select("id", mean.alias("p")).groupBy("id").agg(F.avg("p").alias("prediction")), f"{base}/scores")
    _write_submission(test.withColumnRenamed("prediction", "target"), spark, "kfold_submission")
    folded.unpersist()
    out = oof.select("id", "kind", F.col("fold").cast("int"), "prediction").unionByName(
        test.select("id", F.lit("test").alias("kind"), F.lit(None).cast("int").alias("fold"), "prediction"))
    return out


def early_stopping_fit(spark: SparkSession, data_dir: str, max_rounds: int = 1000, patience: int = 30) -> DataFrame:
    """The validation loss of every boosting round; training stops by itself and the best round's trees are saved."""
    labelled, _ = _binary(spark, data_dir)
    split = models.for_fits(frame.holdout_split(labelled, "id", [0.8, 0.2], ["train", "valid"], 1).select("id", "label", "features", "split"))
    fitted = boosting.boost(split, "label", [0.0, 1.0], max_rounds=max_rounds, patience=patience, step=0.1, depth=3)
    write_table(fitted.model.table(spark), work_path(spark, "early_stopping"))
    split.unpersist()
    return spark.createDataFrame([(i + 1, float(v), i + 1 == fitted.best) for i, v in enumerate(fitted.losses)],
                                 "round int, validation_loss double, is_best boolean")


def _leaderboard(rows, key, ascending):
    rows = sorted(rows, key=lambda r: ((r[key] if ascending else -r[key]), r["name"]))
    return [(i + 1, r) for i, r in enumerate(rows)]


def classifier_leaderboard(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    labelled, _ = _binary(spark, data_dir)
    split = frame.holdout_split(labelled, "id", [0.8, 0.2], ["train", "test"], seed).cache()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    fams = models.classifier_families()
    rows = []
    for name in ["logistic_regression", "decision_tree", "random_forest", "linear_svm", "gradient_boosted_trees"]:
        m = fams[name]().fit(train)
        rows.append({"name": name, "acc_train": models.accuracy(m.transform(train), "label"),
                     "acc_test": models.accuracy(m.transform(test), "label")})
    tr = train.select("id", "label", *BINARY_FEATURES)
    kn_train = models.knn_scores(tr, tr, "id", BINARY_FEATURES, "label").join(tr.select("id", "label"), "id")
    kn_test = models.knn_scores(tr, test.select("id", "label", *BINARY_FEATURES), "id", BINARY_FEATURES, "label") \
        .join(test.select("id", "label"), "id")
    rows.append({"name": "k_nearest_neighbours", "acc_train": models.accuracy(kn_train, "label"),
                 "acc_test": models.accuracy(kn_test, "label")})
    split.unpersist()
    return spark.createDataFrame([(rank, r["name"], r["acc_train"], r["acc_test"])
                                  for rank, r in _leaderboard(rows, "acc_test", False)],
                                 "rank int, name string, acc_train double, acc_test double")


def _house_wide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The model-ready house features pivoted to one row per sale; a feature
    left NULL (no value to fill from) becomes 0, the scaled minimum."""
    long = housing.house_feature_prep(spark, data_dir)
    names = sorted(r[0] for r in long.select("feature").distinct().collect() if r[0] != "sale_price")
    safe = [f"c{i}" for i in range(len(names))]
    # pivot() would first hold every value of a task under its own key
    wide = long.groupBy("id").agg(*[F.max(F.when(F.col("feature") == n, F.col("value"))).alias(c)
                                    for n, c in zip(["sale_price", *names], ["sale_price", *safe])])
    wide = wide.na.fill(0.0, subset=safe)
    return models.assemble(wide, safe), safe


def regressor_leaderboard(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    wide, names = _house_wide(spark, data_dir)
    data = wide.where(F.col("sale_price").isNotNull())
    split = frame.holdout_split(data, "id", [0.8, 0.2], ["train", "test"], seed).cache()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    rows = []
    for name, make in models.regressor_families("sale_price").items():
        m = make().fit(train)
        rows.append({"name": name, "rmse_train": models.rmse_value(m.transform(train), "sale_price"),
                     "rmse_test": models.rmse_value(m.transform(test), "sale_price")})
    from tessera.operators import knn
    tr = train.select("id", "sale_price", *names)
    te = test.select("id", "sale_price", *names)
    cols = list(names)
    known = frame.sample_n(tr, "id", models.REFERENCE_ROWS, seed)
    p_tr = knn.knn_regress(known, tr, "id", cols, "sale_price").join(tr.select("id", "sale_price"), "id")
    p_te = knn.knn_regress(known, te, "id", cols, "sale_price").join(te.select("id", "sale_price"), "id")
    rows.append({"name": "k_nearest_neighbours", "rmse_train": models.rmse_value(p_tr, "sale_price"),
                 "rmse_test": models.rmse_value(p_te, "sale_price")})
    split.unpersist()
    return spark.createDataFrame([(rank, r["name"], r["rmse_train"], r["rmse_test"])
                                  for rank, r in _leaderboard(rows, "rmse_test", True)],
                                 "rank int, name string, rmse_train double, rmse_test double")


def house_price_scoring(spark: SparkSession, data_dir: str, seed: int = 12345, shrink: float = 0.1) -> DataFrame:
    """Predicted prices of held-back sales (part 'test') and of houses without a price (part 'score').

    A ridge regression is fitted to four fifths of the sales for the first and
    to all of them for the second.  Its penalty is ``shrink`` in units of the
    prices' standard deviation.  The predictions are written as a table."""
    wide, _names = _house_wide(spark, data_dir)
    wide = write_table(wide.select("id", "sale_price", "features"), work_path(spark, "house_vectors"))
    split = frame.holdout_split(wide.where("sale_price IS NOT NULL"), "id", [0.8, 0.2], ["train", "test"], seed)

    def predict(sales: DataFrame, rows: DataFrame, part: str) -> DataFrame:
        spread = sales.agg(F.stddev("sale_price")).first()[0] or 0.0
        model = LinearRegression(labelCol="sale_price", regParam=shrink * spread).fit(sales)
        return model.transform(rows).select("id", F.lit(part).alias("part"), "sale_price", "prediction")

    tested = predict(split.where("split = 'train'"), split.where("split = 'test'"), "test")
    scored = predict(split, wide.where("sale_price IS NULL"), "score")
    return write_table(tested.unionByName(scored), work_path(spark, "house_prices"))


def _cover_prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    prep = cover_plan.prepared(spark, data_dir)
    feats = [c for c in prep.columns if c not in ("id", "cover_type")]
    return models.assemble(prep, feats).withColumn("label", (F.col("cover_type") - 1).cast("double")), feats


def _class_predictions(pred: DataFrame) -> DataFrame:
    return pred.withColumn("prediction", (F.col("prediction") + 1).cast("int"))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 2017) -> DataFrame:
    data, _ = _cover_prepared(spark, data_dir)
    folded = models.for_fits(frame.stratified_folds(data, "id", "cover_type", k, seed).select("id", "cover_type", "label", "features", "fold"))

    def predict_fold(fold):
        m = RandomForestClassifier(numTrees=30, maxDepth=10, seed=seed).fit(folded.where(F.col("fold") != fold))
        pred = _class_predictions(m.transform(folded.where(F.col("fold") == fold)))
        return pred.select(F.lit(fold).alias("split"), F.col("cover_type").alias("label"), "prediction")

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        parts = list(pool.map(predict_fold, range(k)))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    per = metrics.macro_metrics(allp).select(F.col("split").cast("int").alias("fold"), "accuracy", "macro_precision",
                                             "macro_recall", "macro_f1")
    per = write_table(per, work_path(spark, "cv_folds"))
    folded.unpersist()
    mean = per.agg(F.lit(None).cast("int").alias("fold"), *[F.avg(c).alias(c) for c in
                                                           ["accuracy", "macro_precision", "macro_recall", "macro_f1"]])
    return per.unionByName(mean)


def cv_model_search(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 2017) -> DataFrame:
    labelled, _ = _binary(spark, data_dir)
    folded = frame.stratified_folds(labelled, "id", "target", k, seed).cache()
    def evaluate(item):
        name, make = item

        def run():
            aucs = []
            for fold in range(k):
                m = make().fit(folded.where(F.col("fold") != fold))
                aucs.append(models.auc_value(models.decision_score(m.transform(folded.where(F.col("fold") == fold))),
                                             "label", "score"))
            return sum(aucs) / len(aucs)
        auc, minutes = models.timed(run)
        return name, auc, minutes

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        rows = list(pool.map(evaluate, models.classifier_families().items()))

    def run_knn():
        aucs = []
        base = folded.select("id", "label", "fold", *BINARY_FEATURES)
        for fold in range(k):
            s = models.knn_scores(base.where(F.col("fold") != fold), base.where(F.col("fold") == fold), "id",
                                  BINARY_FEATURES, "label").join(base.select("id", "label"), "id")
            aucs.append(models.auc_value(s, "label", "score"))
        return sum(aucs) / len(aucs)
    auc, minutes = models.timed(run_knn)
    rows.append(("k_nearest_neighbours", auc, minutes))
    folded.unpersist()
    return spark.createDataFrame(rows, "name string, mean_auc double, minutes double")


def select_best_model(spark: SparkSession, data_dir: str, seed: int = 786, k: int = 5) -> DataFrame:
    """Hold back 10% unseen rows, compare tree ensembles by 5-fold accuracy,
    refit the best on the other 90% and predict the unseen rows."""
    data, _ = _cover_prepared(spark, data_dir)
    split = frame.holdout_split(data, "id", [0.9, 0.1], ["seen", "unseen"], seed).select("id", "cover_type", "label", "features", "split").cache()
    seen = models.for_fits(frame.stratified_folds(split.where("split = 'seen'").drop("split"), "id", "cover_type", k, 2017))
    classes = sorted(r[0] for r in seen.select("label").distinct().collect())
    forests = {
        "random_forest": RandomForestClassifier(numTrees=30, maxDepth=10, seed=1),
        "bagged_trees": RandomForestClassifier(numTrees=30, maxDepth=10, seed=1, featureSubsetStrategy="all"),
    }

    def boosted(held: list[tuple[int, ...]]) -> list[Callable[[DataFrame], DataFrame]]:
        fitted, _ = boosting.fit(seen, "label", classes, "fold", [boosting.Settings(h, step=0.3) for h in held], 10)
        return [lambda rows, m=m: rows.withColumn("probabilities", m.probabilities()).withColumn("prediction", boosting.most_likely(classes))
                for m in fitted]

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        trees = pool.submit(boosted, [(fold,) for fold in range(k)])
        tasks = [(name, fold) for name in forests for fold in range(k)]
        fitted = dict(zip(tasks, pool.map(lambda t: forests[t[0]].fit(seen.where(F.col("fold") != t[1])).transform, tasks)))
        fitted |= {("gradient_boosted_trees", fold): predict for fold, predict in enumerate(trees.result())}
    right = reduce(DataFrame.union, [
        predict(seen.where(F.col("fold") == fold)).select(F.lit(name).alias("name"), F.lit(fold).alias("fold"),
                                                          (F.col("label") == F.col("prediction")).cast("double").alias("right"))
        for (name, fold), predict in fitted.items()])
    board = [tuple(r) for r in right.groupBy("name", "fold").agg(F.avg("right").alias("right")).groupBy("name").agg(F.avg("right")).collect()]
    write_table(spark.createDataFrame(board, "model string, mean_accuracy double"), work_path(spark, "model_board"))
    best = sorted(board, key=lambda r: (-r[1], r[0]))[0][0]
    final = forests[best].fit(seen).transform if best in forests else boosted([()])[0]
    pred = _class_predictions(final(split.where("split = 'unseen'")))
    out = pred.select("id", "cover_type", "prediction", F.lit(best).alias("model"))
    out = write_table(out, work_path(spark, "unseen_predictions"))
    seen.unpersist()
    split.unpersist()
    return out


def validation_curve(spark: SparkSession, data_dir: str, depths=(2, 4, 6, 8, 10), k: int = 10,
                     seed: int = 2017) -> DataFrame:
    labelled, _ = _binary(spark, data_dir)
    folded = models.for_fits(frame.stratified_folds(labelled, "id", "target", k, seed))

    def fit(task):
        depth, fold = task
        return RandomForestClassifier(numTrees=20, maxDepth=depth, seed=1).fit(folded.where(F.col("fold") != fold))

    tasks = [(d, f) for d in depths for f in range(k)]
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fitted = list(pool.map(fit, tasks))
    scored = [models.decision_score(m.transform(folded)).withColumn("held", F.col("fold") == f)
              for m, (_, f) in zip(fitted, tasks)]
    aucs = models.auc_values(scored, "label", "score", "held")
    rows = []
    for depth in depths:
        mine = [i for i, task in enumerate(tasks) if task[0] == depth]
        rows.append(("max_depth", float(depth), *[sum(aucs[i, held] for i in mine) / k for held in (False, True)]))
    folded.unpersist()
    return spark.createDataFrame(rows, "param_name string, param_value double, mean_train_score double, "
                                       "mean_validation_score double")


def multiclass_baseline(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    data, _ = _cover_prepared(spark, data_dir)
    split = frame.stratified_split(data, "id", "cover_type", 0.2, seed)
    weighted = models.for_fits(feat.balanced_weights(split, "cover_type"))
    train = weighted.where("split = 'train'")
    classes = list(range(1, 8))
    boosted = boosting.boost(weighted.select("split", "cover_type", "features"), "cover_type", classes, max_rounds=10, seed=seed)
    forest = RandomForestClassifier(numTrees=30, maxDepth=10, seed=seed, weightCol="weight").fit(train).transform(weighted)
    fitted = {
        "boosted_trees": boosted.rows.checkpoint().withColumn("prediction", boosting.most_likely(classes)),
        "balanced_forest": _class_predictions(forest).withColumn("probabilities", vector_to_array("probability")),
    }
    out, reports = None, None
    for name, pred in fitted.items():
        base = pred.select("split", F.col("cover_type").alias("label"), "prediction", "probabilities")
        mm = metrics.macro_metrics(base.select("split", "label", "prediction"))
        aucs = None
        for s in ("train", "test"):
            a = metrics.multiclass_auc(base.where(F.col("split") == s), "label", "probabilities", classes)
            a = a.where("mode = 'ovr'").select(F.lit(s).alias("split"), F.col("auc").alias("ovr_auc"))
            aucs = a if aucs is None else aucs.unionByName(a)
        mm = mm.join(aucs, "split", "left")
        mm = mm.select(F.lit(name).alias("model"), "split", "accuracy", "macro_precision", "macro_recall",
                       "macro_f1", "ovr_auc")
        rep = metrics.classification_report(base.where("split = 'test'")).withColumn("model", F.lit(name))
        out = mm if out is None else out.unionByName(mm)
        reports = rep if reports is None else reports.unionByName(rep)
    write_table(reports, work_path(spark, "multiclass_reports"))
    out = write_table(out, work_path(spark, "multiclass_baseline"))
    weighted.unpersist()
    return out


def cover_type_scoring(spark: SparkSession, data_dir: str, max_rounds: int = 1000, patience: int = 30, seed: int = 1) -> DataFrame:
    """Class probabilities and predicted cover type of a held-back fifth of the plots.

    Trees are boosted on three fifths until another fifth stops improving.  The
    losses of all rounds and the test metrics are written."""
    data, _ = _cover_prepared(spark, data_dir)
    classes = sorted(r[0] for r in data.select("cover_type").distinct().collect())
    split = frame.holdout_split(data, "id", [0.6, 0.2, 0.2], ["train", "valid", "test"], seed)
    split = models.for_fits(split.select("id", "split", "cover_type", "features"))
    fitted = boosting.boost(split, "cover_type", classes, max_rounds=max_rounds, patience=patience, seed=seed)
    scored = write_table(
        fitted.rows.where("split = 'test'").select("id", "cover_type", boosting.most_likely(classes).alias("prediction"), "probabilities"),
        work_path(spark, "cover_type_scores"))
    split.unpersist()
    write_table(spark.createDataFrame(list(enumerate(fitted.losses, 1)), "round int, validation_loss double"),
                work_path(spark, "cover_type_losses"))
    auc = metrics.multiclass_auc(scored, "cover_type", "probabilities", classes)
    accuracy = scored.agg(F.avg((F.col("cover_type") == F.col("prediction")).cast("double")).alias("value"))
    write_table(auc.select(F.concat("mode", F.lit("_auc")).alias("metric"), F.col("auc").alias("value"))
                .union(accuracy.select(F.lit("accuracy"), "value")), work_path(spark, "cover_type_report"))
    return scored


# ---------------------------------------------------------------- search


def _trials(data: DataFrame, draws: list[dict], seed: int, classes=(0.0, 1.0)) -> list[DataFrame]:
    """Rows of part 1 with the score of every draw's trees, which are grown together on part 0."""
    settings = [boosting.Settings((1,), p["learning_rate"], p["max_depth"], p["min_child_samples"], p["subsample"],
                                  p.get("feature_share", 1.0), seed) for p in draws]
    fitted, _ = boosting.fit(data, "label", classes, "part", settings, 20, key="id")
    valid = data.where("part = 1").select("id", "label", "features")
    return [valid.select("label", m.probabilities()[1].alias("score"), F.lit(0).alias("all")) for m in fitted]


def hyperparameter_search(spark: SparkSession, data_dir: str, n_trials: int = 100, timeout_s: float = 600.0,
                          seed: int = 1, parallelism: int = 8) -> DataFrame:
    """Seeded random search over learning rate (log-uniform), depth, row
    subsample and minimum rows per node; ``parallelism`` trials at a time are
    grown together on one cached 80/20 split, and none is started after
    ``timeout_s``.  A trial lasts as long as those it was grown with."""
    labelled, _ = _binary(spark, data_dir)
    split = frame.holdout_split(labelled, "id", [0.8, 0.2], ["train", "valid"], seed)
    data = models.for_fits(split.select("id", "label", "features", (F.col("split") == "valid").cast("int").alias("part")))
    rng = random.Random(seed)
    draws = [{"learning_rate": models.log_uniform(rng, 0.005, 0.3), "max_depth": rng.randint(3, 12),
              "subsample": rng.uniform(0.4, 1.0), "min_child_samples": rng.randint(5, 100)} for _ in range(n_trials)]
    start = time.time()

    def run(numbers: list[int]) -> list[tuple]:
        t0 = time.time()
        try:
            aucs = models.auc_values(_trials(data, [draws[i] for i in numbers], seed), "label", "score", "all")
            return [(i, 1.0 - aucs[at, 0], time.time() - t0, "COMPLETE") for at, i in enumerate(numbers)]
        except Exception:
            if len(numbers) == 1:
                return [(numbers[0], None, time.time() - t0, "FAIL")]
            return [r for i in numbers for r in run([i])]  # one of them failed; the others still count

    results = []
    for first in range(0, n_trials, parallelism):
        if time.time() - start <= timeout_s:
            results += run(list(range(first, min(first + parallelism, n_trials))))
    rows = [("binary-gbt-search", i, {k: str(v) for k, v in draws[i].items()}, value, dur, state)
            for i, value, dur, state in sorted(results)]
    out = spark.createDataFrame(rows, "study string, trial int, params map<string,string>, value double, "
                                      "duration_s double, state string")
    out = write_table(out, work_path(spark, "search_trials"))
    best = out.where("state = 'COMPLETE'").orderBy("value", "trial").limit(1)
    write_table(best, work_path(spark, "search_best_trial"))
    data.unpersist()
    return out


def stepwise_search(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Tune depth, row subsample, feature share and minimum rows per node one
    group at a time, keeping the best value of each group."""
    labelled, _ = _binary(spark, data_dir)
    split = frame.holdout_split(labelled, "id", [0.8, 0.2], ["train", "valid"], seed)
    data = models.for_fits(split.select("id", "label", "features", (F.col("split") == "valid").cast("int").alias("part")))
    groups = [("max_depth", [3, 4, 5, 6, 8, 12]), ("subsample", [0.4, 0.55, 0.7, 0.85, 1.0]),
              ("feature_share", [0.4, 0.55, 0.7, 0.85, 1.0]), ("min_child_samples", [5, 20, 40, 70, 100])]
    best = {"learning_rate": 0.2, "max_depth": 4, "subsample": 1.0, "feature_share": 1.0, "min_child_samples": 5}

    def losses_of(cands: list[dict]) -> list[float]:
        scored = [t.select(F.lit(i).alias("i"), "label", "score") for i, t in enumerate(_trials(data, cands, seed))]
        found = reduce(DataFrame.union, scored).groupBy("i").agg(metrics_binary_log_loss("label", "score").alias("loss")).collect()
        return [r.loss for r in sorted(found, key=lambda r: r.i)]  # one row per candidate

    best_loss = losses_of([best])[0]
    rows = []
    for step, (name, values) in enumerate(groups):
        cands = [dict(best, **{name: v}) for v in values]
        for cand, val in zip(cands, losses_of(cands)):
            if val < best_loss:
                best_loss, best = val, cand
        rows.append((step, name, str(best[name]), float(best_loss)))
    data.unpersist()
    return spark.createDataFrame(rows, "step int, param_name string, best_value string, best_loss double")


def metrics_binary_log_loss(label: str, prob: str):
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    return -F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))
