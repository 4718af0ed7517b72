"""Model training, comparison and scoring on MLlib.

Every fit is a distributed MLlib job over a DataFrame with a vector column;
only scores, parameters and importances reach the Spark driver.  Splits and
folds come from the seeded, partitioning-independent operators in
``tessera.operators.frame``.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import frame, knn, metrics

SEED = 1
REFERENCE_ROWS = 20_000  # labelled rows that kNN over many features compares with
LEAST_ROWS, MOST_ROWS = 5_000, 100_000  # rows in a task of a fit


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def for_fits(df: DataFrame, key: str = "id") -> DataFrame:
    """The rows, cached in tasks of a size that suits the many passes of a fit.

    Few rows get few tasks, since starting one takes longer than a pass over
    thousands of rows; many rows get three tasks a core, or more if those grow large."""
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    tasks = min(math.ceil(n / LEAST_ROWS), max(3 * cores, math.ceil(n / MOST_ROWS)))
    return df.repartition(max(tasks, 1), key).cache()


def positive_probability(pred: DataFrame, col: str = "probability") -> DataFrame:
    return pred.withColumn("p1", vector_to_array(col)[1])


def decision_score(pred: DataFrame) -> DataFrame:
    """Score for ranking: P(class 1) when the model has probabilities, else the raw margin."""
    if "probability" in pred.columns:
        return pred.withColumn("score", vector_to_array("probability")[1])
    return pred.withColumn("score", vector_to_array("rawPrediction")[1])


# ------------------------------------------------------------ catalogues


def classifier_families(label: str = "label", seed: int = SEED) -> dict[str, Callable]:
    """Factories of MLlib classifiers for the comparison jobs; 'k nearest
    neighbours' is handled by ``tessera.operators.knn``."""
    return {
        "logistic_regression": lambda: LogisticRegression(labelCol=label, maxIter=100),
        "decision_tree": lambda: DecisionTreeClassifier(labelCol=label, seed=seed, maxDepth=5),
        "random_forest": lambda: RandomForestClassifier(labelCol=label, seed=seed, numTrees=30, maxDepth=8),
        "linear_svm": lambda: LinearSVC(labelCol=label, maxIter=100),
        "gradient_boosted_trees": lambda: GBTClassifier(labelCol=label, seed=seed, maxIter=25, stepSize=0.2, maxDepth=4),
        "bagged_trees": lambda: RandomForestClassifier(labelCol=label, seed=seed, numTrees=30, maxDepth=8,
                                                       featureSubsetStrategy="all", bootstrap=True),
    }


def regressor_families(label: str, seed: int = SEED) -> dict[str, Callable]:
    return {
        "linear": lambda: LinearRegression(labelCol=label),
        "ridge": lambda: LinearRegression(labelCol=label, regParam=1.0, elasticNetParam=0.0),
        "lasso": lambda: LinearRegression(labelCol=label, regParam=100.0, elasticNetParam=1.0),
        "elastic_net": lambda: LinearRegression(labelCol=label, regParam=10.0, elasticNetParam=0.5),
        "decision_tree": lambda: DecisionTreeRegressor(labelCol=label, seed=seed, maxDepth=6),
        "random_forest": lambda: RandomForestRegressor(labelCol=label, seed=seed, numTrees=30, maxDepth=8),
        "gradient_boosted_trees": lambda: GBTRegressor(labelCol=label, seed=seed, maxIter=25, stepSize=0.2, maxDepth=4),
    }


def knn_scores(train: DataFrame, test: DataFrame, key: str, features: Sequence[str], label: str,
               k: int = 5, reference_rows: int = REFERENCE_ROWS) -> DataFrame:
    """kNN class prediction and positive-vote share (a score for AUC).

    With dozens of features no row can be ruled out unseen, so the search takes
    at most ``reference_rows`` of the training rows, drawn at random."""
    drawn = frame.sample_n(train, key, reference_rows, SEED)
    nb = knn.knn_neighbours(drawn, test, key, features, k, extra=[label])
    return nb.groupBy(key).agg(F.avg(F.col(label).cast("double")).alias("score")).select(
        key, "score", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def accuracy(pred: DataFrame, label: str, prediction: str = "prediction") -> float:
    row = pred.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def rmse_value(pred: DataFrame, label: str, prediction: str = "prediction") -> float:
    row = pred.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))).first()
    return float(row[0])


def auc_value(pred: DataFrame, label: str, score: str) -> float | None:
    return metrics.auc(pred, label, score)


def auc_values(preds: Sequence[DataFrame], label: str, score: str, part: str) -> dict[tuple, float | None]:
    """The AUC of every part of every table, by (position of the table, part), all found together."""
    rows = reduce(DataFrame.union, [p.select(F.lit(i).alias("_model"), F.col(part).alias("_part"), F.col(label).alias("_y"),
                                             F.col(score).alias("_score")) for i, p in enumerate(preds)])
    found = metrics.grouped_auc(rows, ["_model", "_part"], "_y", "_score").collect()  # one row per table and part
    return {(r["_model"], r["_part"]): r["auc"] for r in found}


def feature_importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    total = float(imp.sum())
    return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(features, imp)]


def timed(fn: Callable):
    start = time.time()
    out = fn()
    return out, (time.time() - start) / 60.0


def log_uniform(rng, lo: float, hi: float) -> float:
    return math.exp(rng.uniform(math.log(lo), math.log(hi)))

