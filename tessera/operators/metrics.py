"""Evaluation metrics over tables of labels, predictions and scores.

Each metric is an aggregate over the prediction table, so it can be checked
without training a model and runs at any size.  Curves and AUCs use running
sums over range partitions instead of one-task windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.stats import running_sums

EPS = 1e-15


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("count"))


def binary_metrics(df: DataFrame, split: str = "split", label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall and F1 per split; zero denominators give 0."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    g = df.groupBy(F.col(split).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == p).alias("_ok"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"), F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"))
    prec = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    rec = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return g.select("split", "rows", (F.col("_ok") / F.col("rows")).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"),
                    _ratio(2 * prec * rec, prec + rec).alias("f1"))


def per_class_scores(df: DataFrame, keys: Sequence[str], label: str, prediction: str) -> DataFrame:
    """One-vs-rest precision, recall, F1 and support for every class occurring
    as a label or a prediction, per key (e.g. split); built from the
    confusion counts, which are tiny."""
    cells = df.groupBy(*keys, F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    roles = cells.select(*keys, F.explode(F.array(
        F.struct(F.col("_l").alias("cls"), F.col("_n").alias("as_label"), F.lit(0).cast("long").alias("as_pred"),
                 F.when(F.col("_l") == F.col("_p"), F.col("_n")).otherwise(0).alias("tp")),
        F.struct(F.col("_p").alias("cls"), F.lit(0).cast("long").alias("as_label"), F.col("_n").alias("as_pred"),
                 F.lit(0).cast("long").alias("tp")))).alias("_r")).select(*keys, "_r.*")
    per = roles.groupBy(*keys, "cls").agg(F.sum("as_label").alias("support"), F.sum("as_pred").alias("_pred"),
                                         F.sum("tp").alias("tp"))
    prec = _ratio(F.col("tp"), F.col("_pred"))
    rec = _ratio(F.col("tp"), F.col("support"))
    return per.select(*keys, "cls", "support", "tp", prec.alias("precision"), rec.alias("recall"),
                      _ratio(2 * prec * rec, prec + rec).alias("f1"))


def macro_metrics(df: DataFrame, split: str = "split", label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Accuracy and unweighted class means of precision, recall and F1 per split."""
    per = per_class_scores(df.withColumnRenamed(split, "split") if split != "split" else df,
                           ["split"], label, prediction)
    return per.groupBy("split").agg(
        F.sum("support").alias("rows"), (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class rows plus 'macro avg', 'weighted avg' and 'accuracy' rows."""
    per = per_class_scores(df.withColumn("_all", F.lit(1)), ["_all"], label, prediction).cache()
    classes = per.select(F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
                         F.col("support").cast("long").alias("support"))
    tot = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
                  (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
                  (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    acc = F.col("tp") / F.col("n")
    summary = tot.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").cast("long").alias("support")))))
    return classes.unionByName(summary)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """FPR and TPR at every distinct score (rows scoring >= threshold), plus a
    first point with threshold NULL at (0, 0)."""
    y = F.col(label).cast("double")
    pts = (df.where(F.col(score).isNotNull())
           .groupBy(F.col(score).cast("double").alias("threshold"))
           .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
           .withColumn("_key", -F.col("threshold")))
    cum = running_sums(pts, [], "_key", ["pos", "neg"])
    tot = pts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = tot["P"] or 0.0, tot["N"] or 0.0
    curve = cum.select("threshold", _ratio(F.col("cum_neg"), F.lit(N)).alias("fpr"),
                       _ratio(F.col("cum_pos"), F.lit(P)).alias("tpr"))
    start = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(curve)


def grouped_auc(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """AUC per group as the share of (positive, negative) pairs ordered
    correctly, ties counting one half.

    Rows are reduced to (group, score) -> (positives, negatives); the count
    of negatives below each score is a running sum.  NULL when a class is
    absent from the group."""
    y = F.col(label).cast("double")
    pts = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
           .groupBy(*group, F.col(score).cast("double").alias("_s"))
           .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")))
    cum = running_sums(pts, group, "_s", ["neg"])
    contrib = F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))
    agg = cum.groupBy(*group).agg(F.sum(contrib).alias("_c"), F.sum("pos").alias("positives"),
                                  F.sum("neg").alias("negatives"))
    return agg.select(*group, F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                     F.col("_c") / (F.col("positives") * F.col("negatives"))).alias("auc"),
                      F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"))


def feature_aucs(df: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """AUC of each column used as a score, all columns in one pass."""
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("_score")) for c in scores
    ])).alias("_e")).select("_y", "_e.feature", "_e._score")
    return grouped_auc(long, ["feature"], "_y", "_score")


def auc(df: DataFrame, label: str, score: str) -> float | None:
    row = grouped_auc(df.withColumn("_g", F.lit(1)), ["_g"], label, score).first()
    return None if row is None else row["auc"]


def multiclass_auc(df: DataFrame, label: str, probs: str, classes: Sequence[int]) -> DataFrame:
    """Macro one-vs-rest and one-vs-one AUC.

    ``probs`` is an array whose element i is the probability of classes[i].  For
    each class, its probability orders the rows once; running counts of all
    classes along that order give the AUC against every other class and against
    all of them together.  One-vs-one averages both directions of a pair."""
    spark = df.sparkSession
    present = sorted(r[0] for r in df.select(label).distinct().collect() if r[0] in set(classes))
    scores = F.explode(F.array(*[F.struct(F.lit(i).alias("_k"), F.col(probs)[list(classes).index(c)].cast("double").alias("_s"))
                                 for i, c in enumerate(present)])) if present else None
    if len(present) < 2:
        return spark.createDataFrame([], "mode string, auc double")
    names = [f"n{i}" for i in range(len(present))]
    points = (df.where(F.col(label).isin(present)).select(label, scores.alias("_e")).select(label, "_e.*").where("_s IS NOT NULL")
              .groupBy("_k", "_s").agg(*[F.count_if(F.col(label) == c).alias(n) for c, n in zip(present, names)]))
    own = F.array(*names)[F.col("_k")]
    ordered = running_sums(points, ["_k"], "_s", names).groupBy("_k").agg(
        *[F.sum(n).alias(n) for n in names], *[F.sum(own * (F.col(f"cum_{n}") - F.col(n) / 2)).alias(f"won_{n}") for n in names])
    rows = {r["_k"]: r for r in ordered.collect()}  # one row per class

    def auc(k: int, others: Sequence[int]) -> float | None:
        r = rows.get(k)
        pairs = r[names[k]] * sum(r[names[j]] for j in others) if r else 0
        return sum(r[f"won_{names[j]}"] for j in others) / pairs if pairs else None

    every = range(len(present))
    found = {"ovr": [auc(k, [j for j in every if j != k]) for k in every],
             "ovo": [auc(*p) for k in every for j in range(k) for p in ((k, [j]), (j, [k]))]}
    means = [(mode, sum(known) / len(known) if (known := [v for v in values if v is not None]) else None)
             for mode, values in found.items()]
    return spark.createDataFrame(means, "mode string, auc double")


def log_loss(df: DataFrame, label: str, prob_true: Column) -> DataFrame:
    """Mean of -ln p(true class), p clipped to [1e-15, 1 - 1e-15]."""
    raw = prob_true.cast("double")
    # greatest/least skip NULL: keep a missing probability missing
    p = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(EPS)), F.lit(1 - EPS)))
    return df.agg(F.count(F.lit(1)).alias("rows"), (-F.avg(F.log(p))).alias("log_loss"))


def binary_log_loss(df: DataFrame, label: str, prob: str) -> DataFrame:
    y = F.col(label).cast("double")
    raw = F.col(prob).cast("double")
    p = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(EPS)), F.lit(1 - EPS)))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def rmse(df: DataFrame, split: str, label: str, prediction: str) -> DataFrame:
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.groupBy(F.col(split).alias("split")).agg(F.count(F.lit(1)).alias("rows"),
                                                       F.sqrt(F.avg(err * err)).alias("rmse"))
