"""Jobs over the wide binary classification table (``binary_task``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features, frame, metrics
from tessera.sources.tables import read_table

FEATURES = [f"f{i}" for i in range(35)]
SCORES = [f"f{i}" for i in range(25)]


def task(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binary_task")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return task(spark, data_dir).where(F.col("target").isNotNull())


def downcast_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.downcast_plan(task(spark, data_dir))


def row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.row_stats(task(spark, data_dir), "id", FEATURES)


def holdout_split(spark: SparkSession, data_dir: str, weights=(0.7, 0.3), seed: int = 1) -> DataFrame:
    return frame.holdout_split(labelled(spark, data_dir).select("id"), "id", list(weights), ["train", "test"], seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2017) -> DataFrame:
    return frame.stratified_folds(labelled(spark, data_dir).select("id", "target"), "id", "target", k, seed) \
        .select("id", "target", "fold")


def roc_curve(spark: SparkSession, data_dir: str, score: str = "f0") -> DataFrame:
    return metrics.roc_curve(labelled(spark, data_dir), "target", score)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each continuous feature taken as a score for the target."""
    return metrics.feature_aucs(labelled(spark, data_dir), "target", SCORES)


# ---------------------------------------------------------------- SQL
# DuckDB statements over ``binary_task`` stating what the jobs return.

ROC_CURVE_SQL = """
WITH l AS (SELECT target AS y, f0 AS s FROM binary_task WHERE target IS NOT NULL AND f0 IS NOT NULL),
g AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM l GROUP BY s),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM g)
SELECT s AS threshold, CASE WHEN N > 0 THEN cn / N ELSE 0 END AS fpr, CASE WHEN P > 0 THEN cp / P ELSE 0 END AS tpr
FROM c, t
UNION ALL SELECT NULL, 0.0, 0.0
"""

ROC_AUC_SQL = """
WITH long AS (UNPIVOT (SELECT target, {cols} FROM binary_task WHERE target IS NOT NULL)
              ON COLUMNS(* EXCLUDE (target)) INTO NAME feature VALUE s),
g AS (SELECT feature, s, sum(target) AS pos, sum(1 - target) AS neg FROM long GROUP BY feature, s),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY s
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT feature,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
  CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM c GROUP BY feature
""".format(cols=", ".join(SCORES))

ROW_STATS_SQL = """
WITH a AS (SELECT id, list_filter([{cols}], lambda x: x IS NOT NULL) AS xs FROM binary_task)
SELECT id, list_min(xs) AS row_min, list_max(xs) AS row_max,
       CASE WHEN len(xs) >= 2 THEN list_stddev_samp(xs) END AS row_std
FROM a
""".format(cols=", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES))


def _downcast_sql(column: str, source: str) -> str:
    width = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "double": 8}
    if source == "double":
        target = "'double'"
    else:
        target = (f"CASE WHEN min({column}) IS NULL THEN 'bigint' "
                  f"WHEN min({column}) > -128 AND max({column}) < 127 THEN 'tinyint' "
                  f"WHEN min({column}) > -32768 AND max({column}) < 32767 THEN 'smallint' "
                  f"WHEN min({column}) > -2147483648 AND max({column}) < 2147483647 THEN 'int' ELSE 'bigint' END")
    sizes = " ".join(f"WHEN {target} = '{t}' THEN {w}" for t, w in width.items())
    return (f"SELECT '{column}' AS column_name, '{source}' AS from_type, {target} AS to_type, "
            f"CAST(min({column}) AS DOUBLE) AS min, CAST(max({column}) AS DOUBLE) AS max, "
            f"count(*) * {width[source]} AS bytes_before, count(*) * (CASE {sizes} END) AS bytes_after "
            f"FROM binary_task")


DOWNCAST_PLAN_SQL = "\nUNION ALL\n".join(
    [_downcast_sql("id", "bigint")]
    + [_downcast_sql(f"f{i}", "double") for i in range(25)]
    + [_downcast_sql(f"f{i}", "bigint") for i in range(25, 35)]
    + [_downcast_sql("target", "double")])
