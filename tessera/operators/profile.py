"""Profiling: per-column statistics, missing values, roles, level summaries,
correlations, histograms, box-plot figures, kernel density and t-tests.

Every profile is one wide aggregate (or a stacked long form with partial
aggregation), so the number of jobs does not grow with the column count.
Results are reshaped on the executors with ``inline``/``stack``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import safe_corr
from tessera.operators.frame import _stack_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _rows_from_structs(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per struct (``inline``)."""
    return one_row.select(F.inline(F.array(*structs)))


def table_profile(df: DataFrame) -> DataFrame:
    """Type, NULL count and distribution of every column, in table order, in one job."""
    from tessera.operators.stats import exact_quantiles
    probs = [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = set(numeric_columns(df))
    qs = exact_quantiles(df, [f.name for f in df.schema.fields if f.name in numeric], probs)
    for i, f in enumerate(df.schema.fields):
        c = f.name
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if c in numeric:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                     F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}"),
                     F.min(F.col(c).cast("double")).alias(f"lo{i}"),
                     F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(df.schema.fields):
        num = f.name in numeric
        q = (lambda k, c=f.name: F.lit(qs[c][k]).cast("double")) if num else (lambda k: null_d)
        structs.append(F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"), F.col(f"n{i}").alias("null_count"),
            (F.col("_rows") - F.col(f"n{i}")).alias("non_null"),
            (F.col(f"m{i}") if num else null_d).alias("mean"),
            (F.col(f"s{i}") if num else null_d).alias("std"),
            (F.col(f"lo{i}") if num else null_d).alias("min"),
            q(0).alias("q05"), q(1).alias("q25"), q(2).alias("q50"), q(3).alias("q75"),
            q(4).alias("q95"), q(5).alias("q99"),
            (F.col(f"hi{i}") if num else null_d).alias("max")))
    return _rows_from_structs(wide, structs)


def missing_values_report(df: DataFrame, every: bool = False) -> DataFrame:
    """Columns with NULLs (or ``every`` column): count, percent (2 decimals, half to even), rank."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    long = _rows_from_structs(wide, [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"n{i}").alias("n_miss"), F.col("_rows").alias("rows"))
        for i, c in enumerate(df.columns)])
    w = Window.orderBy(F.col("n_miss").desc(), F.col("position"))  # one row per column
    return (long.where(F.lit(every) | (F.col("n_miss") > 0))
            .select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "n_miss",
                    F.bround(100.0 * F.col("n_miss") / F.col("rows"), 2).alias("ratio")))


def missing_vs_target(df: DataFrame, target: str) -> DataFrame:
    """Target mean and count for rows with and without a value, per column
    that has NULLs; one pass of conditional aggregates."""
    cols = [c for c in df.columns if c != target]
    y = F.col(target).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        miss = F.col(c).isNull()
        aggs += [F.count_if(miss).alias(f"r1_{i}"), F.count_if(~miss).alias(f"r0_{i}"),
                 F.avg(F.when(miss, y)).alias(f"m1_{i}"), F.count(F.when(miss, y)).alias(f"c1_{i}"),
                 F.avg(F.when(~miss, y)).alias(f"m0_{i}"), F.count(F.when(~miss, y)).alias(f"c0_{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        for flag in (0, 1):
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(flag).alias("na_flag"),
                                    F.col(f"m{flag}_{i}").alias("target_mean"),
                                    F.col(f"c{flag}_{i}").alias("count"),
                                    F.col(f"r{flag}_{i}").alias("_rows"),
                                    F.col(f"r1_{i}").alias("_nulls")))
    return (_rows_from_structs(wide, structs)
            .where((F.col("_nulls") > 0) & (F.col("_rows") > 0))
            .select("column_name", "na_flag", "target_mean", "count"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column from the stacked long form; partial
    aggregation removes repeats before the shuffle."""
    long = _stack_columns(df, columns).where(F.col("value").isNotNull())
    return (long.select("column_name", "value").distinct().groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values")))


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20, excluded: Sequence[str] = ()) -> DataFrame:
    """Role of every column: cat_cols, cat_but_car, num_but_cat or num_cols."""
    cols = [c for c in df.columns if c not in excluded]
    strings = set(string_columns(df))
    counts = distinct_counts(df, cols)
    names = df.sparkSession.createDataFrame([(c, c in strings) for c in cols],
                                            "column_name string, is_string boolean")
    d = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long")
    role = (F.when(F.col("is_string") & (d > car_th), "cat_but_car")
            .when(F.col("is_string"), "cat_cols")
            .when(d < cat_th, "num_but_cat").otherwise("num_cols"))
    return (F.broadcast(names).join(counts, "column_name", "left")
            .select("column_name", role.alias("role"), d.alias("distinct_values")))


def categorical_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and percent of all rows for every non-NULL level of each column."""
    n = df.count()
    counts = _stack_columns(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return (counts.where(F.col("value").isNotNull())
            .select("column_name", F.col("value").alias("level"), "count",
                    (100.0 * F.col("count") / F.lit(float(n))).alias("ratio")))


SUMMARY_PROBS = [0.05, 0.10, 0.25, 0.50, 0.75, 0.80, 0.90, 0.95, 0.99]


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None,
                    probs: Sequence[float] = SUMMARY_PROBS) -> DataFrame:
    """count, mean, sample std, min, fixed percentiles, max per column (one job)."""
    from tessera.operators.stats import exact_quantiles
    cols = list(columns) if columns is not None else numeric_columns(df)
    qs = exact_quantiles(df, cols, probs)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"),
                        *[F.lit(qs[c][k]).cast("double").alias(nm) for k, nm in enumerate(names)],
                        F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)]
    return _rows_from_structs(wide, structs)


def numeric_summary_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000,
                           probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """The numeric summary with Greenwald-Khanna percentiles: fixed memory per
    partition, rank error at most n / accuracy."""
    aggs = []
    arr = F.array(*[F.lit(float(p)) for p in probs])
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, arr, accuracy).alias(f"p{i}")]
    wide = df.agg(*aggs)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                        *[F.col(f"p{i}")[k].alias(nm) for k, nm in enumerate(names)])
               for i, c in enumerate(columns)]
    return _rows_from_structs(wide, structs)


def _stack_with_target(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    return df.select(F.col(target).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("_kv")).select("_kv.column_name", "_kv.level", "_y")


def category_target_summary(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Target mean, target count and percent of rows per non-NULL level."""
    n = df.count()
    g = (_stack_with_target(df, columns, target).where(F.col("level").isNotNull()).groupBy("column_name", "level")
         .agg(F.avg("_y").alias("target_mean"), F.count("_y").alias("count"), F.count(F.lit(1)).alias("_rows")))
    return g.select("column_name", "level", "target_mean", "count",
                    (100.0 * F.col("_rows") / F.lit(float(n))).alias("ratio"))


def rare_analysis(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Per column and level (NULL a level too): count, fraction of rows and
    target mean (NULL for the NULL level), with the column's level count."""
    n = df.count()
    g = (_stack_with_target(df, columns, target).groupBy("column_name", "level")
         .agg(F.count(F.lit(1)).alias("count"), F.avg("_y").alias("_m")))
    levels = g.groupBy("column_name").agg(F.count("level").alias("n_levels"))  # one row per column
    return g.join(F.broadcast(levels), "column_name").select(
        "column_name", "n_levels", "level", "count", (F.col("count") / F.lit(float(n))).alias("ratio"),
        F.when(F.col("level").isNotNull(), F.col("_m")).alias("target_mean"))


def target_numeric_summary(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Mean, min, max and interpolated median of each column per target class."""
    long = df.select(F.col(target).alias(target), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_kv")).select("_kv.column_name", target, "_kv.v")
    from tessera.operators.stats import grouped_quantile
    stats = long.groupBy("column_name", target).agg(F.avg("v").alias("mean"), F.min("v").alias("min"),
                                                    F.max("v").alias("max"))
    med = grouped_quantile(long, ["column_name", target], "v", 0.5, "median")
    return stats.join(med, ["column_name", target], "left").select("column_name", target, "mean", "min", "max",
                                                                  "median")


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of columns.

    One pass computes, per partition and with NumPy, the pairwise-complete
    moment matrices of the mean-centred columns (counts, sums, sums of
    squares, cross products, minima and maxima, each k x k); Spark adds them
    up, so the cost per row is a few matrix products and the shuffle holds
    k x k numbers per partition.  r is NULL below two rows or when either
    side is constant on the shared rows (min = max), never an error."""
    import numpy as np
    import pandas as pd

    from tessera.session import ship_package
    ship_package(df.sparkSession)
    cols = list(columns) if columns is not None else numeric_columns(df)
    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    mu = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(k)])
    names = [f"c{i}" for i in range(k)]

    def moments(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        mn = np.full((k, k), np.inf)
        mx = np.full((k, k), -np.inf)
        for pdf in batches:
            X = pdf[names].to_numpy(dtype=float) - mu
            M = ~np.isnan(X)
            Mf = M.astype(float)
            X0 = np.where(M, X, 0.0)
            n += Mf.T @ Mf
            sx += X0.T @ Mf
            sxx += (X0 * X0).T @ Mf
            sxy += X0.T @ X0
            for j in range(k):
                rows = M[:, j]
                if rows.any():
                    sub = X[rows]
                    mn[:, j] = np.fmin(mn[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                    mx[:, j] = np.fmax(mx[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype(np.int32), "j": jj.ravel().astype(np.int32),
                            "n": n.ravel(), "sx": sx.ravel(), "sxx": sxx.ravel(), "sxy": sxy.ravel(),
                            "mn": mn.ravel(), "mx": mx.ravel()})

    src = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = src.mapInPandas(moments, "i int, j int, n double, sx double, sxx double, sxy double, mn double, mx double")
    tot = parts.groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sxx").alias("sxx"),
                                      F.sum("sxy").alias("sxy"), F.min("mn").alias("mn"), F.max("mx").alias("mx"))
    other = tot.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("sx").alias("sy"),
                       F.col("sxx").alias("syy"), F.col("mn").alias("mn_y"), F.col("mx").alias("mx_y"))
    both = tot.join(other, ["i", "j"])  # k x k rows on each side
    n = F.col("n")
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    vx = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    vy = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    defined = (n >= 2) & (F.col("mn") < F.col("mx")) & (F.col("mn_y") < F.col("mx_y"))
    corr = F.when(defined, F.try_divide(cov, F.sqrt(F.greatest(vx, F.lit(0.0)) * F.greatest(vy, F.lit(0.0)))))
    lookup = df.sparkSession.createDataFrame(list(enumerate(cols)), "pos int, name string")
    la = F.broadcast(lookup.select(F.col("pos").alias("i"), F.col("name").alias("col_a")))
    lb = F.broadcast(lookup.select(F.col("pos").alias("j"), F.col("name").alias("col_b")))
    return (both.join(la, "i").join(lb, "j")
            .select("col_a", "col_b",
                    F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr"),
                    n.cast("long").alias("n")))


def high_correlated_columns(df: DataFrame, corr_th: float = 0.90, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns with |r| > corr_th against an earlier column, the strongest
    earlier partner (first in table order on ties)."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    pos = df.sparkSession.createDataFrame(list(enumerate(cols)), "pos int, name string")
    cm = correlation_matrix(df, cols)
    pa = F.broadcast(pos.select(F.col("name").alias("col_a"), F.col("pos").alias("pa")))
    pb = F.broadcast(pos.select(F.col("name").alias("col_b"), F.col("pos").alias("pb")))
    pairs = (cm.join(pa, "col_a").join(pb, "col_b")
             .where((F.col("pa") < F.col("pb")) & (F.abs("corr") > corr_th)))
    best = pairs.groupBy("col_b").agg(
        F.max(F.abs("corr")).alias("max_abs_corr"),
        F.min(F.struct((-F.abs(F.col("corr"))).alias("k"), F.col("pa"), F.col("col_a"))).alias("_best"))
    return best.select(F.col("col_b").alias("column_name"), "max_abs_corr",
                       F.col("_best.col_a").alias("partner"))


def target_correlation(df: DataFrame, target: str, columns: Sequence[str], corr_limit: float = 0.60) -> DataFrame:
    """Each column's r with the target, labelled high when |r| > corr_limit."""
    wide = df.agg(*[safe_corr(c, target).alias(f"r{i}") for i, c in enumerate(columns)])
    long = _rows_from_structs(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("corr"))
                                     for i, c in enumerate(columns)])
    return long.withColumn("strength", F.when(F.abs("corr") > corr_limit, "high").otherwise("low"))


def numeric_histograms(df: DataFrame, bins: int = 10, cat_length: int = 10,
                       excluded: Sequence[str] = ("id",)) -> DataFrame:
    """Equal-width counts (last bin closed) for columns with at least
    ``cat_length`` distinct values, NULL counting as one; empty bins kept."""
    cand = [f.name for f in df.schema.fields
            if not isinstance(f.dataType, T.StringType) and f.name not in excluded]
    if not cand:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, count long")
    wide = df.agg(*[F.approx_count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cand)],
                  *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cand)],
                  *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cand)]).first()
    # the sketch is within a few percent; columns near the limit or below it are counted exactly
    near = [(i, c) for i, c in enumerate(cand) if wide[f"d{i}"] < 3 * cat_length]
    few = df.agg(F.lit(0), *[(F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"n{i}") for i, c in near]).first()
    scarce = {c for i, c in near if (few[f"n{i}"] or 0) < cat_length}
    cols = [(c, wide[f"lo{i}"], wide[f"hi{i}"]) for i, c in enumerate(cand) if c not in scarce and wide[f"lo{i}"] is not None]
    spark = df.sparkSession
    grid_rows = []
    for c, lo, hi in cols:
        w = (hi - lo) / bins
        for k in range(1, bins + 1):
            grid_rows.append((c, k, lo + (k - 1) * w, lo + k * w))
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, lower double, upper double")
    if not cols:
        return grid.withColumn("count", F.lit(0).cast("long"))
    structs = []
    for c, lo, hi in cols:
        v = F.col(c).cast("double")
        w = (hi - lo) / bins
        if w == 0:
            b = F.when(v.isNotNull(), F.lit(1))
        else:
            raw = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1
            fixed = (F.when(v < F.lit(lo) + (raw - 1) * F.lit(w), raw - 1)
                     .when(v >= F.lit(lo) + raw * F.lit(w), raw + 1).otherwise(raw))
            # greatest/least skip NULL, so keep NULL values out explicitly
            b = F.when(v.isNotNull(), F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
        structs.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
    counts = (df.select(F.explode(F.array(*structs)).alias("_b")).select("_b.*")
              .where(F.col("bin").isNotNull()).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    return (F.broadcast(grid).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts: one
    quantile job, then one conditional aggregate with the fences as literals."""
    from tessera.operators.stats import exact_quantiles
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs, meta = [], []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        x = F.col(c).cast("double")
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}")]
        else:
            iqr = q3 - q1
            aggs += [F.min(F.when(x >= q1 - 1.5 * iqr, x)).alias(f"lw{i}"),
                     F.max(F.when(x <= q3 + 1.5 * iqr, x)).alias(f"uw{i}")]
        meta.append((c, q1, med, q3, None if q1 is None else q3 - q1))
    whiskers = df.agg(*aggs).first()
    aggs2 = []
    for i, c in enumerate(columns):
        lw, uw = whiskers[f"lw{i}"], whiskers[f"uw{i}"]
        x = F.col(c).cast("double")
        aggs2.append(F.count_if((x < lw) | (x > uw)).alias(f"o{i}") if lw is not None else F.lit(0).alias(f"o{i}"))
    outl = df.agg(*aggs2)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
                        F.lit(med).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
                        F.lit(iqr).cast("double").alias("iqr"),
                        F.lit(whiskers[f"lw{i}"]).cast("double").alias("lower_whisker"),
                        F.lit(whiskers[f"uw{i}"]).cast("double").alias("upper_whisker"),
                        F.col(f"o{i}").cast("long").alias("outliers"))
               for i, (c, q1, med, q3, iqr) in enumerate(meta)]
    return _rows_from_structs(outl, structs)


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on an even grid.

    Values are first reduced to (distinct value, count); the grid of
    ``points`` rows is broadcast and every distinct value contributes to every
    grid point in a partial aggregate."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([], "grid_index int, x double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = spark.createDataFrame([(k, lo + k * step) for k in range(points)], "grid_index int, x double")
    h = s * n ** (-0.2) if s else None
    if not h:
        return grid.withColumn("density", F.lit(None).cast("double"))
    hist = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    u = (F.col("x") - F.col("v")) / F.lit(h)
    dens = (hist.crossJoin(F.broadcast(grid))
            .groupBy("grid_index", "x").agg(F.sum(F.col("w") * F.exp(-u * u / 2)).alias("_s")))
    return dens.select("grid_index", "x", (F.col("_s") / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"))


# ------------------------------------------------------------- t-test


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbeta) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbeta) * _betacf(b, a, 1 - x) / b


def student_t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def pooled_t_test(df: DataFrame, measures: dict[str, Column], group: Column) -> DataFrame:
    """Two-sample pooled-variance t-test per measure; group true versus false.

    Counts, means and variances come from one aggregate; only those few
    numbers reach the Spark driver to evaluate the t distribution."""
    aggs = []
    for i, m in enumerate(measures.values()):
        for gname, cond in (("a", group), ("b", ~group)):
            v = F.when(cond & m.isNotNull(), m)
            aggs += [F.count(v).alias(f"n{gname}{i}"), F.avg(v).alias(f"m{gname}{i}"),
                     F.var_samp(v).alias(f"v{gname}{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, name in enumerate(measures):
        n1, n2 = row[f"na{i}"], row[f"nb{i}"]
        m1, m2 = row[f"ma{i}"], row[f"mb{i}"]
        t = p = None
        if n1 >= 2 and n2 >= 2:
            sp2 = ((n1 - 1) * row[f"va{i}"] + (n2 - 1) * row[f"vb{i}"]) / (n1 + n2 - 2)
            if sp2 > 0:
                t = (m1 - m2) / math.sqrt(sp2 * (1 / n1 + 1 / n2))
                p = student_t_two_sided_p(t, n1 + n2 - 2)
        out.append((name, n1, n2, m1, m2, t, p))
    return df.sparkSession.createDataFrame(
        out, "measure string, n_alz bigint, n_typical bigint, mean_alz double, mean_typical double, "
             "t double, p double")
