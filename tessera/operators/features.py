"""Cleaning and feature preparation with separate fit and apply steps where
values are learned (fences, frequent levels, min and max).

Fits return small values to the Spark driver (a few numbers or a bounded level list
per column); applying them is a single projection over the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import scale_min_max
from tessera.operators.frame import _stack_columns
from tessera.operators.profile import numeric_columns, string_columns
from tessera.operators.stats import clip, outlier_fences


def outlier_clip(df: DataFrame, columns: Sequence[str], q1: float = 0.05, q3: float = 0.95,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Clip each column to its quantile fences; NULL stays NULL."""
    fences = outlier_fences(df, columns, q1, q3)
    return df.select(*keep, *[clip(c, *fences[c]).alias(c) for c in columns])


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) for every level, NULL included."""
    return _stack_columns(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def fit_frequent_levels(df: DataFrame, columns: Sequence[str], rare_perc: float) -> dict[str, set]:
    """Levels (None for NULL) whose share of rows is at least ``rare_perc``.

    There are at most 1 / rare_perc such levels per column, so the fitted
    vocabulary is bounded whatever the cardinality of the column."""
    n = df.count()
    counts = level_counts(df, columns).where(F.col("count") >= F.lit(rare_perc * n))
    frequent: dict[str, set] = {c: set() for c in columns}
    for r in counts.collect():
        frequent[r["column_name"]].add(r["value"])
    return frequent


def apply_rare(c: str, frequent: set, label: str = "Rare") -> Column:
    levels = [v for v in frequent if v is not None]
    keep = F.col(c).isin(levels) if levels else F.lit(False)
    if None in frequent:
        keep = keep | F.col(c).isNull()
    return F.when(keep, F.col(c)).otherwise(F.lit(label))


def rare_encode(df: DataFrame, columns: Sequence[str], rare_perc: float = 0.01) -> DataFrame:
    """Levels (NULL included) with share < rare_perc become 'Rare'."""
    frequent = fit_frequent_levels(df, columns, rare_perc)
    return df.select(*[apply_rare(c, frequent[c]).alias(c) if c in frequent else F.col(c) for c in df.columns])


def label_encode_binary(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Codes 0/1 (ascending code points, NULL last) for every column with
    exactly two distinct values, NULL counted; long output.

    The fit keeps only a count, the smallest and largest value and a NULL
    flag per column, so it stays bounded whatever the cardinality."""
    stats = level_counts(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.max(F.col("value").isNull().cast("int")).alias("has_null")).where("k = 2").collect()
    spark = df.sparkSession
    if not stats:
        return spark.createDataFrame([], "id bigint, column_name string, value string, code int")
    parts = []
    for r in stats:
        c = r["column_name"]
        first = r["lo"]  # with a NULL the non-NULL value comes first; else the smaller one
        code = F.when(F.col(c).eqNullSafe(F.lit(first)), 0).otherwise(1)
        parts.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), code.alias("code")))
    return df.select(F.col(key).alias("id"), F.explode(F.array(*parts)).alias("_e")).select(
        "id", "_e.column_name", "_e.value", F.col("_e.code").cast("int").alias("code"))


def one_hot_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Indicators '<column>_<level>' plus '<column>_nan', one row per row and indicator.

    The levels stay a table that the rows are joined with, so a column may
    have any number of them."""
    names = F.explode(F.array(*[F.lit(c) for c in columns]))
    levels = (_stack_columns(df, columns).select("column_name", F.col("value").alias("level"))
              .union(df.select(names, F.lit(None).cast("string"))).distinct())
    rows = df.select(F.col(key).alias("id"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("own")) for c in columns])).alias("_e"))
    return rows.select("id", "_e.*").join(levels, "column_name").select(
        "id", "column_name", F.concat_ws("_", "column_name", F.coalesce("level", F.lit("nan"))).alias("indicator"),
        F.col("own").eqNullSafe(F.col("level")).cast("int").alias("value"))


def one_hot_decode(df: DataFrame, key: str, columns: Sequence[str], sep: str = "_") -> DataFrame:
    """Collapse indicator groups (same text before the first ``sep``) into one
    column each: the suffix of the first column holding the group's maximum."""
    groups: dict[str, list[str]] = {}
    for c in columns:
        groups.setdefault(c.split(sep, 1)[0], []).append(c)
    outs = []
    for prefix, cols in groups.items():
        top = F.greatest(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
        expr = None
        for c in cols:
            suffix = c.split(sep, 1)[1] if sep in c else ""
            cond = F.col(c) == top
            expr = F.when(cond, F.lit(suffix)) if expr is None else expr.when(cond, F.lit(suffix))
        outs.append(expr.alias(prefix))
    return df.select(key, *outs)


def more_than_two_values(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns in which some value lies between the smallest and the largest."""
    if not columns:
        return []
    values = [F.col(c).cast("double") for c in columns]
    ends = df.agg(*[f(v).alias(f"{n}{i}") for i, v in enumerate(values) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    between = df.agg(*[F.max((v > F.lit(ends[f"lo{i}"])) & (v < F.lit(ends[f"hi{i}"]))).alias(f"b{i}")
                       for i, v in enumerate(values)]).first()
    return [c for i, c in enumerate(columns) if between[f"b{i}"]]


def min_max_scale(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(x - min) / (max - min) with min and max from one aggregate; constant gives 0."""
    if not columns:
        return df.select(*keep)
    mm = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return df.select(*keep, *[scale_min_max(c, mm[f"lo{i}"] if mm[f"lo{i}"] is not None else 0.0,
                                            mm[f"hi{i}"] if mm[f"hi{i}"] is not None else 0.0).alias(c)
                              for i, c in enumerate(columns)])


def drop_low_variance(df: DataFrame, columns: Sequence[str], max_share: float = 0.99) -> DataFrame:
    """Most frequent value (smallest on ties), its share, and whether to drop."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("num"),
                 F.col(c).cast("string").alias("text")) for c in columns])).alias("_e")).select("_e.*")
    counts = long.groupBy("column_name", "num", "text").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("num"), F.col("text"))).alias("_t"))
    share = -F.col("_t.neg") / F.col("rows")
    return top.select("column_name", F.col("_t.text").alias("top_value"), share.alias("top_share"),
                      (share >= max_share).alias("dropped"))


INT_TYPES = [("tinyint", -128, 127, 1), ("smallint", -32768, 32767, 2),
             ("int", -2 ** 31, 2 ** 31 - 1, 4), ("bigint", -2 ** 63, 2 ** 63 - 1, 8)]
WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8}
FLOAT_MAX = 3.4028234663852886e38


def downcast_plan(df: DataFrame, narrow_floats: bool = False) -> DataFrame:
    """Narrowest type whose range strictly contains each numeric column's
    min and max, with bytes before and after (rows x width)."""
    cols = numeric_columns(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    n = row["_n"]
    out = []
    for i, c in enumerate(cols):
        lo, hi, src = row[f"lo{i}"], row[f"hi{i}"], types[c]
        dst = src
        if lo is not None and src in WIDTH:
            if src in ("tinyint", "smallint", "int", "bigint"):
                for name, tlo, thi, _w in INT_TYPES:
                    if tlo < lo and hi < thi:
                        dst = name
                        break
            elif narrow_floats and src == "double" and -FLOAT_MAX < lo and hi < FLOAT_MAX:
                dst = "float"
        out.append((c, src, dst, None if lo is None else float(lo), None if hi is None else float(hi),
                    n * WIDTH.get(src, 8), n * WIDTH.get(dst, 8)))
    return df.sparkSession.createDataFrame(
        out, "column_name string, from_type string, to_type string, min double, max double, "
             "bytes_before bigint, bytes_after bigint")


def apply_downcast(df: DataFrame, plan: DataFrame) -> DataFrame:
    casts = {r["column_name"]: r["to_type"] for r in plan.collect() if r["to_type"] != r["from_type"]}
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])


def row_stats(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Row-wise min, max and sample std over the non-NULL feature values."""
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in columns]))
    n = F.size("_a")
    mean = F.aggregate("_a", F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate("_a", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean")))
    return (df.select(key, arr.alias("_a"))
            .withColumn("_mean", F.when(n > 0, mean))
            .select(key, F.array_min("_a").alias("row_min"), F.array_max("_a").alias("row_max"),
                    F.when(n >= 2, F.sqrt(ss / (n - 1))).alias("row_std")))


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column, smallest on ties (one job)."""
    counts = (_stack_columns(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("k"), "value")).alias("b"))
    modes = {c: None for c in columns}
    for r in best.collect():
        modes[r["column_name"]] = r["b"]["value"]
    return modes


def fill_group_mean(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Replace NULL in ``col`` by its mean over rows with the same keys.

    The group means come from a partial aggregate (skew-proof) and are joined
    back null-safely; AQE broadcasts them when small."""
    means = df.groupBy(*keys).agg(F.avg(col).alias("_gm"))
    m = means.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_gm")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(m, cond, "left")
    return joined.select(*[F.coalesce(F.col(col), F.col("_gm")).alias(col) if c == col else F.col(c)
                           for c in df.columns])


def fill_missing(df: DataFrame, mean_col: str, group_keys: Sequence[str], mode_cols: Sequence[str]) -> DataFrame:
    modes = fit_modes(df, mode_cols)
    filled = fill_group_mean(df, mean_col, group_keys)
    return filled.select(*[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if c in modes and modes[c] is not None
                           else F.col(c) for c in df.columns])


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Row weight n / (k * n_class); the class counts form a small broadcast table."""
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    stats = classes.agg(F.sum("_nc").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = stats["n"] or 0, stats["k"] or 1
    w = classes.select(label, (F.lit(float(n)) / (F.lit(float(k)) * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def house_features(df: DataFrame, key: str = "id", target: str = "sale_price", rare_perc: float = 0.01,
                   mode_cols: Sequence[str] = ("ms_zoning", "utilities", "mas_vnr_type", "kitchen_qual", "sale_type"),
                   mean_col: str = "lot_frontage", group_keys: Sequence[str] = ("neighborhood",)) -> DataFrame:
    """Fill, rare-encode, clip, one-hot and scale; long (id, feature, value) output."""
    from tessera.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    # each fit below reads the previous step: materialise the steps once
    filled = fill_missing(df, mean_col, group_keys, mode_cols).checkpoint(eager=True)
    strings = string_columns(filled)
    rared = rare_encode(filled, strings)
    nums = numeric_columns(rared, exclude=[key, target])
    clipped = outlier_clip(rared, nums, keep=[key, target] + strings).checkpoint(eager=True)
    indicators = one_hot_long(clipped, key, strings)
    scaled_cols = more_than_two_values(clipped, nums)
    scaled = min_max_scale(clipped, scaled_cols, keep=[key, target] + strings + [c for c in nums if c not in scaled_cols])
    numbers = scaled.select(F.col(key).alias("id"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in [*nums, target]])).alias("_f"))
    return numbers.select("id", "_f.feature", "_f.value").union(
        indicators.select("id", "indicator", F.col("value").cast("double")))


def is_integer_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
