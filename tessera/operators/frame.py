"""Table-shaped operators: counts, de-duplication, pivots, slicing by keys and
dates, extreme rows, and repeatable splits and samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stack_columns(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """Long form (column_name, value) of several columns, one pass over the rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in columns])).alias("_kv")).select("_kv.column_name", "_kv.value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency, share and rank (count descending, value ascending) of every
    non-NULL value of each column, all columns in one aggregation.

    Column totals are a per-column aggregate joined back; ranks come from
    range partitions, so a column with very many distinct values is not
    sorted in one task."""
    from tessera.operators.stats import ordered_row_number
    counts = (_stack_columns(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))  # one row per column
    ranked = ordered_row_number(counts, ["column_name"], [F.col("count").desc(), F.col("value").asc()], "rank")
    return ranked.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share"),
        F.col("rank").cast("int").alias("rank"))


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and rows repeating an earlier one (NULL equals NULL)."""
    agg = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return agg.agg(F.sum("_n").cast("long").alias("row_count"),
                   F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "distinct_rows",
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))


def first_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The first row of every key in the given order (``row_number() = 1``)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def pivot_mean(df: DataFrame, index: str, columns: str, values: str, levels: Sequence[str],
               fill_value: float | None = None) -> DataFrame:
    """Mean of ``values`` per index and column level; listed levels only."""
    out = df.groupBy(index).pivot(columns, list(levels)).agg(F.avg(values))
    if fill_value is not None:
        out = out.select(index, *[F.coalesce(F.col(f"`{lv}`"), F.lit(fill_value)).alias(lv) for lv in levels])
    return out


def pivot_margins(df: DataFrame, index: str, columns: str, values: str, levels: Sequence[str],
                  fill_value: float = 0.0, margin: str = "All") -> DataFrame:
    """Pivot of means with an ``All`` row and column computed from all raw rows,
    those of unlisted levels included.

    One ``cube`` aggregation yields cells, row margins, column margins and
    the grand mean; the pivot then only rearranges those few rows.
    """
    lv = list(levels)
    cubed = (df.cube(F.col(index).cast("string").alias("_i"), F.col(columns).alias("_c"))
             .agg(F.avg(values).alias("_m"), F.grouping_id().alias("_g")))
    shaped = cubed.select(
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit(margin)).otherwise(F.col("_i")).alias(index),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit(margin)).otherwise(F.col("_c")).alias("_col"),
        "_m")
    out = shaped.groupBy(index).pivot("_col", lv + [margin]).agg(F.first("_m"))
    return out.select(index, *[F.coalesce(F.col(f"`{c}`"), F.lit(fill_value)).alias(c) for c in lv + [margin]])


def period_bounds(lo: str, hi: str) -> tuple[dt.date, dt.date]:
    """First day of ``lo``'s period and first day after ``hi``'s period, for
    partial dates 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD'."""

    def start(text: str) -> dt.date:
        parts = [int(p) for p in text.split("-")]
        return dt.date(parts[0], parts[1] if len(parts) > 1 else 1, parts[2] if len(parts) > 2 else 1)

    def after(text: str) -> dt.date:
        parts = [int(p) for p in text.split("-")]
        if len(parts) == 1:
            return dt.date(parts[0] + 1, 1, 1)
        if len(parts) == 2:
            y, m = parts
            return dt.date(y + (m == 12), m % 12 + 1, 1)
        return dt.date(*parts) + dt.timedelta(days=1)

    return start(lo), after(hi)


def slice_dates(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo``'s period start <= col < the day after ``hi``'s period;
    plain comparisons, so the bounds reach the Parquet scan as pushed filters."""
    start, stop = period_bounds(lo, hi)
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(stop)))


def _lex_ge(cols: Sequence[str], bound: Sequence) -> Column:
    """(cols) >= bound lexicographically, for a bound of len <= len(cols)."""
    c, b = F.col(cols[0]), F.lit(bound[0])
    if len(bound) == 1:
        return c >= b
    return (c > b) | ((c == b) & _lex_ge(cols[1:], bound[1:]))


def _lex_le(cols: Sequence[str], bound: Sequence) -> Column:
    c, b = F.col(cols[0]), F.lit(bound[0])
    if len(bound) == 1:
        return c <= b
    return (c < b) | ((c == b) & _lex_le(cols[1:], bound[1:]))


def slice_key_range(df: DataFrame, keys: Sequence[str], lo: Sequence | None, hi: Sequence | None) -> DataFrame:
    """Inclusive lexicographic key range; a short bound constrains the leading
    keys only.  A plain leading-key predicate is added so it can be pushed down."""
    cond = F.lit(True)
    if lo:
        cond = cond & (F.col(keys[0]) >= F.lit(lo[0])) & _lex_ge(keys, lo)
    if hi:
        cond = cond & (F.col(keys[0]) <= F.lit(hi[0])) & _lex_le(keys, hi)
    return df.where(cond)


def lookup_keys(df: DataFrame, keys: Sequence[str], tuples: Sequence[tuple], lead_values: Sequence) -> DataFrame:
    """Rows whose composite key is one of ``tuples`` or whose leading key is in
    ``lead_values``, tagged 'key', 'store' or 'both'.  The lists are small
    literals, so the test compiles to an IN-list and pushed-down filters."""
    by_key = F.lit(False)
    for t in tuples:
        cond = F.lit(True)
        for k, v in zip(keys, t):
            cond = cond & (F.col(k) == F.lit(v))
        by_key = by_key | cond
    by_lead = F.col(keys[0]).isin(list(lead_values)) if lead_values else F.lit(False)
    tag = (F.when(by_key & by_lead, "both").when(by_key, "key").when(by_lead, "store"))
    return df.where(by_key | by_lead).withColumn("matched_by", tag)


def extreme_rows(df: DataFrame, col: str) -> DataFrame:
    """Every row tied at the maximum (extreme 'max') and at the minimum ('min').

    The two extremes are found by one aggregate and then applied as literal
    filters, which reach the Parquet scan (row groups outside both are
    skipped); each row is emitted once per extreme it reaches.
    """
    ext = df.agg(F.max(col).alias("_max"), F.min(col).alias("_min")).first()
    if ext["_max"] is None:
        return df.select(F.lit(None).cast("string").alias("extreme"), *df.columns).limit(0)
    hi, lo = F.lit(ext["_max"]), F.lit(ext["_min"])
    tags = F.filter(F.array(F.when(F.col(col) == hi, F.lit("max")),
                            F.when(F.col(col) == lo, F.lit("min"))),
                    lambda x: x.isNotNull())
    return (df.where((F.col(col) == hi) | (F.col(col) == lo))
            .withColumn("extreme", F.explode(tags)).select("extreme", *df.columns))


def axis_means(df: DataFrame, row_key: str, col_key: str, values: str) -> DataFrame:
    """Means of the existing cell means along each axis (no zero fill)."""
    cells = df.groupBy(row_key, col_key).agg(F.avg(values).alias("_m"))
    by_col = cells.groupBy(F.col(col_key).cast("string").alias("label")).agg(
        F.avg("_m").alias("mean_of_means"), F.count(F.lit(1)).alias("cells")).withColumn("axis", F.lit(col_key))
    by_row = cells.groupBy(F.col(row_key).cast("string").alias("label")).agg(
        F.avg("_m").alias("mean_of_means"), F.count(F.lit(1)).alias("cells")).withColumn("axis", F.lit(row_key))
    return by_col.unionByName(by_row).select("axis", "label", "mean_of_means", "cells")


# ------------------------------------------------------------ splits, samples


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a hash of the row key and the seed.

    It depends only on the row itself, so the same seed gives the same result
    whatever the partitioning or task retries."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k.cast("string"), F.lit(int(seed)))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def holdout_split(df: DataFrame, key: str, weights: Sequence[float], names: Sequence[str],
                  seed: int) -> DataFrame:
    """Assign each row to a named part by where its seeded hash falls among the
    cumulative weights."""
    total = float(sum(weights))
    u = seeded_uniform(key, seed)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn("split", expr)


def class_positions(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Per class: a shuffled 0-based position of each row and the class size.

    Positions are running counts over a seeded 64-bit hash of the key, cut
    into buckets per class, so a class holding most rows is still spread over
    many tasks; the same seed gives the same positions."""
    from tessera.operators.stats import running_sums
    hashed = df.withColumn("_h", F.xxhash64(F.col(key).cast("string"), F.lit(int(seed)))).withColumn("_one", F.lit(1))
    pos = running_sums(hashed, [label], "_h", ["_one"], prefix="_c")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))  # one row per class
    return (pos.join(F.broadcast(sizes), label)
            .withColumn("_pos", (F.col("_c_one") - 1).cast("long")).drop("_h", "_one", "_c_one"))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float, seed: int) -> DataFrame:
    """Test rows per class: floor or ceil of test_size * n_c, totalling ceil(test_size * n).

    Each class first takes floor(test_size * n_c) rows; the remaining
    test rows go to the classes with the largest fractional remainders (a
    small table of one row per class), as one extra row each."""
    pos = class_positions(df, key, label, seed)
    classes = pos.groupBy(label).agg(F.first("_n_class").alias("n_c"))
    n = pos.count()
    need = int(-(-test_size * n // 1))
    cls = classes.withColumn("_base", F.floor(F.col("n_c") * test_size).cast("long")) \
        .withColumn("_frac", F.col("n_c") * test_size - F.col("_base"))
    extra_total = need - (cls.agg(F.sum("_base")).first()[0] or 0)
    wr = Window.orderBy(F.col("_frac").desc(), F.col(label).asc())
    # one row per class: a bounded window and a broadcast side
    cls = cls.withColumn("_r", F.row_number().over(wr)).withColumn(
        "_quota", F.col("_base") + F.when((F.col("_r") <= extra_total) & (F.col("_frac") > 0), 1).otherwise(0))
    out = pos.join(F.broadcast(cls.select(label, "_quota")), label)
    return out.withColumn("split", F.when(F.col("_pos") < F.col("_quota"), "test").otherwise("train")) \
        .drop("_pos", "_n_class", "_quota")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int) -> DataFrame:
    """Fold = shuffled position within the class modulo k (class-balanced).

    Every class starts its cycle at a class-dependent offset, so the overall
    fold sizes stay within k of each other."""
    pos = class_positions(df, key, label, seed)
    offset = F.pmod(F.xxhash64(F.col(label).cast("string"), F.lit(int(seed))), F.lit(k))
    return pos.withColumn("fold", F.pmod(F.col("_pos") + offset, F.lit(k)).cast("int")).drop("_pos", "_n_class")


def sample_fraction(df: DataFrame, key: str, frac: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``frac``
    (``frac >= 1`` keeps every row; number them with ``shuffled_positions``)."""
    if frac >= 1:
        return df
    return df.where(seeded_uniform(key, seed) < frac)


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely: the n smallest seeded hashes.

    ``orderBy().limit()`` becomes a top-k in every partition followed by a
    merge of at most n rows per partition (``TakeOrderedAndProject``)."""
    return df.withColumn("_u", seeded_uniform(key, seed)).orderBy("_u", key).limit(n).drop("_u")


def shuffled_positions(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Every row once with a 1-based position in a seeded random order."""
    from tessera.operators.stats import global_row_number
    return global_row_number(df.withColumn("_u", seeded_uniform(key, seed)), ["_u", key], "position").drop("_u")
