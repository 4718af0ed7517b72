"""Building blocks over whole tables: exact quantiles, global ranks, fences.

Only bounded results (a handful of quantile edges, one count per range
partition) ever reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import bin_by_edges, col_


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Linearly interpolated quantiles (as pandas computes them) of several columns.

    All columns are stacked into one (column, value) -> count histogram, which is
    written in ranges.  The size of each range tells which few of them hold the
    order statistics that the quantiles need; only these are numbered.  No task
    ever holds a whole column, and only those values are collected.
    """
    from tessera.session import work_path, write_table
    if not columns:
        return {}
    spark = df.sparkSession
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)]))
        .alias("_e")).select("_e.*").where("_v IS NOT NULL")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = write_table(stacked.groupBy("_i", "_v").agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(ranges, "_i", "_v")
                       .withColumn("_b", F.spark_partition_id()), work_path(spark, "histogram"))
    sizes: dict[int, list[tuple[int, int]]] = {}
    for i, b, n in sorted(hist.groupBy("_i", "_b").agg(F.sum("_c")).collect()):  # one row per range and column
        sizes.setdefault(i, []).append((b, n))
    places = {i: [p * (sum(n for _, n in parts) - 1) for p in probs] for i, parts in sizes.items()}
    wanted = []
    for i, hs in places.items():
        for rank in sorted({f(h) for h in hs for f in (math.floor, math.ceil)}):
            before = 0
            for b, n in sizes[i]:
                if rank < before + n:
                    wanted.append((i, b, rank, rank - before))
                    break
                before += n
    if not wanted:
        return {c: [None] * len(probs) for c in columns}
    ranks = F.broadcast(spark.createDataFrame(wanted, "_i int, _b int, _r long, _at long"))  # two rows per quantile
    w = Window.partitionBy("_i", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    summed = hist.join(ranks.select("_i", "_b").distinct(), ["_i", "_b"], "left_semi").withColumn("_cum", F.sum("_c").over(w))
    found = (summed.join(ranks, ["_i", "_b"]).where((F.col("_cum") - F.col("_c") <= F.col("_at")) & (F.col("_at") < F.col("_cum")))
             .select("_i", "_r", "_v").collect())
    value = {(i, r): v for i, r, v in found}

    def at(i: int, h: float) -> float:
        low, high = value[i, math.floor(h)], value[i, math.ceil(h)]
        return low + (h - math.floor(h)) * (high - low)

    return {c: [at(i, h) for h in places[i]] if i in places else [None] * len(probs) for i, c in enumerate(columns)}


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> dict[str, list]:
    """Greenwald-Khanna quantiles: each a value of the column whose rank is within
    n / accuracy of q * n, with a fixed-size buffer per partition."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs))
            for i, c in enumerate(columns)}


def quantile_bins(df: DataFrame, column: str, labels: Sequence, out: str,
                  probs: Sequence[float] | None = None) -> DataFrame:
    """Bin ``column`` at its interpolated quantiles (pandas ``qcut`` semantics).

    Edges at the 0, 1/k, ..., 1 quantiles; bins are right-closed, the first
    includes the minimum and coinciding edges give the lowest bin.
    """
    k = len(labels)
    probs = probs or [i / k for i in range(k + 1)]
    edges = exact_quantiles(df, [column], probs)[column]
    return df.withColumn(out, bin_by_edges(column, edges, labels))


def outlier_fences(df: DataFrame, columns: Sequence[str], q1: float = 0.05,
                   q3: float = 0.95) -> dict[str, tuple[float | None, float | None]]:
    """Fences Q1 - 1.5 R and Q3 + 1.5 R, R = Q3 - Q1, for several columns in one job."""
    qs = exact_quantiles(df, columns, [q1, q3])
    fences = {}
    for c, (a, b) in qs.items():
        if a is None:
            fences[c] = (None, None)
        else:
            r = b - a
            fences[c] = (a - 1.5 * r, b + 1.5 * r)
    return fences


def clip(c: str | Column, low: float | None, up: float | None) -> Column:
    """Clip to [low, up]; NULL stays NULL (``when`` rather than ``least``)."""
    c = col_(c).cast("double")
    if low is None:
        return c
    return F.when(c > F.lit(up), F.lit(up)).when(c < F.lit(low), F.lit(low)).otherwise(c)


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str | Sequence[str], sum_cols: Sequence[str],
                 prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within each group in ascending
    ``order_col`` (one column or several), which must be unique within a group.

    Rows are range-partitioned on (group, order), so a huge group spans many
    tasks.  A window runs inside every (group, range) and the totals of the
    group's earlier ranges are added from a small table.  The ranged rows are
    written first, so that sums and totals see the same ranges.
    """
    from tessera.session import work_path, write_table
    groups, sums = list(group_cols), list(sum_cols)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = write_table(df.repartitionByRange(n, *groups, *order).withColumn("_b", F.spark_partition_id()),
                         work_path(df.sparkSession, "ranges"))
    totals = ranged.groupBy(*groups, "_b").agg(*[F.sum(F.col(c).cast("double")).alias(f"_t_{c}") for c in sums])
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_og_{g}") for g in groups], F.col("_b").alias("_ob"),
                            *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0.0)).alias(f"_o_{c}") for c in sums])
    w = Window.partitionBy(*groups, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(F.col(c).cast("double")).over(w).alias(f"_loc_{c}") for c in sums])
    cond = [F.col("_b") == F.col("_ob")] + [F.col(g).eqNullSafe(F.col(f"_og_{g}")) for g in groups]
    return local.join(offsets, cond, "left").select(
        *df.columns, *[(F.coalesce(F.col(f"_loc_{c}"), F.lit(0.0)) + F.coalesce(F.col(f"_o_{c}"), F.lit(0.0)))
                       .alias(f"{prefix}{c}") for c in sums])


def running_minimum(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out: str) -> DataFrame:
    """Add the least value up to and including each row in its group's ascending ``order_col``.

    Works over ranges like ``running_sums``, so a huge group spans many tasks."""
    from tessera.session import work_path, write_table
    groups = list(group_cols)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = write_table(df.repartitionByRange(n, *groups, order_col).withColumn("_b", F.spark_partition_id()),
                         work_path(df.sparkSession, "ranges"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*groups, "_b").agg(F.min(value_col).alias("_least")).select(
        *[F.col(g).alias(f"_og_{g}") for g in groups], F.col("_b").alias("_ob"), F.min("_least").over(earlier).alias("_before"))
    inside = Window.partitionBy(*groups, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col("_b") == F.col("_ob")] + [F.col(g).eqNullSafe(F.col(f"_og_{g}")) for g in groups]
    return ranged.withColumn("_inside", F.min(value_col).over(inside)).join(before, same, "left").select(
        *df.columns, F.least("_inside", "_before").alias(out))


def equal_bins(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bins: int, out: str) -> DataFrame:
    """Number each group's rows 1 to ``bins`` in the order of ``order_cols``, in bins whose sizes differ by one at most.

    The larger bins come first, as with ``ntile``, but no task holds a whole group."""
    groups = list(group_cols)
    placed = running_sums(df.withColumn("_one", F.lit(1)), groups, order_cols, ["_one"])
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(g).alias(f"_og_{g}") for g in groups], F.floor(F.col("_n") / bins).alias("_size"),
        (F.col("_n") % bins).alias("_larger"))
    at = F.col("cum__one").cast("long") - 1
    in_larger = F.col("_larger") * (F.col("_size") + 1)
    number = F.when(at < in_larger, F.floor(at / (F.col("_size") + 1))).otherwise(
        F.col("_larger") + F.floor(F.try_divide(at - in_larger, F.col("_size"))))
    return placed.join(sizes, [F.col(g).eqNullSafe(F.col(f"_og_{g}")) for g in groups]).select(
        *df.columns, (number + 1).cast("int").alias(out))


def global_row_number(df: DataFrame, order_by: Sequence[str], out: str = "row_number") -> DataFrame:
    """1-based position of every row in the order of ``order_by`` (one key,
    unique; or two keys, the second unique within the first), without a
    one-task window.

    Position = rows with a smaller first key (running sum over the small
    histogram of first keys) + position within the first key (running sum
    over buckets of the second key, so a heavily tied first key is split)."""
    if len(order_by) == 1:
        ranked = running_sums(df.withColumn("_one", F.lit(1)), [], order_by[0], ["_one"], prefix="_c")
        return ranked.withColumn(out, F.col("_c_one").cast("long")).drop("_one", "_c_one")
    if len(order_by) != 2:
        raise ValueError("order by one unique key or by a key and a tie-breaker")
    first, second = order_by
    hist = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    before = running_sums(hist, [], first, ["_n"], prefix="_c").select(
        first, (F.col("_c_n") - F.col("_n")).alias("_before"))
    within = running_sums(df.withColumn("_one", F.lit(1)), [first], second, ["_one"], prefix="_c")
    return (within.join(before, [first], "left")
            .withColumn(out, (F.col("_before") + F.col("_c_one")).cast("long"))
            .drop("_one", "_c_one", "_before"))


def ordered_row_number(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                       out: str = "row_number") -> DataFrame:
    """1-based position of each row within its group in the order of
    ``order_cols`` (any orderable types, e.g. count descending then text).

    Rows are range-partitioned on (group, order) so a large group spans many
    tasks, numbered inside each sorted range by an Arrow-batched pandas step,
    then shifted by the sizes of the group's parts in earlier ranges.  The
    numbered table is checkpointed to the shared folder so that local numbers
    and offsets come from the same partitioning.
    """
    import pandas as pd
    from pyspark.sql import types as T

    from tessera.session import checkpoint_dir, ship_package
    spark = df.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    groups = list(group_cols)
    keys = [F.col(g).asc_nulls_first() for g in groups] + [
        (F.col(c).asc_nulls_last() if isinstance(c, str) else c) for c in order_cols]
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    schema = T.StructType(ranged.schema.fields + [T.StructField("_part", T.IntegerType()),
                                                  T.StructField("_local", T.LongType())])

    def number(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        carry = None  # rows of each group seen in earlier batches of this partition
        for pdf in batches:
            res = pdf.copy()
            res["_part"] = part
            if groups:
                local = pdf.groupby(groups, sort=False, dropna=False).cumcount().to_numpy() + 1
                if carry is not None:
                    prev = pdf[groups].merge(carry, on=groups, how="left")["_seen"].fillna(0).to_numpy()
                    local = local + prev.astype("int64")
                res["_local"] = local.astype("int64")
                last = res[groups + ["_local"]].groupby(groups, sort=False, dropna=False).max().reset_index()
                last = last.rename(columns={"_local": "_seen"})
                carry = last if carry is None else (
                    pd.concat([carry, last]).groupby(groups, sort=False, dropna=False).max().reset_index())
            else:
                start = 0 if carry is None else carry
                res["_local"] = pd.Series(range(start + 1, start + len(pdf) + 1), dtype="int64").to_numpy()
                carry = start + len(pdf)
            yield res

    numbered = ranged.mapInPandas(number, schema).checkpoint(eager=True)
    sizes = numbered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_part").alias("_opart"), *[F.col(g).alias(f"_og_{g}") for g in groups],
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    cond = [F.col("_part") == F.col("_opart")] + [F.col(g).eqNullSafe(F.col(f"_og_{g}")) for g in groups]
    return (numbered.join(offsets, cond, "left")
            .select(*df.columns, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("long").alias(out)))


def grouped_quantile(df: DataFrame, group_cols: Sequence[str], value_col: str, prob: float = 0.5,
                     out: str = "quantile") -> DataFrame:
    """Linearly interpolated quantile of ``value_col`` per group, by rank
    selection: a (group, value) -> count histogram, running counts within each
    group over range buckets, and the one or two order statistics around
    position prob * (n - 1).  No group's values are gathered in one task."""
    groups = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull())
    hist = vals.groupBy(*groups, F.col(value_col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(hist, groups, "_v", ["_c"])
    sizes = hist.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    pos = F.lit(prob) * (F.col("_n") - 1)
    lo_r, hi_r = F.floor(pos), F.ceil(pos)
    before = F.col("cum__c") - F.col("_c")
    hit = cum.join(sizes, groups).select(
        *groups, "_v", pos.alias("_pos"),
        ((before <= lo_r) & (lo_r < F.col("cum__c"))).alias("_is_lo"),
        ((before <= hi_r) & (hi_r < F.col("cum__c"))).alias("_is_hi"),
        lo_r.alias("_lo_r")).where(F.col("_is_lo") | F.col("_is_hi"))
    g = hit.groupBy(*groups).agg(F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("_a"),
                                 F.max(F.when(F.col("_is_hi"), F.col("_v"))).alias("_b"),
                                 F.first("_pos").alias("_pos"), F.first("_lo_r").alias("_lo_r"))
    return g.select(*groups, (F.col("_a") + (F.col("_pos") - F.col("_lo_r")) * (F.col("_b") - F.col("_a"))).alias(out))
