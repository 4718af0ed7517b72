"""Basket analysis: product sets per invoice, frequent item sets (FP-Growth),
closed item sets, association rules with several consequent items, and rule-based
recommendations for every product at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.customers import LINE_COLUMNS, no_nulls, not_cancelled
from tessera.session import ship_package, work_path, write_table

BRANCH_BASKETS = 20_000  # distinct baskets up to which one task searches a branch to its end


def invoice_baskets(lines: DataFrame, country: str = "France", item_col: str = "stock_code") -> DataFrame:
    """Sorted distinct products of every complete, non-cancelled invoice of ``country``."""
    kept = lines.where((F.col("country") == country) & no_nulls(LINE_COLUMNS) & not_cancelled())
    return (kept.groupBy("invoice")
            .agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All item sets whose share of baskets is at least ``min_support``.

    FP-Growth runs distributed (parallel FP-Growth, one conditional tree per
    item group).  It is given a hair lower threshold and the exact one is
    applied afterwards, so a set at exactly ``min_support`` is never lost to
    rounding of ``min_support * n``.  If a single basket is enough support, every
    subset of every basket is frequent, so choose one that needs several.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, support double")
    model = FPGrowth(itemsCol="items", minSupport=max(min_support - 1e-9, 0.0), minConfidence=1.0,
                     numPartitions=int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
                     ).fit(baskets.select("items"))
    return (model.freqItemsets
            .select(F.array_sort("items").alias("items"),
                    F.size("items").cast("int").alias("size"),
                    (F.col("freq") / F.lit(float(n))).alias("support"))
            .where(F.col("freq") >= F.lit(min_support * n) - F.lit(1e-9 * n)))


def closed_below(baskets: list[tuple[list[str], int]], parent: list[str], core: str,
                 need: float) -> Iterator[tuple[list[str], int]]:
    """Closed sets with their counts in the branch that adds ``core`` to the closed set ``parent``.

    ``baskets`` are those with ``core``, each with its number of repeats.  Row
    sets are bits of one integer; repeats are counted by their binary digits."""
    rows: dict[str, int] = {}
    for at, (items, _) in enumerate(baskets):
        for item in items:
            rows[item] = rows.get(item, 0) | 1 << at
    digits = [reduce(lambda bits, r: bits | (r[1][1] >> k & 1) << r[0], enumerate(baskets), 0)
              for k in range(max(n for _, n in baskets).bit_length())]

    def count(bits: int) -> int:
        return sum((bits & digit).bit_count() << k for k, digit in enumerate(digits))

    branches = [(frozenset(parent), core, (1 << len(baskets)) - 1)]
    while branches:
        parent_set, core, held = branches.pop()
        closed = frozenset(item for item, bits in rows.items() if held & bits == held)
        if any(item < core and item not in parent_set for item in closed):
            continue  # found in the branch of that smaller item
        yield sorted(closed), count(held)
        branches += [(closed, item, held & bits) for item, bits in rows.items()
                     if item > core and item not in closed and count(held & bits) >= need]


def closed_itemsets(baskets: DataFrame, min_support: float = 0.01, branch_baskets: int = BRANCH_BASKETS) -> DataFrame:
    """Item sets with at least ``min_support`` to which no item can be added without losing baskets.

    They tell the support of every frequent set (the highest among its closed
    supersets) in far fewer rows, so the answer stays complete where a single
    basket is enough support.  Each closed set is reached once, from the set it
    extends by its ``core`` item with no new smaller item (prefix-preserving
    extension).  Branches over many distinct baskets grow by one item at a time in
    Spark, which only sums counts per item; a smaller branch is searched to its
    end in one task.  Empty baskets count, repeated ones count each time.
    """
    spark = baskets.sparkSession
    ship_package(spark)
    total = baskets.count()
    need = (min_support - 1e-9) * total
    key = ["parent", "core"]
    # "" is in every basket, so the first branch is the whole table; a blank keeps real items apart from it
    items = F.array_sort(F.array_union(F.array(F.lit("")), F.transform("items", lambda i: F.concat(F.lit(" "), i))))
    large = baskets.select(F.array().cast("array<string>").alias("parent"), F.lit("").alias("core"), items.alias("basket")) \
        .groupBy(*key, "basket").agg(F.count("*").alias("n"))
    found = []

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(list(items), int(n)) for items, n in zip(pdf["basket"], pdf["n"])]
        sets = closed_below(rows, list(pdf["parent"].iloc[0]), pdf["core"].iloc[0], need)
        return pd.DataFrame(sets, columns=["closed", "n"])

    while True:
        large = write_table(large, work_path(spark, "branches"))
        if large.isEmpty():
            break
        per_item = large.select(*key, "n", F.explode("basket").alias("item")).groupBy(*key, "item").agg(F.sum("n").alias("n"))
        branch = per_item.where(F.col("n") >= need).groupBy(*key).agg(
            F.max("n").alias("held"), F.array_sort(F.collect_list(F.struct("item", "n"))).alias("counts"))

        def chosen(condition):
            return F.transform(F.filter("counts", condition), lambda c: c["item"])

        branch = branch.select(*key, "held", chosen(lambda c: c["n"] == F.col("held")).alias("closed"),
                               chosen(lambda c: (c["n"] < F.col("held")) & (c["item"] > F.col("core"))).alias("open"),
                               chosen(lambda c: F.lit(True)).alias("kept"))
        branch = write_table(branch.where(F.forall("closed", lambda i: (i >= F.col("core")) | F.array_contains("parent", i))),
                             work_path(spark, "closed"))
        found.append(branch.select("closed", F.col("held").alias("n")))
        grown = (large.join(branch, key)
                 .select(F.col("closed").alias("parent"), F.explode(F.array_intersect("basket", "open")).alias("core"),
                         F.array_intersect("basket", "kept").alias("basket"), "n")
                 .groupBy(*key, "basket").agg(F.sum("n").alias("n")))
        grown = write_table(grown, work_path(spark, "grown"))
        crowded = grown.groupBy(*key).count().where(F.col("count") > branch_baskets).select(*key)
        found.append(grown.join(crowded, key, "left_anti").groupBy(*key).applyInPandas(search, "closed array<string>, n long"))
        large = grown.join(crowded, key, "left_semi")
    if not found:
        return spark.createDataFrame([], "items array<string>, size int, baskets long, support double")
    names = F.transform(F.filter("closed", lambda i: i != ""), lambda i: F.substring(i, 2, 1_000_000))
    return (reduce(DataFrame.union, found).select(names.alias("items"), F.col("n").alias("baskets")).where(F.size("items") > 0)
            .select("items", F.size("items").alias("size"), "baskets", (F.col("baskets") / F.lit(float(total))).alias("support")))


def association_rules(itemsets: DataFrame) -> DataFrame:
    """Every rule A -> S \\ A for each frequent set S of two or more items.

    Antecedents are enumerated by bit masks over the sorted set; the supports
    of both sides come from joins with the item-set table (every subset of a
    frequent set is frequent, so the lookups always match).
    """
    multi = itemsets.where(F.col("size") >= 2)
    masks = multi.select(
        "items", "support",
        F.explode(F.sequence(F.lit(1).cast("long"),
                             F.pow(F.lit(2), F.col("size")).cast("long") - 2)).alias("mask"))

    def pick(keep: bool):
        return F.filter("items", lambda _, i: (F.floor(F.col("mask") / F.pow(F.lit(2), i)) % 2 == 1) == keep)

    rules = masks.select(pick(True).alias("antecedents"), pick(False).alias("consequents"), "support")
    ant = itemsets.select(F.col("items").alias("antecedents"), F.col("support").alias("antecedent_support"))
    con = itemsets.select(F.col("items").alias("consequents"), F.col("support").alias("consequent_support"))
    joined = rules.join(ant, "antecedents").join(con, "consequents")
    conf = F.col("support") / F.col("antecedent_support")
    return joined.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        conf.alias("confidence"),
        (conf / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(conf < 1, (1 - F.col("consequent_support")) / (1 - conf)).alias("conviction"))


def recommend_from_rules(rules: DataFrame, rec_count: int = 1) -> DataFrame:
    """For every product in some antecedent, the top ``rec_count`` items by the
    best lift of rules whose smallest consequent item is that item."""
    pairs = (rules.select(F.explode("antecedents").alias("stock_code"),
                          F.element_at("consequents", 1).alias("recommended"), "lift")
             .groupBy("stock_code", "recommended").agg(F.max("lift").alias("lift")))
    w = Window.partitionBy("stock_code").orderBy(F.col("lift").desc(), F.col("recommended").asc())
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= rec_count)
            .select("stock_code", "rank", "recommended", "lift"))
