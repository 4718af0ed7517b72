"""Mix documents of several sources into one training order with target shares.

Every source has a weight that changes linearly over the training run.  Its
integral says how many of the source's words have been used up to any moment;
inverting it gives each document the moment at which its words come due, and
sorting by that moment interleaves the sources as scheduled.  Everything is
written with DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.stats import running_sums
from tessera.session import work_path, write_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, rank, source_size, target) from rows of (source, size).

    Sources in code-point order, NULL last, take the ``weights`` in turn.
    Targets are proportional to the weights and add up to ``share`` of all
    words; none is above ``most`` times its source's size, and what that cuts
    off goes to the other sources by weight.
    """
    spark = sizes.sparkSession
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_sums(held.withColumn("none", F.col("source").isNull()).withColumn("one", F.lit(1)), [],
                          ["none", "source"], ["one"])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (ranked.withColumn("rank", F.col("cum_one").cast("long") - 1)
              .withColumn("weight", turn[(F.col("rank") % len(weights)).cast("int")])
              .withColumn("cap", most * F.col("source_size"))
              .withColumn("fills_at", F.col("cap") / F.col("weight")))
    # Raising one common level fills the sources in the order of cap / weight.
    filled = write_table(running_sums(ranked, [], ["fills_at", "rank"], ["cap", "weight"]),
                         work_path(spark, "sources"))
    total = filled.agg(share * F.sum("source_size"), F.sum("weight")).first()
    words, weight = total[0] or 0.0, total[1] or 0.0
    full = F.col("cum_cap") + F.col("fills_at") * (weight - F.col("cum_weight")) <= words
    rest = filled.where(~full).agg(F.sum("weight")).first()[0]
    spent = filled.where(full).agg(F.sum("cap")).first()[0] or 0.0
    level = F.col("weight") * F.lit((words - spent) / rest if rest else 0.0)
    return filled.select("source", "rank", "source_size",
                         F.when(full, F.col("cap")).otherwise(F.least("cap", level)).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), trends: Sequence[float] = (0.0, -0.5, 0.5),
        share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often and when a training run uses each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target, taken (words
    used, repeats counted), passes (for every use its moment between 0 and 1
    and its words) and position, the moment of the first use.  A source is read
    in a fixed pseudo-random order, again from the start after its last
    document, until its target is met.  Documents are used whole: the one at
    which the target is reached counts if that comes nearer to the target than
    leaving it out.  A source's weight at moment t is proportional
    to 1 + trend * (2 t - 1), the ``trends`` being taken in turn like the
    weights.  NULL texts have size 0 and are not used; a source without
    words has target 0.  Sources may be NULL.
    """
    spark = docs.sparkSession
    sizes = write_table(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("long").alias("size")), work_path(spark, "sizes"))
    goals = source_targets(sizes, weights, share, most)
    drawn = running_sums(sizes.withColumn("draw", F.xxhash64("doc_id", F.lit("mix"))), ["source"],
                         ["draw", "doc_id", "size"], ["size"])
    turn = F.array(*[F.lit(float(t)) for t in trends])[(F.col("rank") % len(trends)).cast("int")]
    goals = goals.select(F.col("source").alias("of"), "rank", "source_size", "target")
    placed = (drawn.join(goals, F.col("source").eqNullSafe(F.col("of")), "left")
              .withColumn("trend", turn).withColumn("before", F.col("cum_size") - F.col("size")))

    def one_pass(k):
        at = F.col("before") + k * F.col("source_size")  # words of the source used earlier
        words = F.when(2 * at + F.col("size") <= 2 * F.col("target"), F.col("size")).otherwise(0)
        due = F.least(F.lit(1.0), F.coalesce(F.try_divide(at, F.col("target")), F.lit(0.0)))
        slope = 1 - F.col("trend")
        moment = 2 * due / (slope + F.sqrt(slope * slope + 4 * F.col("trend") * due))
        return F.struct(F.coalesce(moment, F.lit(0.0)).alias("moment"), words.cast("long").alias("words"))

    last = int(-(-most // 1)) - 1
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(last)), one_pass), lambda u: u.words > 0)
    return (placed.withColumn("passes", uses)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("passes", F.lit(0).cast("long"), lambda a, u: a + u.words).alias("taken"), "passes",
                    F.when(F.size("passes") > 0, F.col("passes")[0].moment).alias("position")))


def training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of ``docs`` as often and in the order that ``plan`` (from ``mix``) uses them.

    Returns the columns of ``docs``.  ``doc_id`` must be unique.
    """
    uses = plan.select("doc_id", F.explode("passes").alias("use")).alias("plan")
    docs = docs.alias("docs")
    return (docs.join(uses, F.col("docs.doc_id") == F.col("plan.doc_id")).orderBy("plan.use.moment", "plan.doc_id")
            .select(*[F.col(f"docs.`{c}`") for c in docs.columns]))


def with_stretches(docs: DataFrame, most: int = 16) -> DataFrame:
    """(doc_id, text, stretch): which of up to ``most`` successive parts of the training order each row is from.

    ``docs`` is a written result of ``training_order``, whose files follow the
    order by name.  Rows that come from no file are one stretch."""
    named = docs.select("doc_id", "text", F.input_file_name().alias("file"))
    files = sorted(r[0] for r in named.select("file").distinct().collect())  # one name per task that wrote
    table = docs.sparkSession.createDataFrame(
        [(name, i * most // max(len(files), most)) for i, name in enumerate(files)], "file string, stretch int")
    return named.join(F.broadcast(table), "file").select("doc_id", "text", "stretch")
