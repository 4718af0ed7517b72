"""Shuffle rows into shards so that every row's place can be computed from its number.

Rows are numbered in the order of their key.  A Feistel network permutes the
numbers, and the permuted number gives the shard and the slot in it.  Given the
seed and the number of rows, any row's place and any place's row follow by
arithmetic, without a look at the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path, write_table

ROUNDS = 4
LONGEST_WALK = 64
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these bits


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def _network(number: Column, side: int, seed: int, back: bool) -> Column:
    """One pass through the Feistel network over the numbers below ``side`` squared."""
    def mixed(half: Column, key: Column) -> Column:
        return F.pmod(F.xxhash64(half, key, F.lit(seed)), F.lit(side))

    def forth_step(s: Column, key: Column) -> Column:
        return F.struct(s["right"].alias("left"), ((s["left"] + mixed(s["right"], key)) % side).alias("right"))

    def back_step(s: Column, key: Column) -> Column:
        return F.struct(F.pmod(s["right"] - mixed(s["left"], key), F.lit(side)).alias("left"), s["left"].alias("right"))

    keys = range(ROUNDS, 0, -1) if back else range(1, ROUNDS + 1)
    start = F.struct(_div(number, side).alias("left"), (number % side).alias("right"))
    return F.aggregate(F.array(*[F.lit(k) for k in keys]), start, back_step if back else forth_step,
                       lambda s: s["left"] * side + s["right"])


def permuted(number: Column, rows: int, seed: int = 0, back: bool = False) -> Column:
    """The place of ``number`` in a shuffle of 0 to ``rows`` - 1, or with ``back`` the number at a place.

    The network works on the smallest square that holds all numbers.  A result
    outside the range goes through it again until it lies inside (cycle
    walking).  At most 2 * sqrt(rows) numbers lie outside, so hardly any row
    needs a second pass and a walk of 64 never ends outside; if one did, the job
    would stop rather than give a wrong place.
    """
    side = math.isqrt(max(rows - 1, 0)) + 1
    first = _network(number.cast("long"), side, seed, back)
    steps = min(side * side - rows, LONGEST_WALK)
    if steps == 0:
        return first
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), first,
        lambda at, _: F.when(at < rows, at).otherwise(_network(at, side, seed, back)),
        lambda at: F.when(at < rows, at).otherwise(F.raise_error(F.lit("cycle walk ended outside the range")).cast("long")))
    return F.when(first < rows, first).otherwise(walked)


def numbered(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """(table of (row, number), number of rows): each row as a struct with its place in the order of ``key``, from 0.

    Rows are sorted in ranges, so a repeated key is spread over many tasks;
    equal keys keep the order in which they are read.  Only one count per range
    is added up in a single task.
    """
    spark = rows.sparkSession
    order = [F.col("row")[c] for c in key] + [F.col("read")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_table(
        rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("read"))
        .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .select("row", F.monotonically_increasing_id().alias("place")), work_path(spark, "numbered"))
    table = table.select("row", F.shiftright("place", _LOCAL_BITS).alias("range"),
                         F.col("place").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("local"))
    sizes = table.groupBy("range").agg(F.count("*").alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return table.join(F.broadcast(starts), "range").select("row", (F.col("start") + F.col("local")).alias("number")), total


def shuffle_into_shards(rows: DataFrame, key: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """All columns of ``rows`` plus shard (int, from 0) and slot (long, gapless from 0 in each shard).

    Shards differ by one row at most, however large or often repeated single
    keys are; copies are spread like any other rows.  The result depends only on
    the rows, ``shards`` and ``seed`` if ``key`` tells different rows apart.
    NULL keys come first in the numbering.  Columns that are already named shard
    or slot are replaced.  An empty table gives an empty result.
    """
    table, total = numbered(rows.drop("shard", "slot"), key)
    placed = table.select("row", permuted(F.col("number"), total, seed).alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), _div(F.col("place"), shards).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard; its files, in the order of their names, hold the rows by slot.

    A shard is written by as many tasks as its rows need.  Returns the table read back."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    return write_table(ordered, path, partition_by=["shard"])
