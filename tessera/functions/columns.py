"""Column expressions with the exact semantics the operators need.

Each helper returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored (36 h is 1 day, -12 h is -1).

    Works on the microsecond difference, so it does not depend on the session
    time zone or on calendar midnights.
    """
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairwise-complete rows, NULL instead of an error.

    ``regr_*`` aggregates skip rows where either side is NULL; a constant side
    or fewer than two rows gives a zero denominator and therefore NULL.
    """
    x, y = col_(x).cast("double"), col_(y).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def contains_literal(c: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; NULL counts as false."""
    return F.coalesce(F.instr(col_(c), text) > 0, F.lit(False)) if text else col_(c).isNotNull()


def bin_by_edges(c: str | Column, edges: Sequence[float | None], labels: Sequence) -> Column:
    """Right-closed bins with the first bin including the minimum.

    ``edges`` holds len(labels) + 1 ascending values.  A value takes the lowest
    bin whose upper edge it does not exceed, so coinciding edges resolve to the
    lowest bin.  NULL stays NULL.
    """
    c = col_(c)
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    if edges[0] is None:
        return F.when(F.lit(False), F.lit(labels[0]))  # NULL of the labels' type
    expr = None
    for upper, label in zip(edges[1:], labels):
        cond = c <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def scale_min_max(c: str | Column, lo: Column | float, hi: Column | float) -> Column:
    """(x - min) / (max - min), 0 for a constant column, NULL kept."""
    c = col_(c).cast("double")
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(c - lo_c, hi_c - lo_c), F.lit(0.0)))


def nan_to_null(c: str | Column) -> Column:
    """Normalise NaN to NULL so comparisons and clipping treat both alike."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    return F.bround(col_(c), scale)


def regex_map(c: str | Column, mapping: Sequence[tuple[str, str]], default=None) -> Column:
    """Recode by the first matching regular expression, in the given order."""
    c = col_(c)
    expr = None
    for pattern, label in mapping:
        cond = c.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def case_map(c: str | Column, mapping: dict, default=None) -> Column:
    """CASE on values; NULL and unmapped values take ``default``."""
    c = col_(c)
    expr = None
    for value, label in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def split_once(c: str | Column, sep: str) -> tuple[Column, Column]:
    """Prefix and remainder at the first occurrence of a literal separator."""
    c = col_(c)
    pos = F.instr(c, sep)
    prefix = F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(c)
    rest = F.when(pos > 0, c.substr(pos + len(sep), F.length(c)))
    return prefix, rest
