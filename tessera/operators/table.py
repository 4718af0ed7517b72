"""Small table helpers whose semantics differ from a bare Spark call:
column slicing by label or position, NULL-keeping negated membership,
cleaned column names, ordered head and tail, positional slices, stacking by
name, labelled versus to-score rows, conditional assignment and array argmax.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_columns(spark: SparkSession, mapping: dict[str, Sequence], schema: str | None = None) -> DataFrame:
    """A table from equal-length lists, one per column."""
    lengths = {len(v) for v in mapping.values()}
    if len(lengths) > 1:
        raise ValueError("all columns need the same length")
    rows = list(zip(*mapping.values()))
    return spark.createDataFrame(rows, schema or list(mapping))


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def slice_columns(df: DataFrame, start: str | int | None, stop: str | int | None) -> DataFrame:
    """Columns from ``start`` to ``stop``: labels are inclusive at both ends,
    positions are half-open, as with label and position slicing of frames."""
    cols = df.columns
    if isinstance(start, str) or isinstance(stop, str):
        lo = cols.index(start) if start is not None else 0
        hi = cols.index(stop) + 1 if stop is not None else len(cols)
    else:
        lo, hi = start or 0, stop if stop is not None else len(cols)
    return df.select(*cols[lo:hi])


def select_like(df: DataFrame, fragment: str, kind: str | None = None) -> DataFrame:
    """Columns whose name contains ``fragment``; ``kind`` 'continuous' keeps
    floating columns, 'discrete' integer ones."""
    fields = [f for f in df.schema.fields if fragment in f.name]
    if kind == "continuous":
        fields = [f for f in fields if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType))]
    elif kind == "discrete":
        fields = [f for f in fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    return df.select(*[f.name for f in fields])


def filter_in(df: DataFrame, col: str, values: Sequence, negate: bool = False) -> DataFrame:
    """Membership filter; the negated form keeps NULL rows (NOT IN would drop them)."""
    member = F.col(col).isin(list(values))
    return df.where(~member | F.col(col).isNull()) if negate else df.where(member)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop("any", subset=list(subset) if subset else None)


def split_labeled(df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a label, rows to be scored)."""
    return df.where(F.col(target).isNotNull()), df.where(F.col(target).isNull())


def update_where(df: DataFrame, predicate: Column, col: str, value) -> DataFrame:
    return df.withColumn(col, F.when(predicate, F.lit(value)).otherwise(F.col(col)))


def clean_column_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename by ``mapping``, then strip characters outside [A-Za-z0-9_];
    two columns ending with the same name is an error."""
    mapping = mapping or {}
    names = [re.sub(r"[^A-Za-z0-9_]", "", mapping.get(c, c)) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"cleaned column names collide: {names}")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])


def sort(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Multi-key sort with mixed directions, NULLs last."""
    asc = [ascending] * len(keys) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, asc)])


def head(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """First n rows in an explicit order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def tail(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Last n rows in an explicit order, returned in that order."""
    rev = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)
    return rev.orderBy(*order_by)


def slice_rows(df: DataFrame, start: int, stop: int, order_by: Sequence[str]) -> DataFrame:
    """Half-open positional slice [start, stop) in an explicit order."""
    return df.orderBy(*order_by).offset(start).limit(max(stop - start, 0))


def append(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def anti_join(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``a`` without a partner in ``b``; rows with a NULL key have none and stay."""
    return a.join(b.select(*on).distinct(), list(on), "left_anti")


def intersect_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def except_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def argmax(arr: str | Column) -> Column:
    """0-based index of the first maximum of an array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def unpivot(df: DataFrame, ids: Sequence[str], var_name: str = "column", value_name: str = "value") -> DataFrame:
    values = [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), values, var_name, value_name)


def argmin_rows(df: DataFrame, keys: Sequence[str], col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The whole row holding each group's minimum of ``col`` (ties by
    ``tiebreak``); NULL keys form a group, and a group with a NULL ``col``
    yields no row.  ``min`` of a struct combines map-side, so a very large
    group does not load one task."""
    rest = [c for c in df.columns if c not in keys]
    order = [col, *tiebreak] + [c for c in rest if c not in (col, *tiebreak)]
    g = df.groupBy(*keys).agg(F.count_if(F.col(col).isNull()).alias("_nulls"),
                              F.min(F.struct(*order)).alias("_row"))
    return g.where("_nulls = 0").select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
