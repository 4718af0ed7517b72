"""Column expressions shared by the operators (all JVM-side, no Python UDF)."""

from tessera.functions.columns import (
    bin_by_edges,
    contains_literal,
    elapsed_days,
    safe_corr,
    scale_min_max,
)

__all__ = ["bin_by_edges", "contains_literal", "elapsed_days", "safe_corr", "scale_min_max"]
