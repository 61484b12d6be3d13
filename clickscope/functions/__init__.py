"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from clickscope.functions.columns import (
    argmin_index,
    jaccard,
    split_genres,
    squared_distance,
    strict_date,
    strict_timestamp_ntz,
    uniform_hash,
)

__all__ = [
    "argmin_index",
    "jaccard",
    "split_genres",
    "squared_distance",
    "strict_date",
    "strict_timestamp_ntz",
    "uniform_hash",
]
