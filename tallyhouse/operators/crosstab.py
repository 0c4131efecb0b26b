"""Operators that pivot rows into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.ordered import top_n_per_group


def pivot_by_position(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Pivot each key's first values, sorted by ``order``, into ``columns`` from left to right, by position alone."""
    ranked_df = top_n_per_group(df, [key], order, len(columns), "_place")
    aggs = [
        F.max(when(col("_place") == n, col(value_col))).alias(name)
        for n, name in enumerate(columns, 1)
    ]
    return ranked_df.groupBy(key).agg(*aggs)


def pivot_by_label(
    df: DataFrame, key: str, label_col: str, value_col: str, columns: Sequence[str]
) -> DataFrame:
    """Pivot on ``label_col``, summing the values per key. Labels not listed in ``columns`` are ignored."""
    aggs = [
        F.sum(when(col(label_col) == name, col(value_col))).alias(name)
        for name in columns
    ]
    return df.groupBy(key).agg(*aggs)
