"""Exact quantiles that, unlike Spark's ``percentile``, do not collect a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tallyhouse.operators.ordered import group_sum, running_sum, with_ordered


def exact_quantiles(
    frequencies: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles, with one row per group and one column per entry in ``probabilities``.

    ``frequencies`` has one row per group and distinct value, with the number of occurrences in ``count``.
    """
    cumulative_df = with_ordered(
        frequencies,
        by,
        [value_col],
        _through=running_sum("count"),
        _size=group_sum("count"),
    )

    def value_at(index: Column) -> Column:
        contains_index = (col("_through") - col("count") <= index) & (
            index < col("_through")
        )
        return F.max(when(contains_index, col(value_col))).cast("double")

    def quantile(probability: float) -> Column:
        index = (col("_size") - 1) * probability
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return cumulative_df.groupBy(*by).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
