"""Range partitioning of large ordered groups into evenly sized slices.

A sample identifies the large groups and their slice boundaries. It is hash-based, so retried tasks select the
same rows. Small groups are not split, so a few skewed groups add no overhead for them. Sampling only affects
how the work is partitioned; every row contributes to the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

SLICE_ID = "_slice"
IN_LARGE_GROUP = "_in_long_group"
SORT_KEY = "_sort_key"
_GROUP = "_group"

# Sampled rows per slice. Every slice except the last in its group has at least this many rows.
SAMPLES_PER_SLICE = 16
# Maximum number of slice boundaries. They are sent to every task, so beyond this limit the slices grow instead.
MAX_CUTS = 65_535


@dataclass(frozen=True)
class SlicedRows:
    """Rows with ``SLICE_ID`` (ascending in each group's sort order), ``IN_LARGE_GROUP`` and ``SORT_KEY`` columns."""

    rows: DataFrame
    cut_count: int


def split_into_slices(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], slice_size: int
) -> SlicedRows:
    """Split each group into slices of about ``slice_size`` rows. ``order`` is ascending and must be unique per group.

    Sampling takes a separate pass, so materialize the input first if it is expensive to compute.
    """
    sort_cols = [
        col(column) if isinstance(column, str) else column for column in (*by, *order)
    ]
    sort_key = struct(*(column.alias(f"part{n}") for n, column in enumerate(sort_cols)))
    keyed_df = rows.withColumns(
        {SORT_KEY: sort_key, _GROUP: xxhash64(lit(0), *by), SLICE_ID: lit(0)}
    )
    boundaries, boundaries_per_group = _find_slice_boundaries(
        keyed_df, order, max(1, slice_size // SAMPLES_PER_SLICE)
    )
    boundary_count = sum(boundaries_per_group.values())
    if not boundary_count:
        return SlicedRows(
            keyed_df.drop(_GROUP).withColumn(IN_LARGE_GROUP, lit(False)), 0
        )

    sliced_df = keyed_df.withColumn(
        IN_LARGE_GROUP, isin_integers(_GROUP, boundaries_per_group)
    )
    # A row's slice id is the number of boundaries at or before it. Find it by binary search, one bit per projection.
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_id = col(SLICE_ID) + (1 << bit)
        reaches_boundary = col(IN_LARGE_GROUP) & (
            get(boundaries, candidate_id - 1) <= col(SORT_KEY)
        )
        sliced_df = sliced_df.withColumn(
            SLICE_ID, when(reaches_boundary, candidate_id).otherwise(col(SLICE_ID))
        )
    # The one-row explode blocks predicate pushdown into the search, where a slice id filter would triple in size per bit.
    slice_id = explode(array(SLICE_ID)).alias(SLICE_ID)
    return SlicedRows(
        sliced_df.select(*rows.columns, SORT_KEY, IN_LARGE_GROUP, slice_id),
        boundary_count,
    )


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for thousands of integers, avoiding the JVM call that ``isin`` makes per value."""
    return expr(f"{column} IN ({', '.join(f'{value:d}' for value in values)})")


def _find_slice_boundaries(
    keyed_df: DataFrame, order: Sequence[Column | str], sample_interval: int
) -> tuple[Column | None, dict[int, int]]:
    """Return the ``_boundary_array`` (``None`` if no group needs splitting) and the boundary count per group.

    Both come from one cached sample of one in ``sample_interval`` rows, or fewer if needed to stay within ``MAX_CUTS``.
    """
    sample = (
        keyed_df.filter(pmod(xxhash64(*order), lit(sample_interval)) == 0)
        .select(_GROUP, SORT_KEY)
        .persist()
    )
    try:
        large_groups = (
            sample.groupBy(_GROUP)
            .count()
            .filter(col("count") > SAMPLES_PER_SLICE)
            .take(MAX_CUTS + 1)
        )
        boundaries_per_group = {
            group: (sample_count - 1) // SAMPLES_PER_SLICE
            for group, sample_count in large_groups
        }
        if (limit_ratio := sum(boundaries_per_group.values()) / MAX_CUTS) <= 1:
            return (
                _boundary_array(
                    sample.filter(isin_integers(_GROUP, boundaries_per_group))
                )
                if limit_ratio
                else None
            ), boundaries_per_group
    finally:
        sample.unpersist()
    return _find_slice_boundaries(
        keyed_df, order, sample_interval * math.ceil(limit_ratio)
    )


def _boundary_array(sample: DataFrame) -> Column:
    """Return the sorted array of sort keys at which a new slice starts, as a scalar subquery."""
    row_index = row_number().over(Window.partitionBy(_GROUP).orderBy(SORT_KEY)) - 1
    boundary_df = sample.withColumn(
        "_is_cut", (row_index > 0) & (row_index % SAMPLES_PER_SLICE == 0)
    ).filter("_is_cut")
    return materialize(
        boundary_df.agg(sort_array(collect_list(SORT_KEY)).alias("cuts"))
    ).scalar()
