"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task. ``with_ordered`` instead splits large groups into slices,
evaluates the window per slice, and adjusts the results with a carry value from the group's other slices::

    with_ordered(transfers, ["account_id"], ["operation_id"], n=row_number(), balance=running_sum("amt", WIDE))

The rows are shuffled once. The carry table has at most two rows per slice boundary and is broadcast.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.slices import (
    IN_LARGE_GROUP,
    SAMPLES_PER_SLICE,
    SLICE_ID,
    SORT_KEY,
    split_into_slices,
)
from tallyhouse.session import WINDOW_SLICE_ROWS
from tallyhouse.sources.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_SALT_BUCKETS = 256


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into per-slice and cross-slice steps.

    ``within`` evaluates the function inside a slice. ``summary`` aggregates a slice, or its last ``tail`` rows.
    ``across`` derives each slice's carry value from the group's summaries, and ``correct`` applies that value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    correct: Callable[[Column, Column, WindowSpec], Column]
    tail: int = 0


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=count("*"),
        across=lambda counts, group_window: F.sum(counts).over(
            group_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        correct=lambda local, carry, _: local + coalesce(carry, lit(0)),
    )


def running_sum(
    value: Column | str, result_type: DataType | str = "long"
) -> WindowMeasure:
    """Compute the group's cumulative sum through the current row. ``value`` must be non-null."""
    return _sum_measure(
        value,
        result_type,
        _RUNNING_FRAME,
        lambda sums, group_window: F.sum(sums).over(
            group_window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def group_sum(
    value: Column | str, result_type: DataType | str = "long"
) -> WindowMeasure:
    """Compute the sum over the whole group. ``value`` must be non-null."""

    def sum_other_slices(sums: Column, group_window: WindowSpec) -> Column:
        return (
            F.sum(sums).over(group_window.rowsBetween(*_FULL_FRAME)).cast(result_type)
            - sums
        )

    return _sum_measure(value, result_type, _FULL_FRAME, sum_other_slices)


def _sum_measure(
    value: Column | str,
    result_type: DataType | str,
    frame: tuple[int, int],
    across: Callable[[Column, WindowSpec], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: F.sum(value)
        .over(window.rowsBetween(*frame))
        .cast(result_type),
        summary=F.sum(value).cast(result_type),
        across=across,
        correct=lambda local, carry, _: (
            local + coalesce(carry, lit(0)).cast(result_type)
        ).cast(result_type),
    )


def last_non_null_before(value: Column | str) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=max_by(value, when(isnotnull(value), col(SORT_KEY))),
        across=lambda last_values, group_window: last(
            last_values, ignorenulls=True
        ).over(group_window.rowsBetween(*_PRECEDING_FRAME)),
        correct=lambda local, carry, _: coalesce(local, carry),
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Compute the maximum over the preceding rows, or null for the group's first row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=F.max(value),
        across=lambda max_values, group_window: F.max(max_values).over(
            group_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        correct=lambda local, carry, _: greatest(local, carry),
    )


def lag(column: str, offset: int = 1) -> WindowMeasure:
    """Get the column's value ``offset`` rows before the current row."""
    if not 1 <= offset <= SAMPLES_PER_SLICE:
        raise ValueError(
            f"offset must lie between 1 and {SAMPLES_PER_SLICE}, not {offset}"
        )

    def apply_carry(local: Column, previous_tail: Column, window: WindowSpec) -> Column:
        row_num = F.row_number().over(window)
        return when(row_num > offset, local).otherwise(
            get(previous_tail, offset - row_num)
        )

    return WindowMeasure(
        within=lambda window: F.lag(column, offset).over(window),
        summary=sort_array(collect_list(struct(SORT_KEY, column)), asc=False)[column],
        across=lambda tails, group_window: F.lag(tails).over(group_window),
        correct=apply_carry,
        tail=offset,
    )


def with_ordered(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure. ``order`` is ascending and must be unique per group. Null keys form their own group."""
    slices = split_into_slices(rows, by, order, WINDOW_SLICE_ROWS.of(rows.sparkSession))
    if not slices.cut_count:
        group_window = Window.partitionBy(*by).orderBy(*order)
        return rows.withColumns(
            {name: measure.within(group_window) for name, measure in measures.items()}
        )

    window = Window.partitionBy(*by, SLICE_ID).orderBy(*order)
    carry_df = _compute_slice_carries(slices.rows.filter(IN_LARGE_GROUP), by, measures)
    measure_cols = {
        name: m.correct(m.within(window), col(_carry_column_name(name)), window)
        for name, m in measures.items()
    }
    joined_df = _join_per_slice(slices.rows, carry_df, [*by, SLICE_ID])
    return joined_df.withColumns(measure_cols).drop(
        SLICE_ID, IN_LARGE_GROUP, SORT_KEY, *map(_carry_column_name, measures)
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in column ``place``.

    Spark applies the limit to each input partition before the shuffle, which keeps large groups cheap,
    but only while ``n`` is within the session's window group limit threshold.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(rows.sparkSession.conf.get(config_key)):
        warnings.warn(
            f"whole groups will be shuffled unless {config_key} is raised to {n}",
            stacklevel=2,
        )
    ranked_df = rows.withColumn(
        place, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col(place) <= n)


def rows_with_max(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the rows with the maximum ``value`` in each group, including ties.

    The number of ties is unbounded, so rows are ranked within salted buckets of their group, and only
    each bucket's top-ranked rows are compared with each other.
    """
    salt = pmod(xxhash64(*rows.columns), lit(_SALT_BUCKETS))
    rank = F.rank().over(Window.partitionBy(*by, salt).orderBy(desc(value)))
    candidates = materialize(
        rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
    )
    return lookup_join(
        candidates,
        candidates.groupBy(*by).agg(F.max(value).alias(value)),
        [*by, value],
        "left_semi",
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_slice_carries(
    large_groups_df: DataFrame, by: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    slice_keys = [*by, SLICE_ID]
    slice_aggs = [
        m.summary.alias(_carry_column_name(name))
        for name, m in measures.items()
        if not m.tail
    ]
    tail_aggs = [
        m.summary.alias(_carry_column_name(name))
        for name, m in measures.items()
        if m.tail
    ]
    summaries = large_groups_df.groupBy(*slice_keys).agg(
        count("*").alias("_rows"), *slice_aggs
    )
    if tail_aggs:
        tail_size = max(measure.tail for measure in measures.values())
        tail_df = top_n_per_group(
            large_groups_df, slice_keys, [desc(SORT_KEY)], tail_size, "_from_end"
        )
        summaries = _join_per_slice(
            summaries, tail_df.groupBy(*slice_keys).agg(*tail_aggs), slice_keys
        )
    group_window = Window.partitionBy(*by).orderBy(SLICE_ID)
    carry_cols = [
        m.across(col(_carry_column_name(name)), group_window).alias(
            _carry_column_name(name)
        )
        for name, m in measures.items()
    ]
    return summaries.select(*slice_keys, *carry_cols)


def _join_per_slice(
    rows: DataFrame, per_slice_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a table with one row per slice of the large groups (at most ``2 * MAX_CUTS`` rows)."""
    key_aliases = {key: f"_of_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        broadcast(per_slice_df.withColumnsRenamed(key_aliases)), join_conditions, "left"
    ).drop(*key_aliases.values())
