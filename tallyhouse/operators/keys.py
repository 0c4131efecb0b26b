"""Bigint key helpers: duplicate detection, and sequential surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.key_sets import KeySet, bitmap_agg, bitmap_bucket
from tallyhouse.operators.ordered import running_sum, with_ordered
from tallyhouse.session import WINDOW_SLICE_ROWS
from tallyhouse.sources.scratch import materialize

# Maximum number of id blocks whose row counts are collected and broadcast.
MAX_BLOCKS = 65_536


def max_key(table: DataFrame, key: str) -> Column:
    """Return the table's maximum key, or 0 if it is empty, as a scalar subquery."""
    return table.agg(coalesce(F.max(key), lit(0))).scalar()


def find_duplicate_keys(
    rows: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicate values of ``key`` in each ``within`` group, with their ``count``. Keys must be non-null.

    Keys are mostly consecutive, so each bucket of 64 is first aggregated into a bitmap. Per-key counts
    are then computed only for buckets with more rows than set bits.
    """
    bucketed_df = rows.select(*within, key, bitmap_bucket(key))
    distinct_count = bit_count(bitmap_agg(key))
    bucket_flags = bucketed_df.groupBy("_run", *within).agg(
        (F.count("*") > distinct_count).alias("_repeats")
    )
    candidates = lookup_join(
        bucketed_df,
        materialize(bucket_flags.filter("_repeats")),
        ["_run", *within],
        "left_semi",
    )
    return candidates.groupBy(*within, key).count().filter(col("count") > 1)


def split_by_key_uniqueness(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique key, which need no grouping, and those with a duplicate or null key."""
    keyed_df = rows.filter(isnotnull(key))
    duplicate_keys = KeySet.of(find_duplicate_keys(keyed_df, key), key)
    return duplicate_keys.drop(keyed_df, key), duplicate_keys.keep(keyed_df, key).union(
        rows.filter(isnull(key))
    )


def with_surrogate_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    order: Sequence[str],
    only: Column | None = None,
) -> DataFrame:
    """Assign gapless surrogate keys to column ``key`` in the given order, starting after the table's maximum key.

    ``order`` must start with a bigint id shared by at most a few rows. Rows where ``only`` is false get a null key
    and do not advance the sequence.
    """
    needs_key = lit(True) if only is None else only
    numbered_df = _with_running_count(rows, order, needs_key, key)
    return numbered_df.withColumn(key, when(needs_key, max_key(table, key) + col(key)))


def _with_running_count(
    rows: DataFrame, order: Sequence[str], condition: Column, name: str
) -> DataFrame:
    """Add a running count of the rows matching ``condition``.

    Counts within fixed-width id blocks, which bounds the window partition size, then adds the preceding blocks' total.
    If the ids span too many blocks, falls back to sample-based slicing, which takes two more passes.
    """
    spark = rows.sparkSession
    increment = condition.cast("int")
    with_block_df = rows.withColumn(
        "_block", shiftright(order[0], WINDOW_SLICE_ROWS.of(spark).bit_length() - 1)
    )
    block_counts = sorted(
        with_block_df.groupBy("_block").agg(F.sum(increment)).take(MAX_BLOCKS + 1)
    )
    if len(block_counts) > MAX_BLOCKS:
        return with_ordered(rows, [], order, **{name: running_sum(increment)})

    block_ids = [block_id for block_id, _ in block_counts]
    offsets = [0, *accumulate(count for _, count in block_counts)][:-1]
    offset_table = pa.table(
        {
            "_block": pa.array(block_ids, pa.int64()),
            "_before": pa.array(offsets, pa.int64()),
        }
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = with_block_df.join(
        broadcast(spark.createDataFrame(offset_table)), "_block"
    )
    return joined_df.withColumn(
        name, col("_before") + F.sum(increment).over(window)
    ).drop("_block", "_before")
