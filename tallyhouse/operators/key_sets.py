"""Bitmap filtering of a table by a large set of bigint keys, without shuffling the table.

Each **bucket** of 64 consecutive keys is encoded as one 64-bit bitmap. Keys are mostly consecutive, so Spark can
broadcast the bitmaps for tens of millions of keys. Sets too large to broadcast fall back to a regular join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    getbit,
    greatest,
    isnotnull,
    shiftright,
)

from tallyhouse.sources.scratch import is_small, materialize_if_large


def bitmap_bucket(key: str) -> Column:
    return shiftright(key, 6).alias("_run")


def bitmap_agg(key: str) -> Column:
    """Aggregate a bucket's keys into a bitmap with one bit per key."""
    return bit_or(expr(f"shiftleft(1L, int(`{key}` & 63))"))


def build_key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Build one bitmap per bucket of ``key`` values, for use in a ``KeySet``."""
    return df.groupBy(bitmap_bucket(key)).agg(bitmap_agg(key).alias("_bits"))


@dataclass(frozen=True)
class KeySet:
    """A bitmap-encoded set of keys. Null is never a member."""

    runs: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeySet:
        return cls(materialize_if_large(build_key_bitmaps(df, key)))

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the set."""
        return self._join(df, key, "left_semi")

    def drop(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is null or not in the set."""
        return self._join(df, key, "left_anti")

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true if the row's ``key`` is in the set. The set must have no duplicate keys."""
        return (
            self._join(df, key, "left")
            .withColumn(flag_col, isnotnull("_bits"))
            .drop("_run", "_bits")
        )

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        # Join on a copy of the bucket id so Spark can split skewed partitions, as in ``lookup_join``.
        bitmaps = self.runs.select(greatest("_run", "_run").alias("_run"), "_bits")
        is_bit_set = getbit("_bits", col(key).bitwiseAND(63).cast("int")) == 1
        return df.join(bitmaps, (shiftright(key, 6) == col("_run")) & is_bit_set, how)


def prune_for_join(facts: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``lookup_df`` to the keys in ``facts``, which costs a scan of ``facts``. Return a small one as is."""
    return (
        lookup_df if is_small(lookup_df) else KeySet.of(facts, key).keep(lookup_df, key)
    )
