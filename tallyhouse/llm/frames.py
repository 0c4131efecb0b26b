"""Shared DataFrame helpers for join keys, result columns and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of the values. Only the last value may contain colons."""
    concatenated = concat_ws(
        ":", *(coalesce(value.cast("string"), lit("")) for value in values)
    )
    return substring(unhex(sha2(concatenated, 256)), 1, 16)


def text_key() -> Column:
    """Return a hash of ``text`` as a join key. Unlike an id, it is never null or shared by different texts."""
    return digest(col("text")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it is not a suffix of any existing column name."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "_result")
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def left_join_by_key(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``key``. Its value columns replace any of the same name."""
    key_col = unique_column_name(df, "_key")
    match_col = unique_column_name(df, "_found")
    packed = lookup_df.select(
        col("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined = lookup_join(df.withColumn(key_col, key), packed, key_col, "left")
    return with_struct_fields(joined, col(match_col)).drop(key_col, match_col)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes shuffle files after each step is written, and intermediate tables on exit.

    Yields a function that writes a single result to a location that outlives the scope.
    """
    result_path = new_scratch_path(spark)

    def save_result(df: DataFrame) -> DataFrame:
        df.write.parquet(result_path)
        return spark.read.schema(df.schema).parquet(result_path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            yield save_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
