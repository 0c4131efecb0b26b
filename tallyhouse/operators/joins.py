"""Join and union helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence


def lookup_join(
    facts: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join from ``facts`` to ``lookup_df`` that tolerates skewed join keys.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions across
    tasks. That skew optimization only applies when both inputs come directly from a shuffle and no later
    step relies on the join's partitioning, which rules out a table just grouped by the key, or consecutive
    joins on the same key. Joining on a temporary copy of the key, then dropping it, meets both conditions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # The optimizer tracks partitioning through a plain alias, but not through greatest(key, key).
    key_copies = {f"_copy_of_{key}": greatest(key, key) for key in join_keys}
    return (
        facts.withColumns(key_copies)
        .join(lookup_df.withColumns(key_copies).drop(*join_keys), list(key_copies), how)
        .drop(*key_copies)
    )


def union_all(dfs: Iterable[DataFrame], *, fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill``, missing columns are allowed and filled with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill), dfs)


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = 4096) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``. Copies are generated in chunks, spread across tasks."""
    chunks = df.withColumn(
        "_left", explode(sequence(count_col, lit(1), lit(-chunk_rows)))
    )
    copy_index = explode(sequence(lit(1), least("_left", lit(chunk_rows))))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_left", copy_index)
        .drop("_left", count_col)
    )
