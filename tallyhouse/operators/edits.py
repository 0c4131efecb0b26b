"""Row updates and deletes, expressed as transformations that return the table's new state."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.operators.joins import union_all


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows matching ``condition``. Rows where it is null are left unchanged."""
    updates = {
        name: value.cast(df.schema[name].dataType) for name, value in values.items()
    }
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows matching ``condition``. Rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def with_in_use_flag(
    df: DataFrame, key: str, foreign_key_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Add ``in_use``, which is true if the row's key appears in any of the single-column ``foreign_key_dfs``."""
    referenced_keys = (
        union_all(fk_df.toDF(key) for fk_df in foreign_key_dfs)
        .distinct()
        .withColumn("in_use", lit(True))
    )
    return df.join(referenced_keys, key, "left").fillna({"in_use": False})
