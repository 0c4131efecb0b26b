"""Duplicate key and referential integrity audits for stored tables and feeds.

Each audit tags keys with a check index and unions them, so that all tables share one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.model import ACCOUNTS, TABLES, Feed
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.plans.loading.intake import deduplicate_feed
from tallyhouse.sources.books import Source, open_books

_FOREIGN_KEYS = [(table, fk) for table in TABLES.values() for fk in table.links]
_PARENT_TABLES = sorted({fk.parent for _, fk in _FOREIGN_KEYS})


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate primary keys, redelivered feed rows, and multiple accounts for one client and currency."""
    books = open_books(spark, source)
    keys = union_all(
        books.table(table.name)
        .select(lit(i).alias("check"), col(table.key).alias("key"))
        .dropna()
        for i, table in enumerate(TABLES.values())
    )
    duplicate_keys = find_duplicate_keys(keys, "key", ["check"]).select(
        _value_for_check(TABLES),
        _value_for_check(table.key for table in TABLES.values()),
        col("key").cast("string"),
        "count",
    )
    natural_key = ["client_id", "currency_id"]
    duplicate_accounts = (
        books.accounts.dropna(subset=natural_key)
        .groupBy(natural_key)
        .count()
        .filter(col("count") > 1)
    )
    duplicate_accounts = duplicate_accounts.select(
        lit(ACCOUNTS.name),
        lit(",".join(natural_key)),
        concat_ws(",", *natural_key),
        "count",
    )
    return union_all(
        df.toDF("table_name", "key_columns", "key_value", "copies")
        for df in (duplicate_keys, duplicate_accounts)
    )


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned references for each foreign key. Feed rows are deduplicated first."""
    books = open_books(spark, source)
    # Add a zero-count row per foreign key so that empty tables still appear in the report.
    fk_dfs = [
        spark.range(len(_FOREIGN_KEYS)).select(
            col("id").cast("int"), lit(None).cast("long"), lit(0)
        )
    ]
    for table in TABLES.values():
        if foreign_keys := [
            (i, fk) for i, (child, fk) in enumerate(_FOREIGN_KEYS) if child is table
        ]:
            child_df = (
                deduplicate_feed(books, table)
                if isinstance(table, Feed)
                else books.table(table.name)
            )
            fk_structs = [
                struct(lit(i).alias("check"), col(fk.name).alias("value"))
                for i, fk in foreign_keys
            ]
            fk_dfs.append(child_df.select(inline(array(*fk_structs)), lit(1)))
    references = union_all(df.toDF("check", "value", "rows") for df in fk_dfs).groupBy(
        "check", "value"
    )
    references = references.agg(F.sum("rows").alias("rows"))
    references = references.withColumn(
        "parent",
        _value_for_check(_PARENT_TABLES.index(fk.parent) for _, fk in _FOREIGN_KEYS),
    )
    parent_keys = union_all(
        books.table(name)
        .select(lit(i), TABLES[name].key, lit(True))
        .toDF("parent", "value", "known")
        for i, name in enumerate(_PARENT_TABLES)
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & col("known").isNull()
    return (
        references.join(parent_keys, ["value", "parent"], "left")
        .groupBy("check")
        .agg(
            _value_for_check(table.name for table, _ in _FOREIGN_KEYS).alias(
                "child_table"
            ),
            _value_for_check(fk.name for _, fk in _FOREIGN_KEYS).alias("column_name"),
            _value_for_check(fk.parent for _, fk in _FOREIGN_KEYS).alias(
                "parent_table"
            ),
            F.sum("rows").alias("child_rows"),
            F.sum(when(is_null, col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_orphan, col("rows")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .drop("check")
    )


def _value_for_check(values: Iterable[str | int | bool]) -> Column:
    return lit(list(values))[col("check")]
