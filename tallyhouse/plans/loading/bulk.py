"""Bulk table loads and exports."""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.model import ACCOUNTS, MISSING, STORED_TABLES, TABLES, Table
from tallyhouse.operators.constraints import ParentLoader, find_rejected_keys
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.delimited import RAW_RECORD, read_csv
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import Changes, Replace, Store


def bulk_load_books(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the nine stored tables from exported files, enforcing primary keys, validation rules and foreign keys.

    Parent tables are loaded first, so rejecting a row also rejects the rows that reference it.
    Rejected rows are quarantined with a reason. Tables already in the output are skipped,
    so an interrupted load can resume. Returns each table's row counts and next available id.
    """
    books = open_books(spark, source)
    store = Store(spark, output)
    dependencies = TopologicalSorter(
        {table.name: [fk.parent for fk in table.links] for table in STORED_TABLES}
    )
    dependencies.prepare()
    while ready := dependencies.get_ready():
        if pending_tables := [TABLES[name] for name in ready if name not in store]:
            with scratch_scope(spark):
                table_changes = run_concurrently(
                    spark,
                    lambda table: _load(books.table(table.name), table, store.read),
                    pending_tables,
                )
                store.commit(
                    {
                        name: change
                        for changes in table_changes
                        for name, change in changes.items()
                    }
                )
        dependencies.done(*ready)
    return union_all(_table_load_counts(table, books, store) for table in STORED_TABLES)


def load_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "traders",
) -> DataFrame:
    """Load CSV files into a typed table and return it. Malformed records are quarantined as raw text."""
    table_def = TABLES[table]
    store = Store(spark, output)
    with scratch_scope(spark):
        records = materialize(read_csv(spark, source, table_def))
        is_malformed = col(RAW_RECORD).isNotNull()
        store.commit(
            {
                table: Replace(records.filter(~is_malformed).drop(RAW_RECORD)),
                f"{table}_malformed": Replace(
                    records.filter(is_malformed).select(RAW_RECORD)
                ),
            }
        )
    return store.read(table)


def export_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the account table as a plain Parquet directory, unmasked and with its stored types, and read it back."""
    return Exports(spark, output).write(
        ACCOUNTS.name, open_books(spark, source).accounts
    )


def _load(df: DataFrame, table: Table, load_parent: ParentLoader) -> Changes:
    """Build the changes that load valid rows and quarantine the rest.

    Validation shuffles only primary and foreign keys. Full rows are then filtered by the small set of rejected keys.
    """
    rejected_keys = materialize(find_rejected_keys(df, table, load_parent))
    has_key = col(table.key).isNotNull()
    null_key_rows = df.filter(~has_key).withColumn("reason", lit(MISSING))
    return {
        table.name: Replace(
            lookup_join(df.filter(has_key), rejected_keys, table.key, "left_anti")
        ),
        table.quarantine: Replace(
            lookup_join(df, rejected_keys, table.key).unionByName(null_key_rows)
        ),
    }


def _table_load_counts(table: Table, books: Books, store: Store) -> DataFrame:
    has_null_fk = reduce(or_, [col(fk.name).isNull() for fk in table.links], lit(False))
    loaded_rows = store.read(table.name).select(
        col(table.key).alias("loaded"), has_null_fk.alias("has_null_link")
    )
    source_rows = books.table(table.name).select(lit(True).alias("read"))
    rejected_rows = store.read(table.quarantine).select(lit(True).alias("rejected"))
    return union_all([source_rows, loaded_rows, rejected_rows], fill=True).agg(
        lit(table.name).alias("table_name"),
        *(
            count(stage).alias(f"rows_{stage}")
            for stage in ("read", "loaded", "rejected")
        ),
        count_if("has_null_link").alias("rows_with_null_link"),
        (coalesce(F.max("loaded"), lit(0)) + 1).alias("next_id"),
    )
