"""Insert, update and delete operations that preserve table constraints and referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.model import ACCOUNTS, FEE_RATES, MISSING, STORED_TABLES, Table
from tallyhouse.operators.constraints import find_rejected_keys
from tallyhouse.operators.edits import delete_where, update_where, with_in_use_flag
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.keys import max_key
from tallyhouse.sources.books import Books, Ledger, Source
from tallyhouse.sources.store import Append, Changes, Replace


def with_references(df: DataFrame, table: Table, books: Books) -> DataFrame:
    """Add an ``in_use`` flag marking the rows referenced by a foreign key in any stored table."""
    foreign_key_dfs = [
        books.table(child.name).select(foreign_key.name)
        for child in STORED_TABLES
        for foreign_key in child.links
        if foreign_key.parent == table.name
    ]
    return (
        with_in_use_flag(df, table.key, foreign_key_dfs)
        if foreign_key_dfs
        else df.withColumn("in_use", lit(False))
    )


def insert_rows(books: Books, table: Table, new_rows: DataFrame) -> Changes:
    """Ledger step: append rows to a table. Raises ``ValueError`` on a constraint violation or duplicate key."""
    rows_to_validate = (
        books.table(table.name)
        .join(new_rows, table.key, "left_semi")
        .unionByName(new_rows)
    )
    null_keys = new_rows.filter(col(table.key).isNull()).select(
        table.key, lit(MISSING).alias("reason")
    )
    if (
        violation := find_rejected_keys(rows_to_validate, table, books.table)
        .unionByName(null_keys)
        .first()
    ):
        raise ValueError(f"cannot insert into {table.name}: {violation.asDict()}")
    return {table.name: Append(new_rows)}


def insert_tier(books: Books, name: str, fee_rate: float) -> Changes:
    """Ledger step: insert a fee tier with the next available status code."""
    status_code = max_key(books.fee_rates, FEE_RATES.key) + 1
    tier = books.fee_rates.sparkSession.range(1).select(
        status_code, lit(name), lit(float(fee_rate))
    )
    return insert_rows(books, FEE_RATES, tier.toDF(*FEE_RATES.columns))


def reprice_tier(books: Books, name: str, fee_rate: float) -> Changes:
    """Ledger step: update the fee rate of every tier with the given name."""
    return {
        FEE_RATES.name: Replace(
            update_where(
                books.fee_rates, _has_status_name(name), {"fee_rate": lit(fee_rate)}
            )
        )
    }


def delete_tier(books: Books, name: str) -> Changes:
    """Ledger step: delete all tiers with the given name, or none if a client status references any of them."""
    tiers = with_references(books.fee_rates, FEE_RATES, books)
    is_referenced = (
        tiers.filter(_has_status_name(name) & col("in_use"))
        .agg(count("*") > 0)
        .scalar()
    )
    return {
        FEE_RATES.name: Replace(
            delete_where(books.fee_rates, _has_status_name(name) & ~is_referenced)
        )
    }


def delete_empty_accounts(books: Books) -> Changes:
    """Ledger step: delete unreferenced accounts whose free and frozen balances are both zero."""
    is_unused = (
        (col("balance_amt") == 0) & (col("frozen_balance_amt") == 0) & ~col("in_use")
    )
    accounts = with_references(books.accounts, ACCOUNTS, books)
    return {
        ACCOUNTS.name: Replace(
            delete_where(accounts, is_unused).select(ACCOUNTS.columns)
        )
    }


def fee_tier_maintenance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    name: str = "PLATINUM",
    first_rate: float = 0.01,
    second_rate: float = 0.02,
) -> DataFrame:
    """Insert, update and delete a fee tier, committing a new version of the fee rates table at each step.

    Returns a full snapshot of the table after each step, numbered by ``step_no``.
    """
    ledger = Ledger(spark, source, output)
    steps = (
        partial(insert_tier, name=name, fee_rate=first_rate),
        partial(reprice_tier, name=name, fee_rate=second_rate),
        partial(delete_tier, name=name),
    )
    return union_all(
        ledger.run(step).fee_rates.select(lit(n).alias("step_no"), "*")
        for n, step in enumerate(steps, 1)
    )


def delete_unused_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete empty accounts not referenced by any transfer or order, and return the remaining accounts."""
    return Ledger(spark, source, output).run(delete_empty_accounts).accounts


def _has_status_name(name: str) -> Column:
    return col("status_nm") == name
