"""Merge duplicate accounts, since admission and settlement expect one account per client and currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tallyhouse.functions.money import total
from tallyhouse.model import ACCOUNTS, MONEY, SPOT_ORDERS, TRANSFERS
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.books import Books, Ledger, Source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Append, Changes, Replace

# Tables recording the surviving_id of each merged account, and the duplicate groups that cannot currently be merged.
ACCOUNT_MERGES = "account_merges"
REFUSED_MERGES = "refused_merges"

_MERGE_KEYS = ["client_id", "currency_id"]
_BALANCE_COLUMNS = ("balance_amt", "frozen_balance_amt")
_REFERENCING_TABLES = {"transfer_count": TRANSFERS, "order_count": SPOT_ORDERS}


def merge_duplicate_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge accounts per client and currency into the lowest ``account_id``, moving balances, transfers and orders.

    A group is refused if its total free or frozen balance would be negative or overflow the money type.
    Returns every account, including merged ones, with its ``outcome`` and post-merge balances and reference counts.
    """
    books = Ledger(spark, source, output).run(merge_accounts)
    merges = books.table(ACCOUNT_MERGES)
    survivors = merges.select(
        col("surviving_id").alias("account_id"), lit("survivor").alias("survived")
    ).distinct()
    refused = books.table(REFUSED_MERGES).select(
        *_MERGE_KEYS, lit("refused").alias("refused")
    )
    accounts = lookup_join(books.accounts, refused, _MERGE_KEYS, "left").join(
        survivors, "account_id", "left"
    )
    for count_col, table in _REFERENCING_TABLES.items():
        reference_counts = (
            books.table(table.name)
            .groupBy("account_id")
            .agg(count("*").alias(count_col))
        )
        accounts = accounts.join(reference_counts, "account_id", "left")
    remaining = accounts.fillna(0, list(_REFERENCING_TABLES)).select(
        "account_id",
        coalesce("refused", "survived", lit("untouched")).alias("outcome"),
        col("account_id").alias("surviving_id"),
        *_BALANCE_COLUMNS,
        *_REFERENCING_TABLES,
    )
    return union_all(
        [remaining, merges.withColumn("outcome", lit("merged"))], fill=True
    )


def merge_accounts(books: Books) -> Changes:
    """Ledger step: merge duplicate groups with valid total balances. If there are none, no stored table is written."""
    balance_sums = [total(F.sum(name)).alias(name) for name in _BALANCE_COLUMNS]
    account_groups = books.accounts.dropna(subset=_MERGE_KEYS).groupBy(_MERGE_KEYS)
    account_groups = account_groups.agg(
        F.min("account_id").alias("surviving_id"),
        count("*").alias("accounts"),
        *balance_sums,
    )
    duplicate_groups = materialize(account_groups.filter("accounts > 1"))
    is_mergeable = _is_valid_balance(_BALANCE_COLUMNS[0]) & _is_valid_balance(
        _BALANCE_COLUMNS[1]
    )
    group_members = lookup_join(
        books.accounts,
        duplicate_groups.filter(is_mergeable).select(*_MERGE_KEYS, "surviving_id"),
        _MERGE_KEYS,
    )
    merges = materialize(
        group_members.filter("account_id != surviving_id").select(
            "account_id", "surviving_id"
        )
    )
    changes = {
        ACCOUNT_MERGES: Append(merges),
        REFUSED_MERGES: Replace(
            duplicate_groups.filter(~is_mergeable).drop("surviving_id")
        ),
    }
    if merges.isEmpty():
        return changes

    totals = duplicate_groups.filter(is_mergeable).select(
        col("surviving_id").alias("account_id"),
        struct(*_BALANCE_COLUMNS).alias("totals"),
    )
    accounts = books.accounts.join(merges, "account_id", "left_anti").join(
        totals, "account_id", "left"
    )
    balances = {
        name: coalesce(col("totals")[name].cast(MONEY), name)
        for name in _BALANCE_COLUMNS
    }
    changes[ACCOUNTS.name] = Replace(
        accounts.withColumns(balances).select(ACCOUNTS.columns)
    )
    for table in _REFERENCING_TABLES.values():
        child_rows = lookup_join(books.table(table.name), merges, "account_id", "left")
        remapped_rows = child_rows.withColumn(
            "account_id", coalesce("surviving_id", "account_id")
        )
        changes[table.name] = Replace(remapped_rows.select(table.columns))
    return changes


def _is_valid_balance(amount_col: str) -> Column:
    return (col(amount_col) >= 0) & col(amount_col).try_cast(MONEY).isNotNull()
