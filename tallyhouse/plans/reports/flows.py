"""Account cash flow reports. Identical transfers with different IDs are not deduplicated, and amounts keep their sign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tallyhouse.functions.money import WIDE_DECIMAL, total, to_wide_decimal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running_sum, with_ordered
from tallyhouse.plans.movements import (
    ENTRY_KINDS,
    credit_entries,
    freeze_entries,
    transfers_with_running_totals,
    transfer_entries,
    transfer_totals,
    transfers_per_account,
)
from tallyhouse.plans.terms import with_currency, with_owner
from tallyhouse.sources.books import Source, open_books
from tallyhouse.sources.scratch import materialize


def net_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return total deposits, withdrawals and net inflow for each account that has a transfer."""
    amounts = [
        total(name).alias(name)
        for name in ("deposited_amt", "withdrawn_amt", "net_amt")
    ]
    return transfers_per_account(open_books(spark, source)).select(
        "account_id", "transfer_count", *amounts
    )


def running_transfer_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's running balance over its transfers in arrival order, starting at 0 and excluding trading."""
    running_totals = transfers_with_running_totals(open_books(spark, source))
    return running_totals.select(
        "operation_id",
        "account_id",
        "signed_amt",
        total("running_amt").alias("running_amt"),
    )


def daily_currency_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily deposits, withdrawals, cumulative net inflow and distinct account count per currency."""
    books = open_books(spark, source)
    per_account = books.transfers.groupBy(
        "account_id", to_date("operation_dttm").alias("flow_date")
    )
    per_account = with_owner(per_account.agg(*transfer_totals()), books)
    daily = (
        with_currency(
            per_account, books, "account_currency_id", currency_cd="currency_cd"
        )
        .groupBy("currency_cd", "flow_date")
        .agg(
            F.sum("transfer_count").alias("transfer_count"),
            count("*").alias("account_count"),
            total(F.sum("deposited_amt")).alias("deposited_amt"),
            total(F.sum("withdrawn_amt")).alias("withdrawn_amt"),
        )
    )
    currency_window = Window.partitionBy("currency_cd").orderBy("flow_date")
    net_inflow = to_wide_decimal("deposited_amt") - to_wide_decimal("withdrawn_amt")
    return daily.withColumn(
        "cumulative_net_amt", total(F.sum(net_inflow).over(currency_window))
    )


def account_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return all entries affecting each account's free balance, with a chronological running total starting at 0."""
    books = open_books(spark, source)
    transfers = transfer_entries(books).filter(col("account_id").isNotNull())
    # Unknown accounts are rare, so an anti-join on them avoids shuffling the transfers to join against all accounts.
    unknown_accounts = materialize(
        transfers.select("account_id")
        .distinct()
        .join(books.accounts, "account_id", "left_anti")
    )
    trading_entries = materialize(
        freeze_entries(books).unionByName(credit_entries(books))
    )
    entries = lookup_join(
        transfers, unknown_accounts, "account_id", "left_anti"
    ).unionByName(trading_entries)
    sort_keys = ["entry_dttm", "kind", "source_id"]
    return with_ordered(
        entries,
        ["account_id"],
        sort_keys,
        running_amt=running_sum("entry_amt", WIDE_DECIMAL),
    ).select(
        lit(list(ENTRY_KINDS))[col("kind")].alias("entry_kind"),
        "source_id",
        "account_id",
        "entry_dttm",
        total("entry_amt").alias("entry_amt"),
        total("running_amt").alias("running_amt"),
    )
