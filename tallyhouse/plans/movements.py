"""Balance movements reconstructed from history for statements and reconciliations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.money import (
    WIDE_DECIMAL,
    credited_funds,
    required_funds,
    signed_transfer_amount,
    sum_where,
    to_wide_decimal,
)
from tallyhouse.model import ACTIVE, WITHDRAWAL
from tallyhouse.operators.ordered import running_sum, with_ordered
from tallyhouse.plans.terms import (
    orders_ever_in_status,
    sides_with_orders,
    trades_by_settlement,
    with_owner,
    with_sibling_account,
    with_tier_at,
)
from tallyhouse.sources.books import Books

# Entry types that affect a free balance, in the order statements use to break ties within the same second.
ENTRY_KINDS = ("transfer", "freeze", "buy_credit", "sell_credit")
TRANSFER, FREEZE, BUY_CREDIT, SELL_CREDIT = range(len(ENTRY_KINDS))


def transfer_totals() -> list[Column]:
    """Return aggregate expressions for ``transfer_count``, ``deposited_amt`` and ``withdrawn_amt``."""
    is_withdrawal = col("operation_code") == WITHDRAWAL
    return [
        count("*").alias("transfer_count"),
        sum_where(~is_withdrawal, "operation_amt").alias("deposited_amt"),
        sum_where(is_withdrawal, "operation_amt").alias("withdrawn_amt"),
    ]


def transfers_per_account(books: Books) -> DataFrame:
    """Return ``transfer_totals`` and ``net_amt`` for each account that has a transfer."""
    totals = (
        books.transfers.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(*transfer_totals())
    )
    return totals.withColumn("net_amt", col("deposited_amt") - col("withdrawn_amt"))


def transfers_with_running_totals(books: Books) -> DataFrame:
    """Return transfers that have an account, with ``signed_amt`` and a per-account ``running_amt`` by ``operation_id``."""
    transfers = books.transfers.filter(col("account_id").isNotNull()).withColumn(
        "signed_amt", signed_transfer_amount()
    )
    return with_ordered(
        transfers,
        ["account_id"],
        ["operation_id"],
        running_amt=running_sum("signed_amt", WIDE_DECIMAL),
    )


def settled_sides(books: Books) -> DataFrame:
    """Return the sides of settled trades that have a matching order and account."""
    return with_owner(
        sides_with_orders(trades_by_settlement(books, settled=True), books), books
    )


def transfer_entries(books: Books) -> DataFrame:
    """Return transfers as entries with schema ``(kind, source_id, account_id, entry_dttm, entry_amt)``."""
    return _entries(
        books.transfers,
        lit(TRANSFER),
        "operation_id",
        "account_id",
        "operation_dttm",
        signed_transfer_amount(),
    )


def freeze_entries(books: Books) -> DataFrame:
    """Return debit entries for funds frozen at admission, using the fee tier in effect when each order was placed."""
    admitted = with_owner(
        books.spot_orders.join(
            orders_ever_in_status(books, ACTIVE), "order_id", "left_semi"
        ),
        books,
    )
    admitted = with_tier_at(admitted, books, "order_dttm").filter(
        col("fee_share").isNotNull()
    )
    return _entries(
        admitted, lit(FREEZE), "order_id", "account_id", "order_dttm", -required_funds()
    )


def credit_entries(books: Books) -> DataFrame:
    """Return entries for funds credited to sibling accounts at settlement."""
    credited_sides = with_sibling_account(settled_sides(books), books).filter(
        col("sibling_account_id").isNotNull()
    )
    is_buyer = col("as_buyer")
    kind = when(is_buyer, BUY_CREDIT).otherwise(SELL_CREDIT)
    return _entries(
        credited_sides,
        kind,
        "transaction_id",
        "sibling_account_id",
        "transaction_dttm",
        credited_funds(is_buyer),
    )


def _entries(
    df: DataFrame,
    kind: Column,
    source_id_col: str,
    account_id_col: str,
    timestamp_col: str,
    amount: Column,
) -> DataFrame:
    entries = df.select(
        kind, source_id_col, account_id_col, timestamp_col, to_wide_decimal(amount)
    )
    return entries.toDF("kind", "source_id", "account_id", "entry_dttm", "entry_amt")
