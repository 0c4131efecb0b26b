"""Reconciliation audits for available and frozen account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.money import (
    amount_or_zero,
    released_funds,
    required_funds,
    sum_where,
    total,
    to_wide_decimal,
)
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.defaults import BOOKS_DATE
from tallyhouse.plans.movements import (
    FREEZE,
    TRANSFER,
    credit_entries,
    freeze_entries,
    transfers_with_running_totals,
    settled_sides,
    transfer_entries,
    transfers_per_account,
)
from tallyhouse.plans.terms import (
    expired_orders,
    sides_with_orders,
    with_currency,
    with_owner,
    with_tier_at,
)
from tallyhouse.sources.books import Source, open_books


def overdraft_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts whose balance goes negative when only their transfers are replayed from 0 in arrival order.

    An episode is a run of consecutive overdrawn rows, starting at a row whose previous balance was non-negative.
    """
    balance = col("running_amt")
    is_overdrawn = balance < 0
    id_if_overdrawn = when(is_overdrawn, col("operation_id"))
    return (
        transfers_with_running_totals(open_books(spark, source))
        .groupBy("account_id")
        .agg(
            F.min(id_if_overdrawn).alias("first_operation_id"),
            min_by("operation_dttm", id_if_overdrawn).alias("first_dttm"),
            count_if(is_overdrawn).alias("overdrawn_rows"),
            count_if(is_overdrawn & (balance >= col("signed_amt"))).alias("episodes"),
            total(F.min(balance)).alias("lowest_amt"),
            total(F.sum("signed_amt")).alias("final_amt"),
        )
        .filter(col("overdrawn_rows") > 0)
    )


def balance_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute available balances from transfers, freezes and trade credits, and return the mismatches."""
    books = open_books(spark, source)
    kind = col("kind")
    account_totals = (
        union_all(
            [transfer_entries(books), freeze_entries(books), credit_entries(books)]
        )
        .groupBy("account_id")
        .agg(
            sum_where(kind == TRANSFER, "entry_amt").alias("transfer_amt"),
            (-sum_where(kind == FREEZE, "entry_amt")).alias("freeze_amt"),
            sum_where(~kind.isin(TRANSFER, FREEZE), "entry_amt").alias("credit_amt"),
        )
    )
    expected_balance = (
        amount_or_zero("transfer_amt")
        - amount_or_zero("freeze_amt")
        + amount_or_zero("credit_amt")
    )
    comparison = books.accounts.join(account_totals, "account_id", "left").select(
        "account_id",
        "balance_amt",
        *(
            total(amount_or_zero(name)).alias(name)
            for name in ("transfer_amt", "freeze_amt", "credit_amt")
        ),
        total(to_wide_decimal("balance_amt") - expected_balance).alias(
            "difference_amt"
        ),
    )
    return comparison.filter(col("difference_amt") != 0)


def frozen_balance_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute frozen balances from admission freezes and settlement releases, and return the mismatches.

    Each amount uses the fee tier in effect at its timestamp. Amounts with no tier do not count towards the total.
    """
    books = open_books(spark, source)
    freezes = freeze_entries(books).select(
        "account_id", (-col("entry_amt")).alias("freeze_amt")
    )
    releases = with_tier_at(settled_sides(books), books, "transaction_dttm")
    releases = releases.select(
        "account_id", released_funds(col("as_buyer")).alias("release_amt")
    )
    amount_columns = ["freeze_amt", "release_amt"]
    account_totals = (
        union_all([freezes, releases], fill=True)
        .groupBy("account_id")
        .agg(*(F.sum(c).alias(c) for c in amount_columns))
    )
    comparison = books.accounts.join(account_totals, "account_id", "left").select(
        "account_id",
        total("frozen_balance_amt").alias("frozen_balance_amt"),
        *(total(amount_or_zero(name)).alias(name) for name in amount_columns),
        total(
            to_wide_decimal("frozen_balance_amt")
            - amount_or_zero("freeze_amt")
            + amount_or_zero("release_amt")
        ).alias("difference_amt"),
    )
    return comparison.filter(col("difference_amt") != 0)


def currency_trial_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the venue's liabilities to clients with their net deposits, per currency.

    Trading should only move funds and charge fees, so a positive ``unbacked_amt`` is money not backed by any deposit.
    """
    books = open_books(spark, source)
    accounts = books.accounts.join(transfers_per_account(books), "account_id", "left")
    liabilities = to_wide_decimal(F.sum("balance_amt")) + to_wide_decimal(
        F.sum("frozen_balance_amt")
    )
    net_deposits = amount_or_zero(F.sum("net_amt"))
    amounts = {
        "owed_amt": liabilities,
        "paid_in_amt": net_deposits,
        "unbacked_amt": liabilities - net_deposits,
    }
    return (
        with_currency(accounts, books, "currency_id", currency_cd="currency_cd")
        .groupBy("currency_cd")
        .agg(
            count("*").alias("account_count"),
            *(total(amount).alias(name) for name, amount in amounts.items()),
        )
    )


def frozen_residuals(spark: SparkSession, source: Source) -> DataFrame:
    """Return traded orders where the amount released at settlement differs from the amount frozen at admission.

    Rounding, tier changes and duplicate trades all leave a residual. Each amount uses the fee tier in effect
    at its timestamp. Orders missing a tier at any of those timestamps are excluded.
    """
    books = open_books(spark, source)
    event_structs = [
        struct(lit(is_release).alias("is_release"), col(time_column).alias("at"))
        for is_release, time_column in (
            (False, "order_dttm"),
            (True, "transaction_dttm"),
        )
    ]
    sides = with_owner(sides_with_orders(books.trades, books), books)
    events = with_tier_at(sides.select("*", inline(array(*event_structs))), books, "at")
    is_release = col("is_release")
    frozen_amount = F.max(when(~is_release, required_funds()))
    released_amount = sum_where(is_release, released_funds(col("as_buyer")))
    orders = events.groupBy("order_id", "account_id").agg(
        count_if(is_release).alias("releases"),
        total(frozen_amount).alias("frozen_amt"),
        total(released_amount).alias("released_amt"),
        total(frozen_amount - released_amount).alias("residual_amt"),
        (F.min("status_code") != F.max("status_code")).alias("tier_changed"),
        bool_and(col("fee_share").isNotNull()).alias("always_had_tier"),
    )
    return orders.filter(col("always_had_tier") & (col("residual_amt") != 0)).drop(
        "always_had_tier"
    )


def expired_order_funds(
    spark: SparkSession, source: Source, *, at: str = BOOKS_DATE
) -> DataFrame:
    """Return locked and releasable funds per account for active, untraded orders that had expired by ``at``.

    An order placed without a fee tier is assumed to have locked no fee.
    """
    books = open_books(spark, source)
    locked_funds = (
        expired_orders(books, timestamp_literal(at))
        .groupBy("account_id")
        .agg(
            count("*").alias("expired_orders"),
            F.min("expiration_dttm").alias("oldest_expiry"),
            total(F.sum("locked_amt")).alias("locked_amt"),
        )
    )
    releasable_amount = least("locked_amt", total("frozen_balance_amt")).alias(
        "releasable_amt"
    )
    return locked_funds.join(books.accounts, "account_id").select(
        *locked_funds.columns, releasable_amount
    )
