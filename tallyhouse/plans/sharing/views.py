"""Views for use outside the back office. Email addresses and phone, passport and wallet numbers are always masked.

Most views omit IDs, so distinct source records may produce identical rows. These are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyhouse.functions.masking import mask_email, mask_text
from tallyhouse.operators.history import is_open
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.terms import (
    full_name,
    pair_name,
    trader_names,
    with_currency,
    with_pair,
)
from tallyhouse.sources.books import Books, Source, open_books


def masked_accounts(books: Books) -> DataFrame:
    """Return accounts with ``trader``, the currency name and code, and a masked wallet number.

    Accounts with an unknown owner or currency are excluded.
    """
    trader_accounts = lookup_join(
        books.accounts, trader_names(books, "trader"), "client_id"
    )
    enriched = with_currency(
        trader_accounts,
        books,
        "currency_id",
        currency_nm="currency_nm",
        currency_cd="currency_cd",
    )
    return enriched.withColumn("wallet_no", mask_text("wallet_no"))


def masked_transfers(transfers: DataFrame, books: Books, *extra_cols: str) -> DataFrame:
    """Join transfers to ``masked_accounts`` and select ``extra_cols`` followed by the columns safe to share."""
    return lookup_join(transfers, masked_accounts(books), "account_id").select(
        *extra_cols,
        "trader",
        "currency_cd",
        "operation_code",
        "operation_amt",
        "wallet_no",
        mask_text("external_wallet_no").alias("external_wallet_no"),
        "operation_dttm",
    )


def account_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with their owner, currency, masked wallet number and available balance."""
    return masked_accounts(open_books(spark, source)).select(
        "trader", "currency_nm", "wallet_no", "balance_amt"
    )


def client_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return clients with their phone number (column ``mask``), email and passport masked."""
    return open_books(spark, source).traders.select(
        full_name().alias("name"),
        mask_text("phone_no").alias("mask"),
        "country_cd",
        mask_email("email").alias("mask_email"),
        concat(mask_text("passport_series"), lit(" "), mask_text("passport_no")).alias(
            "passport"
        ),
    )


def client_status_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flags and fee tier from every open status row of each trader."""
    books = open_books(spark, source)
    statuses = lookup_join(
        books.client_statuses.filter(is_open()),
        trader_names(books, "trader"),
        "client_id",
    )
    return statuses.select("trader", "verified_flg", "frozen_flg", "status_code")


def currency_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return currency codes and names without internal IDs."""
    return (
        open_books(spark, source)
        .currencies.select("currency_cd", "currency_nm")
        .toDF("code", "name")
    )


def fee_rate_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the public fee schedule, with rates formatted like ``0.15%`` or null on ``decimal(3,2)`` overflow."""
    percent = col("fee_rate").try_cast("decimal(3,2)").cast("string")
    return (
        open_books(spark, source)
        .fee_rates.select("status_nm", concat(percent, lit("%")))
        .toDF("name", "fee")
    )


def order_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders without account or amount. The pair is account currency / order currency for both BUY and SELL."""
    books = open_books(spark, source)
    return with_pair(books.spot_orders, books).select(
        "order_id",
        "order_type_code",
        pair_name("account_cd", "order_cd"),
        "price_rate",
        "order_dttm",
        "expiration_dttm",
    )


def order_status_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status code from every open status row of each order."""
    return (
        open_books(spark, source)
        .order_statuses.filter(is_open())
        .select("order_id", "order_status_code")
    )


def trade_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the buy order ID, sell order ID and timestamp of each trade."""
    return open_books(spark, source).trades.select(
        col("order_a_id").alias("buy_order"),
        col("order_b_id").alias("sell_order"),
        "transaction_dttm",
    )


def transfer_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return deposits and withdrawals with their trader and currency, masking both wallet numbers."""
    books = open_books(spark, source)
    return masked_transfers(books.transfers, books)
