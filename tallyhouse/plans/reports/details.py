"""Denormalized tables for analysts: exactly one row per order or trade, with nulls for unmatched foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from tallyhouse.functions.times import is_on_dates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.terms import (
    order_history,
    owners,
    pivot_trade_sides,
    sides_with_orders,
    with_currency_codes,
    with_current_tier,
    with_pair,
    with_sibling_account,
    with_tier_at,
)
from tallyhouse.sources.books import Source, open_books
from tallyhouse.sources.exports import Exports

# Maps trade_details output columns to their buy-side or sell-side source columns.
_TRADE_COLUMNS = {
    "base_cd": "buy_account_cd",
    "quote_cd": "buy_order_cd",
    "order_amt": "buy_order_amt",
    "buy_price": "buy_price_rate",
    "sell_price": "sell_price_rate",
    "buyer_id": "buy_client_id",
    "seller_id": "sell_client_id",
    "buyer_country": "buy_country_cd",
    "seller_country": "sell_country_cd",
    "buyer_tier": "buy_status_nm",
    "seller_tier": "sell_status_nm",
}


def order_details(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each order with its owner, pair, sibling account, current fee rate and current status."""
    books = open_books(spark, source)
    orders = books.spot_orders.join(
        order_history(books).current("order_status_code"), "order_id", "left"
    )
    orders = lookup_join(
        orders, with_current_tier(owners(books), books), "account_id", "left"
    )
    details = with_currency_codes(
        with_sibling_account(orders, books), books, "left"
    ).select(
        "order_id",
        "client_id",
        "base_cd",
        "quote_cd",
        coalesce("sibling_count", lit(0)).alias("sibling_count"),
        "sibling_account_id",
        "fee_rate",
        "order_status_code",
    )
    return Exports(spark, output).write("order_details", details)


def trade_details(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    days: Sequence[str] = (),
) -> DataFrame:
    """Write each trade with buyer and seller IDs, prices, countries and tiers as of the trade, partitioned by date.

    Pass ISO dates in ``days`` to recompute and overwrite only those partitions. Returns the full table.
    """
    books = open_books(spark, source)
    trades = (
        books.trades.filter(is_on_dates("transaction_dttm", days))
        if days
        else books.trades
    )
    sides = with_pair(sides_with_orders(trades, books, "left"), books, "left")
    sides = lookup_join(
        sides, books.traders.select("client_id", "country_cd"), "client_id", "left"
    )
    side_cols = sorted({column.partition("_")[2] for column in _TRADE_COLUMNS.values()})
    details = pivot_trade_sides(
        with_tier_at(sides, books, "transaction_dttm"), side_cols
    ).select(
        "transaction_id",
        to_date("transaction_dttm").alias("trade_date"),
        *(col(column).alias(name) for name, column in _TRADE_COLUMNS.items()),
    )
    return Exports(spark, output).write_partitions(
        "trade_details", details, "trade_date", days
    )
