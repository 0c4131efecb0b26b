"""Shared domain definitions: fee tiers, sibling accounts, trading pairs, resting orders and settled trades.

An order's *account currency* is the currency of the account it is placed from; its *order currency* is set on the
order itself. A BUY prices the account currency in the order currency, and a SELL does the reverse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import fee_share, required_funds
from tallyhouse.model import ACTIVE, BUY, COMPLETED, SELL
from tallyhouse.operators.history import History
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.sources.books import Books


def full_name() -> Column:
    return concat("first_nm", lit(" "), "second_nm")


def trader_names(books: Books, name: str) -> DataFrame:
    """Return ``client_id`` and the trader's full name, aliased to ``name``."""
    return books.traders.select("client_id", full_name().alias(name))


def with_currency(
    df: DataFrame, books: Books, join_key: str, how: str = "inner", **columns: str
) -> DataFrame:
    """Look up the currency ID in ``join_key`` and add currency columns, specified as ``new_name="currency_cd"``."""
    currency_cols = [col(column).alias(alias) for alias, column in columns.items()]
    return lookup_join(
        df,
        books.currencies.select(col("currency_id").alias(join_key), *currency_cols),
        join_key,
        how,
    )


def filter_by_currency(
    df: DataFrame, books: Books, join_key: str, code: str
) -> DataFrame:
    """Keep rows whose ``join_key`` references a currency with the given code."""
    currency_ids = books.currencies.filter(col("currency_cd") == code).select(
        col("currency_id").alias(join_key)
    )
    return lookup_join(df, currency_ids, join_key, "left_semi")


def client_history(books: Books) -> History:
    return History(books.client_statuses, "client_id", "client_status_id")


def order_history(books: Books) -> History:
    return History(books.order_statuses, "order_id", "order_status_id")


def clients_in_good_standing(books: Books) -> DataFrame:
    """Return the ``client_id`` of each client who is currently verified and not frozen."""
    return (
        client_history(books)
        .currently(col("verified_flg") & ~col("frozen_flg"))
        .select("client_id")
    )


def fee_tiers(books: Books) -> DataFrame:
    """Return the fee tiers with ``fee_share``, the fee rate as an exact fraction."""
    return books.fee_rates.withColumn("fee_share", fee_share("fee_rate"))


def with_current_tier(df: DataFrame, books: Books) -> DataFrame:
    """Add the ``fee_tiers`` columns for the current status of ``client_id``, or nulls if there is none."""
    current_statuses = (
        client_history(books).current("status_code").select("client_id", "status_code")
    )
    return lookup_join(
        lookup_join(df, current_statuses, "client_id", "left"),
        fee_tiers(books),
        "status_code",
        "left",
    )


def with_tier_at(df: DataFrame, books: Books, at: str) -> DataFrame:
    """Add the ``fee_tiers`` columns for the status of ``client_id`` as of the timestamp in column ``at``."""
    with_status = client_history(books).with_value_in_force(df, at, "status_code")
    return lookup_join(with_status, fee_tiers(books), "status_code", "left")


def owners(books: Books) -> DataFrame:
    """Return each account's ``client_id`` and ``account_currency_id``."""
    return books.accounts.select(
        "account_id", "client_id", col("currency_id").alias("account_currency_id")
    )


def with_owner(df: DataFrame, books: Books, how: str = "inner") -> DataFrame:
    """Join on ``account_id`` to add the account's ``client_id`` and ``account_currency_id``."""
    return lookup_join(df, owners(books), "account_id", how)


def with_sibling_account(orders: DataFrame, books: Books) -> DataFrame:
    """Add each order's *sibling account*: the same client's account in the order currency.

    If several accounts match, the lowest ID is used. ``sibling_count`` holds the number of matches.
    """
    sibling_accounts = books.accounts.groupBy(
        "client_id", col("currency_id").alias("order_currency_id")
    ).agg(
        F.min("account_id").alias("sibling_account_id"),
        min_by("balance_amt", "account_id").alias("sibling_balance_amt"),
        count("*").alias("sibling_count"),
    )
    return lookup_join(
        orders, sibling_accounts, ["client_id", "order_currency_id"], "left"
    )


def is_buy() -> Column:
    return col("order_type_code") == BUY


def base_and_quote(
    account_currency_col: str, order_currency_col: str
) -> tuple[Column, Column]:
    """Normalize an order's currencies to (base, quote) so that matchable BUY and SELL orders share a pair."""
    account_ccy = col(account_currency_col)
    order_ccy = col(order_currency_col)
    return when(is_buy(), account_ccy).otherwise(order_ccy), when(
        is_buy(), order_ccy
    ).otherwise(account_ccy)


def with_pair(orders: DataFrame, books: Books, how: str = "inner") -> DataFrame:
    """Apply ``with_owner``, then ``with_currency_codes``."""
    return with_currency_codes(with_owner(orders, books, how), books, how)


def with_currency_codes(
    orders: DataFrame, books: Books, how: str = "inner"
) -> DataFrame:
    """Add the currency codes ``account_cd`` and ``order_cd``, plus the normalized ``base_cd`` and ``quote_cd``."""
    orders = with_currency(
        orders, books, "account_currency_id", how, account_cd="currency_cd"
    )
    orders = with_currency(
        orders, books, "order_currency_id", how, order_cd="currency_cd"
    )
    base, quote = base_and_quote("account_cd", "order_cd")
    return orders.withColumns({"base_cd": base, "quote_cd": quote})


def pair_name(first_col: str, second_col: str) -> Column:
    return concat(first_col, lit("/"), second_col).alias("trading_pair")


def has_status(code: str) -> Column:
    return col("order_status_code") == code


def currently(orders: DataFrame, books: Books, condition: Column) -> DataFrame:
    """Keep orders whose current status satisfies ``condition``."""
    return KeySet.of(order_history(books).currently(condition), "order_id").keep(
        orders, "order_id"
    )


def with_open_statuses(orders: DataFrame, books: Books, condition: Column) -> DataFrame:
    """Keep orders with open status rows that satisfy ``condition``, and add the row count as ``open_statuses``."""
    counts = (
        order_history(books).open_rows().filter(condition).groupBy("order_id").count()
    )
    return orders.join(counts.withColumnRenamed("count", "open_statuses"), "order_id")


def orders_ever_in_status(books: Books, code: str) -> DataFrame:
    """Return the distinct ``order_id`` values that have any status row with the given code."""
    return books.order_statuses.filter(has_status(code)).select("order_id").distinct()


def untraded_active_orders(orders: DataFrame, books: Books) -> DataFrame:
    """Keep orders that are currently ACTIVE and not referenced by any trade."""
    traded_ids = KeySet.of(trade_sides(books.trades), "order_id")
    return traded_ids.drop(currently(orders, books, has_status(ACTIVE)), "order_id")


def resting_orders(books: Books, *extra_cols: str) -> DataFrame:
    """Return active, untraded orders in the ``book_entries`` schema."""
    orders = untraded_active_orders(
        books.spot_orders.filter(col("order_type_code").isin(BUY, SELL)), books
    )
    return book_entries(with_owner(orders, books), *extra_cols)


def book_entries(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns the matching operators require, plus ``extra_cols``, for orders with both currency IDs."""
    base, quote = base_and_quote("account_currency_id", "order_currency_id")
    return orders.filter(
        col("account_currency_id").isNotNull() & col("order_currency_id").isNotNull()
    ).select(
        "order_id",
        base.alias("base_currency_id"),
        quote.alias("quote_currency_id"),
        is_buy().alias("is_buy"),
        "order_amt",
        "price_rate",
        "order_dttm",
        *extra_cols,
    )


def expired_orders(books: Books, at: Column) -> DataFrame:
    """Return active, untraded orders expired as of ``at``, with the ``locked_amt`` reserved at admission.

    Orders placed without a fee tier are assumed to have reserved no fee.
    """
    expired = with_owner(
        untraded_active_orders(
            books.spot_orders.filter(col("expiration_dttm") <= at), books
        ),
        books,
        "left",
    )
    with_tier = with_tier_at(expired, books, "order_dttm").withColumn(
        "fee_share", zeroifnull("fee_share")
    )
    return with_tier.select(
        *books.spot_orders.columns, required_funds().alias("locked_amt")
    )


def trade_sides(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each trade into two rows, one per side, each with an ``order_id``.

    ``as_buyer`` is true for ``order_a_id``, regardless of that order's type. Joining on the unpivoted rows scans
    each large table once, whereas separate buyer and seller joins would scan it twice.
    """
    sides = [
        struct(lit(as_buyer).alias("as_buyer"), col(column).alias("order_id"))
        for as_buyer, column in ((True, "order_a_id"), (False, "order_b_id"))
    ]
    return trades.select(
        "transaction_id", "transaction_dttm", *extra_cols, inline(array(*sides))
    )


def sides_with_orders(trades: DataFrame, books: Books, how: str = "inner") -> DataFrame:
    """Join each ``trade_sides`` row to its order."""
    return lookup_join(trade_sides(trades), books.spot_orders, "order_id", how)


def pivot_trade_sides(sides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot sides back to one row per trade, with each column as ``buy_<column>`` and ``sell_<column>``.

    ``both_sides`` is false if an upstream join dropped one of the sides.
    """
    agg_exprs = [
        F.max(when(col("as_buyer") == as_buyer, col(column))).alias(
            f"{prefix}_{column}"
        )
        for prefix, as_buyer in (("buy", True), ("sell", False))
        for column in columns
    ]
    return sides.groupBy("transaction_id", "transaction_dttm").agg(
        (count("*") == 2).alias("both_sides"), *agg_exprs
    )


def counterparties(books: Books) -> DataFrame:
    """Return ``buyer_id``, ``seller_id`` and the timestamp of each trade where both clients are known."""
    trades = pivot_trade_sides(
        with_owner(sides_with_orders(books.trades, books), books), ["client_id"]
    )
    parties = trades.select("buy_client_id", "sell_client_id", "transaction_dttm")
    return parties.toDF("buyer_id", "seller_id", "transaction_dttm").dropna()


def trades_by_settlement(books: Books, *, settled: bool) -> DataFrame:
    """Filter trades by settlement state. A trade is *settled* once either order has a COMPLETED status row."""
    completed = KeySet.of(
        books.order_statuses.filter(has_status(COMPLETED)), "order_id"
    )
    trades = completed.mark(
        completed.mark(books.trades, "order_a_id", "_a_completed"),
        "order_b_id",
        "_b_completed",
    )
    is_settled = col("_a_completed") | col("_b_completed")
    return trades.filter(is_settled == settled).select(books.trades.columns)


def priced_trades(trades: DataFrame, books: Books) -> DataFrame:
    """Enrich trades with the buy order's amount and price, and a ``trading_pair`` of the two order currencies."""
    orders = with_currency(
        books.spot_orders, books, "order_currency_id", code="currency_cd"
    )
    buys = orders.select("order_id", "code", "order_amt", "price_rate")
    buys = buys.withColumnsRenamed({"order_id": "order_a_id", "code": "buy_cd"})
    sells = orders.select(
        col("order_id").alias("order_b_id"), col("code").alias("sell_cd")
    )
    enriched = lookup_join(lookup_join(trades, buys, "order_a_id"), sells, "order_b_id")
    return enriched.select("*", pair_name("buy_cd", "sell_cd"))
