"""Reports on client holdings and trading profit and loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import (
    amount_or_zero,
    sum_where,
    total,
    multiply_by_price,
    to_wide_decimal,
)
from tallyhouse.model import DENIED
from tallyhouse.operators.crosstab import pivot_by_label, pivot_by_position
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.plans.defaults import MAIN_CURRENCIES, VALUATION_CURRENCY
from tallyhouse.plans.movements import transfers_per_account
from tallyhouse.plans.reports.prices import bids_quoted_in
from tallyhouse.plans.terms import (
    clients_in_good_standing,
    currently,
    has_status,
    trader_names,
    with_currency,
    with_open_statuses,
)
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.scratch import materialize


def trader_pnl(
    spark: SparkSession, source: Source, *, codes: Sequence[str] = MAIN_CURRENCIES
) -> DataFrame:
    """Return the standard crosstab of free balance minus net transfers for each verified, unfrozen trader.

    The pivot is positional: a trader's accounts that have transfers, sorted by currency code, fill the columns in
    alphabetical order, so a missing currency shifts later values. Use ``trader_pnl_by_code`` to avoid this.
    """
    books = open_books(spark, source)
    sort_keys = ["currency_cd", "account_id"]
    profits = pivot_by_position(
        _account_profits(books), "client_id", sort_keys, "profit", sorted(codes)
    )
    return _profits_by_trader(profits, books, codes)


def trader_pnl_by_code(
    spark: SparkSession, source: Source, *, codes: Sequence[str] = MAIN_CURRENCIES
) -> DataFrame:
    """Return free balance minus net transfers for each verified, unfrozen trader, pivoted by currency code."""
    books = open_books(spark, source)
    return _profits_by_trader(
        pivot_by_label(
            _account_profits(books), "client_id", "currency_cd", "profit", codes
        ),
        books,
        codes,
    )


def trader_leaderboard(
    spark: SparkSession,
    source: Source,
    *,
    places: int = 100,
    quote: str = VALUATION_CURRENCY,
) -> DataFrame:
    """Rank the top verified, unfrozen traders by profit, including frozen funds, valued at each currency's latest bid."""
    books = open_books(spark, source)
    bids = currently(bids_quoted_in(books, quote), books, ~has_status(DENIED))
    latest_bids = top_n_per_group(
        bids,
        ["account_currency_id"],
        [desc("order_dttm"), desc("order_id")],
        1,
        "recency",
    )
    prices = _build_price_lookup(
        books, latest_bids, quote, lit(1), col("price_rate")
    ).dropna()
    accounts = lookup_join(
        _accounts_in_good_standing(books, "left"), prices, "currency_id"
    )
    profit = (
        to_wide_decimal("balance_amt")
        + to_wide_decimal("frozen_balance_amt")
        - amount_or_zero("net_amt")
    )
    totals = accounts.groupBy("client_id").agg(
        total(F.sum(multiply_by_price(profit, "price"))).alias("profit"),
        count("*").alias("priced_accounts"),
    )
    top_traders = totals.orderBy(desc("profit"), "client_id").limit(places)
    ranking = sort_array(
        collect_list(struct((-col("profit")).alias("loss"), *top_traders.columns))
    )
    ranked_traders = top_traders.select(posexplode(ranking)).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
    return ranked_traders.select(
        "client_id", "place", col("profit").alias(f"profit_{quote}"), "priced_accounts"
    )


def client_portfolio(
    spark: SparkSession, source: Source, *, quote: str = VALUATION_CURRENCY
) -> DataFrame:
    """Return the value of each client's free balances at the latest bids, or null if none of them has a price.

    When bids tie for a currency's latest timestamp, its accounts are valued at the sum of their prices.
    Each bid is counted once per open status other than DENIED.
    """
    books = open_books(spark, source)
    open_status_count = col("open_statuses")
    latest_bids = (
        with_open_statuses(bids_quoted_in(books, quote), books, ~has_status(DENIED))
        .groupBy("account_currency_id", "order_dttm")
        .agg(
            F.sum(open_status_count).alias("bids"),
            F.sum(open_status_count * col("price_rate")).alias("prices"),
        )
        .groupBy("account_currency_id")
        .agg(
            max_by("bids", "order_dttm").alias("bids"),
            max_by("prices", "order_dttm").alias("prices"),
        )
    )
    prices = _build_price_lookup(
        books, latest_bids, quote, coalesce("bids", lit(1)), col("prices")
    )
    valuations = lookup_join(books.accounts, prices, "currency_id", "left").groupBy(
        "client_id"
    )
    valuations = valuations.agg(
        total(F.sum(multiply_by_price("balance_amt", "price"))).alias("portfolio")
    )
    return trader_names(books, "trader").join(valuations, "client_id")


def custody_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return assets under custody per country and currency. Clients are restricted if unverified or frozen."""
    books = open_books(spark, source)
    holdings = (
        with_currency(books.accounts, books, "currency_id", currency_cd="currency_cd")
        .groupBy("client_id", "currency_cd")
        .agg(
            count("*").alias("accounts"),
            to_wide_decimal(F.sum("balance_amt")).alias("free"),
            to_wide_decimal(F.sum("frozen_balance_amt")).alias("frozen"),
        )
    )
    unrestricted_clients = clients_in_good_standing(books).withColumn(
        "unrestricted", lit(True)
    )
    clients = books.traders.select("client_id", "country_cd").join(
        unrestricted_clients, "client_id", "left"
    )
    restricted_amount = sum_where(
        col("unrestricted").isNull(), col("free") + col("frozen")
    )
    return (
        holdings.join(clients, "client_id")
        .groupBy("country_cd", "currency_cd")
        .agg(
            count("*").alias("client_count"),
            F.sum("accounts").alias("account_count"),
            total(F.sum("free")).alias("free_amt"),
            total(F.sum("frozen")).alias("frozen_amt"),
            total(restricted_amount).alias("restricted_amt"),
        )
    )


def _accounts_in_good_standing(books: Books, how: str) -> DataFrame:
    """Return the accounts of verified, unfrozen clients, joined to the ``net_amt`` of their transfers."""
    accounts = lookup_join(
        books.accounts, clients_in_good_standing(books), "client_id", "left_semi"
    )
    return accounts.join(transfers_per_account(books), "account_id", how)


def _account_profits(books: Books) -> DataFrame:
    accounts = _accounts_in_good_standing(books, "inner")
    accounts = with_currency(accounts, books, "currency_id", currency_cd="currency_cd")
    return accounts.withColumn(
        "profit", to_wide_decimal("balance_amt") - col("net_amt")
    )


def _profits_by_trader(
    profits: DataFrame, books: Books, codes: Sequence[str]
) -> DataFrame:
    profits_with_names = trader_names(books, "name").join(profits, "client_id")
    return profits_with_names.select(
        "client_id", "name", *(total(code).alias(code) for code in codes)
    )


def _build_price_lookup(
    books: Books,
    bids: DataFrame,
    quote: str,
    quote_currency_price: Column,
    bid_price: Column,
) -> DataFrame:
    """Return a ``price`` per ``currency_id``, given at most one row per currency in ``bids``.

    The result is materialized so that Spark's size estimate reflects how small it is.
    """
    bids_by_currency = bids.drop("currency_cd").withColumnRenamed(
        "account_currency_id", "currency_id"
    )
    currencies_with_bids = books.currencies.join(
        bids_by_currency, "currency_id", "left"
    )
    price = when(col("currency_cd") == quote, quote_currency_price).otherwise(bid_price)
    return materialize(currencies_with_bids.select("currency_id", price.alias("price")))
