"""Exchange revenue from spreads and fees. Includes both settled and unsettled trades.

The spread is the absolute difference between the buy and sell prices, not weighted by amount.
Fees are summed exactly and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tallyhouse.functions.money import total, to_wide_decimal
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.defaults import PEAK_END, PEAK_MIDDLE
from tallyhouse.plans.terms import (
    pivot_trade_sides,
    sides_with_orders,
    fee_tiers,
    with_currency,
    with_owner,
    with_tier_at,
)
from tallyhouse.sources.books import Books, Source, open_books


def trade_profit(
    spark: SparkSession,
    source: Source,
    *,
    start: str = PEAK_MIDDLE,
    end: str = PEAK_END,
) -> DataFrame:
    """Compute spread and fees per coin from ``start`` through ``end``, using the standard report's counting rules.

    That report counts a trade once per combination of buyer and seller status rows, including historical rows.
    To avoid the join fan-out, each side is weighted by the other side's status row count.
    Use ``trade_profit_asof`` to count each trade once.
    """
    books = open_books(spark, source)
    tier_totals = (
        lookup_join(books.client_statuses, fee_tiers(books), "status_code")
        .groupBy("client_id")
        .agg(
            count("*").cast("decimal(12,0)").alias("statuses"),
            F.sum("fee_share").alias("fee_shares"),
        )
        .join(books.traders, "client_id", "left_semi")
    )
    window_trades = books.trades.filter(
        col("transaction_dttm").between(
            timestamp_literal(start), timestamp_literal(end)
        )
    )
    sides = lookup_join(
        with_owner(sides_with_orders(window_trades, books), books),
        tier_totals,
        "client_id",
    )
    trades = _with_coin(sides, books, ["statuses", "fee_shares"])

    def compute_fees(side: str, other_side: str) -> Column:
        weight = (col(f"{side}_fee_shares") * col(f"{other_side}_statuses")).cast(
            "decimal(21,6)"
        )
        return col(f"{side}_order_amt") * weight

    combination_count = (col("buy_statuses") * col("sell_statuses")).cast(
        "decimal(21,0)"
    )
    return trades.groupBy("coin").agg(
        *_profit_aggregates(
            _spread() * combination_count,
            compute_fees("buy", "sell") + compute_fees("sell", "buy"),
        )
    )


def trade_profit_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily spread and fees per coin, counting each trade once with the fee tiers in effect at trade time."""
    books = open_books(spark, source)
    trades = _with_coin(_sides_with_tier(books), books, ["fee_share"])
    fees = col("buy_order_amt") * col("buy_fee_share") + col("sell_order_amt") * col(
        "sell_fee_share"
    )
    return trades.groupBy(_trade_date(), "coin").agg(
        count("*").alias("trade_count"), *_profit_aggregates(_spread(), fees)
    )


def daily_fee_revenue_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily fees by tier and order currency, with the discount amount relative to the highest fee rate."""
    books = open_books(spark, source)
    sides = with_currency(
        _sides_with_tier(books), books, "order_currency_id", currency_cd="currency_cd"
    )
    sides = sides.withColumn(
        "discount", fee_tiers(books).agg(F.max("fee_share")).scalar() - col("fee_share")
    )
    amount = col("order_amt")
    return sides.groupBy(_trade_date(), "status_code", "currency_cd").agg(
        count("*").alias("side_count"),
        total(F.sum(amount)).alias("volume"),
        total(F.sum(amount * col("fee_share"))).alias("fee_amt"),
        total(F.sum(amount * col("discount"))).alias("discount_amt"),
    )


def _sides_with_tier(books: Books) -> DataFrame:
    sides = with_owner(sides_with_orders(books.trades, books), books)
    return with_tier_at(sides, books, "transaction_dttm").filter(
        col("fee_share").isNotNull()
    )


def _with_coin(sides: DataFrame, books: Books, extra_cols: list[str]) -> DataFrame:
    """Pivot to one row per trade that has both sides, and add the buy order's currency name as ``coin``."""
    trades = pivot_trade_sides(
        sides, ["order_currency_id", "order_amt", "price_rate", *extra_cols]
    ).filter("both_sides")
    return with_currency(trades, books, "buy_order_currency_id", coin="currency_nm")


def _trade_date() -> Column:
    return to_date("transaction_dttm").alias("trade_date")


def _spread() -> Column:
    return F.abs(col("buy_price_rate") - col("sell_price_rate"))


def _profit_aggregates(spread: Column, fee: Column) -> list[Column]:
    spread_sum = to_wide_decimal(F.sum(spread))
    fee_sum = to_wide_decimal(F.sum(fee))
    return [
        total(spread_sum).alias("spread"),
        total(fee_sum).alias("fee"),
        total(spread_sum + fee_sum).alias("total"),
    ]
