"""Integrity and self-trade audits of all recorded trades, settled or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)

from tallyhouse.model import BUY, SELL
from tallyhouse.operators.constraints import explode_where
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.terms import (
    counterparties,
    pivot_trade_sides,
    sides_with_orders,
    trade_sides,
    with_owner,
)
from tallyhouse.sources.books import Source, open_books


def trade_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per trade and violated matching rule. Settlement does not enforce these rules."""
    books = open_books(spark, source)
    first_trades = (
        trade_sides(books.trades)
        .groupBy("order_id")
        .agg(F.min("transaction_id").alias("first_use"))
    )
    sides = lookup_join(
        sides_with_orders(books.trades, books, "left"), first_trades, "order_id", "left"
    )
    sides = with_owner(sides, books, "left").withColumns(
        {
            "reused": col("first_use") < col("transaction_id"),
            "right_type": col("order_type_code")
            == when(col("as_buyer"), BUY).otherwise(SELL),
        }
    )
    columns = ["reused", "right_type", "account_currency_id", "order_currency_id"]
    columns += ["order_amt", "price_rate", "order_dttm"]
    buy, sell = (
        {name: col(f"{side}_{name}") for name in columns} for side in ("buy", "sell")
    )

    has_both_orders = buy["order_dttm"].isNotNull() & sell["order_dttm"].isNotNull()
    currencies_match = buy["order_currency_id"] == sell["account_currency_id"]
    currencies_match &= sell["order_currency_id"] == buy["account_currency_id"]
    latest_order_time = greatest(buy["order_dttm"], sell["order_dttm"])
    violation = explode_where(
        [
            (~has_both_orders, "missing_order"),
            (buy["reused"] | sell["reused"], "order_reused"),
            (has_both_orders & ~(buy["right_type"] & sell["right_type"]), "wrong_side"),
            (has_both_orders & ~coalesce(currencies_match, lit(False)), "wrong_pair"),
            (buy["order_amt"] != sell["order_amt"], "unequal_amount"),
            (buy["price_rate"] < sell["price_rate"], "not_crossing"),
            (
                has_both_orders & (col("transaction_dttm") < latest_order_time),
                "before_order",
            ),
        ]
    )
    return pivot_trade_sides(sides, columns).select(
        "transaction_id", violation.alias("problem")
    )


def self_trade_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, time range and share of self-trades for each client that has any."""
    trades = counterparties(open_books(spark, source))
    self_traded_at = when(
        col("buyer_id") == col("seller_id"), col("transaction_dttm")
    ).alias("self_traded_at")
    return (
        trades.select(
            explode(array_distinct(array("buyer_id", "seller_id"))).alias("client_id"),
            self_traded_at,
        )
        .groupBy("client_id")
        .agg(
            count("self_traded_at").alias("self_trades"),
            count("*").alias("all_trades"),
            (count("self_traded_at") / count("*")).alias("self_share"),
            F.min("self_traded_at").alias("first_dttm"),
            F.max("self_traded_at").alias("last_dttm"),
        )
        .filter(col("self_trades") > 0)
    )
