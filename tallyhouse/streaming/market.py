"""Live market data: hourly trade statistics, order book summaries and a price ticker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
    window,
)

from tallyhouse.functions.money import total
from tallyhouse.model import ACTIVE, ORDER_FEED, ORDER_STATUSES, TRADES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.plans.loading.intake import ValidatedFeed
from tallyhouse.plans.reports.order_books import BOOK_SIDE_KEYS
from tallyhouse.plans.reports.prices import volume_and_range
from tallyhouse.plans.terms import has_status, is_buy, priced_trades, with_pair
from tallyhouse.sources.books import Books
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Changes, Replace, Upsert
from tallyhouse.streaming.runner import TriggerConfig, StreamJob, union_previous_totals

HOURLY_PAIR_STATS = "hourly_pair_stats"
# Every order that has entered an order book, with a flag for whether it is still resting.
BOOKED_ORDERS = "booked_orders"
PRICE_LEVELS = "price_levels"
BOOK_SUMMARY = "book_summary"
PRICE_TICKER = "price_ticker"

_PAIR_KEYS = ["base_cd", "quote_cd"]
_PRICE_LEVEL_KEYS = [*BOOK_SIDE_KEYS, "price_rate"]
_MOVING_AVERAGE_BIDS = 3


def stream_pair_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each pair's hourly trade count, volume, high and low. Late trades update their event-time window."""
    job = StreamJob(spark, "pair_stats", source, output, pace)
    return job.run(job.unique_rows(TRADES), _add_trades).table(HOURLY_PAIR_STATS)


def stream_order_book(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain an order book summary per pair and side from the order status stream.

    An order is in the book while its latest status, by id, is ACTIVE; validity intervals are ignored.
    """
    job = StreamJob(spark, "order_book", source, output, pace)
    status_id = col(ORDER_STATUSES.key)
    in_book = (
        F.max(status_id)
        .eqNullSafe(F.max(when(has_status(ACTIVE), status_id)))
        .alias("in_book")
    )
    orders = (
        job.rows(ORDER_STATUSES)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(in_book)
    )
    return job.run(orders, _refresh_order_books, "update").table(BOOK_SUMMARY)


def stream_price_ticker(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each pair's bid count, latest bid and three-bid moving average from the valid orders in the feed.

    Bids are ordered by order time and then ``feed_id``, so a backdated bid never replaces a newer one.
    """
    job = StreamJob(spark, "price_ticker", source, output, pace)
    return (
        job.run(job.unique_rows(ORDER_FEED), _tick)
        .table(PRICE_TICKER)
        .drop("latest_bids")
    )


def _add_trades(batch: DataFrame, books: Books) -> Changes:
    key = ["trading_pair", "hour_dttm"]
    batch_totals = (
        priced_trades(batch, books)
        .groupBy("trading_pair", window("transaction_dttm", "1 hour"))
        .agg(count("*").alias("trade_count"), *volume_and_range())
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "hour_dttm")
    )
    hourly_groups = union_previous_totals(
        batch_totals, books, HOURLY_PAIR_STATS, key
    ).groupBy(key)
    totals = hourly_groups.agg(
        F.sum("trade_count").alias("trade_count"),
        total(F.sum("volume")).alias("volume"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )
    return {HOURLY_PAIR_STATS: Upsert(totals, key)}


def _refresh_order_books(changed: DataFrame, books: Books) -> Changes:
    """Aggregate orders into price levels and levels into book sides, recomputing only those affected by the batch."""
    order_updates = with_pair(
        books.spot_orders.join(changed.filter("in_book"), "order_id"), books
    )
    order_updates = order_updates.select(
        "order_id", "in_book", *_PRICE_LEVEL_KEYS, "order_amt", "order_dttm"
    )
    if (booked_orders := books.find(BOOKED_ORDERS)) is not None:
        removed_orders = (
            booked_orders.filter("in_book")
            .drop("in_book")
            .join(changed.filter(~col("in_book")), "order_id")
        )
        order_updates = order_updates.unionByName(removed_orders)
    order_updates = materialize(order_updates)

    def when_in_book(column: str) -> Column:
        return when(col("in_book"), col(column))

    levels = materialize(
        _affected_groups(
            order_updates, booked_orders, _PRICE_LEVEL_KEYS, ["order_id"]
        ).agg(
            count_if("in_book").alias("order_count"),
            total(F.sum(when_in_book("order_amt"))).alias("active_amt"),
            F.max(when_in_book("order_dttm")).alias("newest_dttm"),
        )
    )
    price = when(col("order_count") > 0, col("price_rate"))
    sides = _affected_groups(
        levels, books.find(PRICE_LEVELS), BOOK_SIDE_KEYS, _PRICE_LEVEL_KEYS
    ).agg(
        F.sum("order_count").alias("order_count"),
        total(F.sum("active_amt")).alias("active_amt"),
        when(is_buy(), F.max(price)).otherwise(F.min(price)).alias("best_price"),
        F.max("newest_dttm").alias("newest_dttm"),
    )
    if (summary := books.find(BOOK_SUMMARY)) is not None:
        sides = sides.unionByName(
            summary.join(
                levels.select(*BOOK_SIDE_KEYS).distinct(),
                list(BOOK_SIDE_KEYS),
                "left_anti",
            )
        )
    return {
        BOOKED_ORDERS: Upsert(order_updates, ["order_id"]),
        PRICE_LEVELS: Upsert(levels, _PRICE_LEVEL_KEYS),
        BOOK_SUMMARY: Replace(sides.filter(col("order_count") > 0)),
    }


def _affected_groups(
    changed: DataFrame, existing: DataFrame | None, by: Sequence[str], key: list[str]
) -> GroupedData:
    """Merge ``changed`` with ``existing`` on ``key`` and return only the groups that contain a changed row."""
    if existing is not None:
        existing_in_groups = lookup_join(
            existing, changed.select(*by).distinct(), by, "left_semi"
        )
        changed = changed.unionByName(
            existing_in_groups.join(changed, key, "left_anti")
        )
    return changed.groupBy(*by)


def _tick(batch: DataFrame, books: Books) -> Changes:
    feed = ValidatedFeed.of(batch, ORDER_FEED, books)
    bid = struct("order_dttm", "feed_id", "price_rate").alias("bid")
    bids = with_pair(feed.valid.filter(is_buy()), books).select(*_PAIR_KEYS, bid)
    counts = bids.select(*_PAIR_KEYS, lit(1).alias("quote_count"))
    if (ticker := books.find(PRICE_TICKER)) is not None:
        existing = ticker.join(bids.select(*_PAIR_KEYS).distinct(), _PAIR_KEYS)
        bids = bids.unionByName(
            existing.select(*_PAIR_KEYS, explode("latest_bids").alias("bid"))
        )
        counts = counts.unionByName(existing.select(counts.columns))
    latest = top_n_per_group(
        bids, _PAIR_KEYS, [desc("bid")], _MOVING_AVERAGE_BIDS, "recency"
    ).groupBy(*_PAIR_KEYS)
    latest = latest.agg(
        F.max("bid")["price_rate"].alias("last_price"),
        F.max("bid.order_dttm").alias("last_dttm"),
        (F.sum("bid.price_rate").cast("double") / count("*")).alias("moving_avg"),
        collect_list("bid").alias("latest_bids"),
    )
    ticker_updates = (
        counts.groupBy(*_PAIR_KEYS)
        .agg(F.sum("quote_count").alias("quote_count"))
        .join(latest, _PAIR_KEYS)
    )
    return {PRICE_TICKER: Upsert(ticker_updates, _PAIR_KEYS), **feed.quarantine()}
