"""Reports on current and historical order books and order outcomes. Expiry never removes an order from a book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.money import WIDE_DECIMAL, total, to_wide_decimal
from tallyhouse.functions.times import (
    timestamp_literal,
    interval_seconds,
    seconds_between,
)
from tallyhouse.model import ACTIVE, COMPLETED, DENIED, PENDING
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    top_n_per_group,
    row_number,
    running_sum,
    with_ordered,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.defaults import (
    BOOKS_DATE,
    PEAK_MIDDLE,
    TRADING_START,
    VALUATION_CURRENCY,
)
from tallyhouse.plans.terms import (
    currently,
    has_status,
    is_buy,
    order_history,
    trade_sides,
    with_currency,
    with_open_statuses,
    with_pair,
)
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.scratch import materialize

BOOK_SIDE_KEYS = ["base_cd", "quote_cd", "order_type_code"]

_FUNNEL_STAGES = {
    "pending": PENDING,
    "active": ACTIVE,
    "denied": DENIED,
    "completed": COMPLETED,
}
_SECONDS_PER_HOUR = 3600


def order_book(
    spark: SparkSession,
    source: Source,
    *,
    bought: str = "bch",
    paid: str = VALUATION_CURRENCY,
    depth: int = 10,
) -> DataFrame:
    """Return one pair's latest active orders across both sides. An order appears once per open ACTIVE status.

    BUY orders have order currency ``bought`` and account currency ``paid``; SELL orders have the reverse.
    """
    books = open_books(spark, source)
    orders = with_currency(
        books.spot_orders, books, "order_currency_id", order_cd="currency_cd"
    )
    orders = orders.filter(col("order_cd") == when(is_buy(), bought).otherwise(paid))
    accounts = with_currency(
        books.accounts, books, "currency_id", account_cd="currency_cd"
    )
    pair_orders = lookup_join(
        orders, accounts.filter(col("account_cd").isin(bought, paid)), "account_id"
    )
    pair_orders = pair_orders.filter(
        col("account_cd") == when(is_buy(), paid).otherwise(bought)
    )
    latest_orders = (
        with_open_statuses(pair_orders, books, has_status(ACTIVE))
        .orderBy(_newest_first())
        .limit(depth)
    )
    exploded_orders = latest_orders.withColumn(
        "status_no", explode(sequence(lit(1), least("open_statuses", lit(depth))))
    )
    return (
        exploded_orders.select("order_id", "order_type_code", "order_amt", "order_dttm")
        .orderBy(_newest_first())
        .limit(depth)
    )


def order_books_all_pairs(
    spark: SparkSession, source: Source, *, depth: int = 10
) -> DataFrame:
    """Return each pair's latest currently active orders across both sides, with their rank in ``place``."""
    books = open_books(spark, source)
    active_orders = with_pair(
        currently(books.spot_orders, books, has_status(ACTIVE)), books
    )
    latest_orders = top_n_per_group(
        active_orders, ["base_cd", "quote_cd"], _newest_first(), depth, "place"
    )
    return latest_orders.select(
        "order_id",
        "base_cd",
        "quote_cd",
        "place",
        "order_type_code",
        "order_amt",
        "order_dttm",
    )


def order_book_depth_asof(
    spark: SparkSession, source: Source, *, at: str = PEAK_MIDDLE
) -> DataFrame:
    """Return each pair's full price ladder as of ``at``, ranked best price first, with cumulative amounts."""
    books = open_books(spark, source)
    active_orders = books.spot_orders.join(
        order_history(books).at(timestamp_literal(at), has_status(ACTIVE)),
        "order_id",
        "left_semi",
    )
    levels = with_pair(active_orders, books).groupBy(*BOOK_SIDE_KEYS, "price_rate")
    levels = levels.agg(
        count("*").alias("order_count"), total(F.sum("order_amt")).alias("level_amt")
    )
    price_priority = when(is_buy(), -col("price_rate")).otherwise(col("price_rate"))
    ladder = with_ordered(
        materialize(levels),
        BOOK_SIDE_KEYS,
        [price_priority],
        level_no=row_number(),
        cumulative_amt=running_sum("level_amt", WIDE_DECIMAL),
    )
    return ladder.withColumn("cumulative_amt", total("cumulative_amt"))


def hourly_active_orders(
    spark: SparkSession,
    source: Source,
    *,
    start: str = TRADING_START,
    end: str = BOOKS_DATE,
) -> DataFrame:
    """Return the count and amount of active orders per pair and side at each hour from ``start`` through ``end``.

    To avoid exploding orders into one row per active hour, each emits a positive delta on entering the book and
    a negative delta on leaving. The running sum then covers only a small set of hourly aggregates per pair.
    """
    books = open_books(spark, source)
    active_ranges = lookup_join(
        _active_hour_ranges(books, start, end), books.spot_orders, "order_id"
    )
    entry_event = struct(col("first").alias("hour"), lit(1).alias("sign"))
    exit_event = struct(col("beyond").alias("hour"), lit(-1).alias("sign"))
    deltas = (
        with_pair(active_ranges, books)
        .select(*BOOK_SIDE_KEYS, "order_amt", inline(array(entry_event, exit_event)))
        .groupBy(*BOOK_SIDE_KEYS, "hour")
        .agg(
            F.sum("sign").alias("orders"),
            to_wide_decimal(F.sum(col("sign") * col("order_amt"))).alias("amount"),
        )
    )
    side_window = Window.partitionBy(*BOOK_SIDE_KEYS).orderBy("hour")
    running_totals = deltas.withColumns(
        {
            "order_count": F.sum("orders").over(side_window),
            "active_amt": total(F.sum("amount").over(side_window)),
            "next_change": lead("hour").over(side_window),
        }
    ).filter(col("order_count") > 0)
    hourly = running_totals.withColumn(
        "hour", explode(sequence("hour", col("next_change") - 1))
    )
    hour_dttm = timestamp_literal(start) + col("hour") * interval_seconds(
        _SECONDS_PER_HOUR
    )
    return hourly.select(
        hour_dttm.alias("hour_dttm"), *BOOK_SIDE_KEYS, "order_count", "active_amt"
    )


def order_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per day, pair and side by current status, with the number traded and median seconds to first trade."""
    books = open_books(spark, source)
    first_trades = (
        trade_sides(books.trades)
        .groupBy("order_id")
        .agg(F.min("transaction_dttm").alias("traded_at"))
    )
    orders = books.spot_orders.join(
        order_history(books).current("order_status_code"), "order_id", "left"
    )
    orders = with_pair(
        orders.join(first_trades, "order_id", "left"), books
    ).withColumns(
        {
            "order_date": to_date("order_dttm"),
            "wait": seconds_between(col("order_dttm"), col("traded_at")),
        }
    )
    group_keys = ["order_date", *BOOK_SIDE_KEYS]
    stage_counts = [
        count_if(has_status(code)).alias(stage)
        for stage, code in _FUNNEL_STAGES.items()
    ]
    wait_histogram = materialize(
        orders.groupBy(*group_keys, "wait").agg(
            count("*").alias("count"), *stage_counts
        )
    )

    has_traded = col("wait").isNotNull()
    counts = wait_histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("placed"),
        *(F.sum(stage).alias(stage) for stage in _FUNNEL_STAGES),
        F.sum(col("count") - sum(col(stage) for stage in _FUNNEL_STAGES)).alias(
            "other"
        ),
        F.sum(when(has_traded, col("count")).otherwise(0)).alias("traded"),
    )
    return counts.join(
        exact_quantiles(
            wait_histogram.filter(has_traded), group_keys, "wait", {"median_wait": 0.5}
        ),
        group_keys,
        "left",
    )


def _newest_first() -> list[Column | str]:
    return [desc("order_dttm"), "order_id"]


def _active_hour_ranges(books: Books, start: str, end: str) -> DataFrame:
    """Return each order's ACTIVE periods as disjoint ``[first, beyond)`` ranges of hour offsets from ``start``."""

    def to_hour_offset(timestamp: Column) -> Column:
        return seconds_between(timestamp_literal(start), timestamp) / _SECONDS_PER_HOUR

    start_hour = greatest(ceil(to_hour_offset(col("valid_from"))), lit(0)).cast("long")
    end_hour_exclusive = least(
        ceil(to_hour_offset(col("valid_to"))),
        floor(to_hour_offset(timestamp_literal(end))) + 1,
    ).cast("long")
    ranges = books.order_statuses.filter(
        has_status(ACTIVE) & col("order_id").isNotNull()
    )
    ranges = ranges.select(
        "order_id", start_hour.alias("first"), end_hour_exclusive.alias("beyond")
    ).filter("first < beyond")
    # Keep one range per order and start hour to bound the partition size of the window below.
    longest_ranges = ranges.groupBy("order_id", "first").agg(
        F.max("beyond").alias("beyond")
    )
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return longest_ranges.withColumn(
        "first", greatest("first", F.max("beyond").over(preceding_window))
    ).filter("first < beyond")
