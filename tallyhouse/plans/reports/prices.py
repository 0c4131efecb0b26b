"""Price reports: bid statistics, price correlations and trade aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyhouse.functions.money import order_value, total
from tallyhouse.functions.times import timestamp_literal, is_on_dates
from tallyhouse.model import DENIED
from tallyhouse.operators.joins import lookup_join, repeat_rows
from tallyhouse.operators.ordered import rows_with_max
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.series import pearson, smoothed_prices
from tallyhouse.plans.defaults import (
    PEAK_END,
    PEAK_START,
    REPORT_DAY,
    VALUATION_CURRENCY,
)
from tallyhouse.plans.terms import (
    currently,
    has_status,
    filter_by_currency,
    is_buy,
    owners,
    pair_name,
    priced_trades,
    with_currency,
    with_open_statuses,
    with_owner,
)
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import materialize

QUARTILES = {"percentile25": 0.25, "percentile50": 0.5, "percentile75": 0.75}


def bids_quoted_in(books: Books, quote: str) -> DataFrame:
    """Return BUY orders of any status quoted in ``quote``, with their account currency code as ``currency_cd``.

    Orders with an unknown account currency are excluded.
    """
    bids = filter_by_currency(
        books.spot_orders.filter(is_buy()), books, "order_currency_id", quote
    )
    accounts = with_currency(
        owners(books), books, "account_currency_id", currency_cd="currency_cd"
    )
    return lookup_join(bids, accounts, "account_id")


def latest_prices(
    spark: SparkSession, source: Source, *, quote: str = VALUATION_CURRENCY
) -> DataFrame:
    """Return each currency's latest bid that is not currently DENIED, including all ties on the timestamp."""
    books = open_books(spark, source)
    bids = currently(bids_quoted_in(books, quote), books, ~has_status(DENIED))
    bids = bids.select(
        "order_id", "account_currency_id", "currency_cd", "price_rate", "order_dttm"
    )
    return rows_with_max(bids, ["account_currency_id"], "order_dttm").drop(
        "account_currency_id"
    )


def price_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact lower quartile, median and upper quartile of bid prices per trading pair.

    Each BUY order is weighted by its number of open statuses other than DENIED, regardless of its amount.
    """
    books = open_books(spark, source)
    frequencies = (
        _open_bids(books)
        .groupBy("trading_pair", "price_rate")
        .agg(F.sum("count").alias("count"))
    )
    return exact_quantiles(
        materialize(frequencies), ["trading_pair"], "price_rate", QUARTILES
    )


def approx_price_quartiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Approximate ``price_quartiles`` with one mergeable sketch per pair.

    The relative rank error is at most about ``1 / accuracy``.
    """
    books = open_books(spark, source)
    bids = repeat_rows(
        _open_bids(books).select("order_id", "trading_pair", "price_rate", "count"),
        "count",
    )
    estimates = percentile_approx(
        col("price_rate").cast("double"), list(QUARTILES.values()), accuracy
    )
    quartiles = [estimates[i].alias(name) for i, name in enumerate(QUARTILES)]
    return bids.groupBy("trading_pair").agg(count("*").alias("order_count"), *quartiles)


def price_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair's full bid history with a sequence number and a trailing three-point moving average."""
    books = open_books(spark, source)
    pair_cols = ["base_currency_id", "quote_currency_id"]
    bids = with_owner(books.spot_orders.filter(is_buy()), books)
    bids = bids.withColumnsRenamed(
        dict(zip(["account_currency_id", "order_currency_id"], pair_cols))
    )
    series = materialize(
        bids.dropna(subset=pair_cols).select(
            "order_id", *pair_cols, "price_rate", "order_dttm"
        )
    )
    return smoothed_prices(series, pair_cols).select(
        "order_id", *pair_cols, "seq_no", "price_rate", "moving_avg"
    )


def price_correlation(
    spark: SparkSession,
    source: Source,
    *,
    first: str = "ltc",
    second: str = "eth",
    quote: str = VALUATION_CURRENCY,
    start: str = PEAK_START,
    end: str = PEAK_END,
) -> DataFrame:
    """Return one row with the Pearson correlation of two currencies' smoothed bids from ``start`` through ``end``.

    The series are aligned by sequence number, not by timestamp, and the longer one is truncated.
    """
    in_window = col("order_dttm").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    bids = bids_quoted_in(open_books(spark, source), quote).filter(
        in_window & col("currency_cd").isin(first, second)
    )
    series = _smooth_bid_prices(bids, ["currency_cd"])

    def get_moving_avg(code: str) -> Column:
        return F.max(when(col("currency_cd") == code, col("moving_avg")))

    points = (
        series.groupBy("seq_no")
        .agg(get_moving_avg(first).alias("x"), get_moving_avg(second).alias("y"))
        .dropna()
    )
    return points.agg(*_correlation_aggregates())


def price_correlation_matrix(
    spark: SparkSession, source: Source, *, quote: str = VALUATION_CURRENCY
) -> DataFrame:
    """Compute ``price_correlation`` per day for every pair of currencies.

    The self-join key is (date, sequence number), which has at most one row per currency regardless of series length.
    """
    bids = bids_quoted_in(open_books(spark, source), quote).filter(
        col("currency_cd") != quote
    )
    series = _smooth_bid_prices(
        bids.withColumn("order_date", to_date("order_dttm")),
        ["order_date", "currency_cd"],
    )
    series = series.select("order_date", "seq_no", "currency_cd", "moving_avg")
    return (
        series.toDF("order_date", "seq_no", "currency_a", "x")
        .join(
            series.toDF("order_date", "seq_no", "currency_b", "y"),
            ["order_date", "seq_no"],
        )
        .filter(col("currency_a") < col("currency_b"))
        .groupBy("order_date", "currency_a", "currency_b")
        .agg(*_correlation_aggregates())
    )


def pair_day_stats(
    spark: SparkSession,
    source: Source,
    *,
    day: str = REPORT_DAY,
    bought: str = "eth",
    sold: str = VALUATION_CURRENCY,
) -> DataFrame:
    """Compute one day's volume, high and low for trades with a buy order in ``bought`` and a sell order in ``sold``.

    Always returns one row, with null values if no trades match.
    """
    books = open_books(spark, source)
    trades = priced_trades(
        books.trades.filter(is_on_dates("transaction_dttm", [day])), books
    )
    return trades.filter((col("buy_cd") == bought) & (col("sell_cd") == sold)).agg(
        *volume_and_range()
    )


def daily_pair_candles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    days: Sequence[str] = (),
) -> DataFrame:
    """Write daily OHLCV candles and the volume-weighted average price (VWAP) per pair, partitioned by date.

    Pass ISO dates in ``days`` to recompute and overwrite only those partitions after late-arriving trades.
    Returns the full table.
    """
    books = open_books(spark, source)
    trades = priced_trades(
        (
            books.trades.filter(is_on_dates("transaction_dttm", days))
            if days
            else books.trades
        ),
        books,
    )
    sort_key = struct("transaction_dttm", "transaction_id")
    volume, high, low = volume_and_range()
    candles = trades.groupBy(
        "trading_pair", to_date("transaction_dttm").alias("trade_date")
    ).agg(
        count("*").alias("trade_count"),
        volume,
        min_by("price_rate", sort_key).alias("open_price"),
        high,
        low,
        max_by("price_rate", sort_key).alias("close_price"),
        try_divide(
            F.sum(order_value()).cast("double"), F.sum("order_amt").cast("double")
        ).alias("vwap"),
    )
    # Clamp the VWAP: floating-point division can put it just outside the day's price range.
    clamped_vwap = least(
        greatest("vwap", col("low").cast("double")), col("high").cast("double")
    )
    candles = candles.withColumn("vwap", when(col("vwap").isNotNull(), clamped_vwap))
    return Exports(spark, output).write_partitions(
        "daily_pair_candles", candles, "trade_date", days
    )


def volume_and_range() -> list[Column]:
    """Return the ``volume``, ``high`` and ``low`` aggregate expressions for priced trades."""
    price = col("price_rate")
    return [
        total(F.sum("order_amt")).alias("volume"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
    ]


def _open_bids(books: Books) -> DataFrame:
    """Return BUY orders with a ``trading_pair`` of known currency names and a ``count`` of open non-DENIED statuses."""
    bids = with_open_statuses(
        books.spot_orders.filter(is_buy()), books, ~has_status(DENIED)
    )
    bids = with_currency(
        with_owner(bids, books), books, "account_currency_id", base_nm="currency_nm"
    )
    bids = with_currency(bids, books, "order_currency_id", quote_nm="currency_nm")
    return bids.select("*", pair_name("base_nm", "quote_nm")).withColumnRenamed(
        "open_statuses", "count"
    )


def _smooth_bid_prices(bids: DataFrame, by: list[str]) -> DataFrame:
    return smoothed_prices(
        materialize(bids.select(*by, "order_dttm", "order_id", "price_rate")), by
    )


def _correlation_aggregates() -> list[Column]:
    return [count("*").alias("points"), pearson("x", "y").alias("pearson_corr")]
