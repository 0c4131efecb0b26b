"""Run the five standard reports as a single job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.defaults import (
    MAIN_CURRENCIES,
    PEAK_END,
    PEAK_MIDDLE,
    PEAK_START,
    REPORT_DAY,
    VALUATION_CURRENCY,
)
from tallyhouse.plans.reports.holdings import trader_pnl
from tallyhouse.plans.reports.order_books import order_book
from tallyhouse.plans.reports.prices import pair_day_stats, price_correlation
from tallyhouse.plans.reports.revenue import trade_profit
from tallyhouse.sources.books import Source, open_books
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import scratch_scope


def run_report_suite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    day: str = REPORT_DAY,
    profit_window: Sequence[str] = (PEAK_MIDDLE, PEAK_END),
    correlation_window: Sequence[str] = (PEAK_START, PEAK_END),
    quote: str = VALUATION_CURRENCY,
    stats_code: str = "eth",
    book_code: str = "bch",
    correlated_codes: Sequence[str] = ("ltc", "eth"),
    pnl_codes: Sequence[str] = MAIN_CURRENCIES,
) -> DataFrame:
    """Write the five standard reports from one snapshot, each to its own directory, overwriting previous output.

    Returns each report's row count and the sum of one of its columns as a control total.
    """
    books = open_books(spark, source)
    exports = Exports(spark, output)
    (profit_start, profit_end), (start, end), (first, second) = (
        profit_window,
        correlation_window,
        correlated_codes,
    )
    with scratch_scope(spark):
        correlation = price_correlation(
            spark, books, first=first, second=second, quote=quote, start=start, end=end
        )
        reports = {
            "trade_profit": (
                trade_profit(spark, books, start=profit_start, end=profit_end),
                "total",
            ),
            "pair_day_stats": (
                pair_day_stats(spark, books, day=day, bought=stats_code, sold=quote),
                "volume",
            ),
            "trader_pnl": (trader_pnl(spark, books, codes=pnl_codes), pnl_codes[0]),
            "order_book": (
                order_book(spark, books, bought=book_code, paid=quote),
                "order_amt",
            ),
            "price_correlation": (correlation, "pearson_corr"),
        }
        exports.replace({name: report for name, (report, _) in reports.items()})
    return union_all(
        _summarize_report(name, exports.read(name), sum_col)
        for name, (_, sum_col) in reports.items()
    )


def _summarize_report(name: str, report: DataFrame, sum_col: str) -> DataFrame:
    return report.agg(lit(name), count("*"), total(F.sum(sum_col))).toDF(
        "report", "row_count", "control_total"
    )
