"""Moving averages and correlation for price series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, least, lit, stddev_pop, try_divide, when

from tallyhouse.functions.money import amount_or_zero
from tallyhouse.operators.ordered import row_number, lag, with_ordered


def smoothed_prices(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a chronological ``seq_no`` and a trailing three-row ``moving_avg`` of the price to each series.

    Uses decimal arithmetic so that equal averages yield identical doubles and a constant series stays exactly constant.
    """
    lagged_df = with_ordered(
        orders,
        by,
        ["order_dttm", "order_id"],
        seq_no=row_number(),
        _last=lag("price_rate", 1),
        _last_but_one=lag("price_rate", 2),
    )
    window_sum = (
        amount_or_zero("price_rate")
        + amount_or_zero("_last")
        + amount_or_zero("_last_but_one")
    ).cast("decimal(16,12)")
    scaled_mean = window_sum * (6 / least("seq_no", lit(3))).cast("decimal(1,0)")
    return lagged_df.withColumn("moving_avg", scaled_mean.cast("double") / 6).drop(
        "_last", "_last_but_one"
    )


def pearson(x: str, y: str) -> Column:
    """Aggregate the Pearson correlation to three decimals. Null if either column is constant, where ``corr`` would fail."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    ).cast("decimal(5,3)")
