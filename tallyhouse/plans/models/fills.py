"""Predict the probability that an admitted order is filled.

Fills depend on how aggressively an order is priced for its pair and how common its lot size is. Both are
measured against orders from earlier hours to avoid look-ahead bias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    percentile,
    rint,
    sqrt,
    tanh,
    when,
)

from tallyhouse.functions.times import timestamp_literal, is_on_dates, seconds_between
from tallyhouse.model import ACTIVE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.matching import traded_orders
from tallyhouse.plans.defaults import REPORT_DAY
from tallyhouse.plans.terms import (
    base_and_quote,
    orders_ever_in_status,
    is_buy,
    with_owner,
)
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

FILL_MODEL = "fill_model"

_PAIR_KEYS = ["base", "quote"]
_BOOK_KEYS = ["order_amt", *_PAIR_KEYS]
# A lot size is common if it accounts for more than this share of a pair's prior orders.
_COMMON_LOT_SHARE = 0.005
# Lookback for a pair's reference price, counting only hours that have orders.
_PRICE_HOURS = 6
# Scales of relative price difference to which the price features are sensitive.
_PRICE_SCALES = (0.003, 0.01, 0.03, 0.1)
_FEATURE_COUNT = 2 * len(_PRICE_SCALES) + 5


def order_fill_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    day: str = REPORT_DAY,
) -> DataFrame:
    """Train on the admitted orders placed before ``day``, save the model, and score those placed on ``day``.

    Trades involving an order placed on or after ``day`` are excluded from training to prevent label leakage.
    Returns each scored order's ``fill_probability`` and whether it was ``filled``.
    """
    books = open_books(spark, source)
    store = Store(spark, output)
    admitted = materialize(_admitted_orders_with_features(books))
    is_before_cutoff = col("order_dttm") < timestamp_literal(day)
    holdout_order_ids = books.spot_orders.filter(~is_before_cutoff).select("order_id")
    training_trades = books.trades
    for join_key in ("order_a_id", "order_b_id"):
        training_trades = lookup_join(
            training_trades, holdout_order_ids.toDF(join_key), join_key, "left_anti"
        )
    model = _train(_with_fill_label(admitted.filter(is_before_cutoff), training_trades))

    model_dir = store.new_folder(FILL_MODEL)
    model.save(f"{store.folder}/{model_dir}")
    store.commit({}, marks={FILL_MODEL: model_dir})
    return _score(model, admitted, books, day)


def score_order_fills(
    spark: SparkSession, source: Source, output: str, *, day: str = REPORT_DAY
) -> DataFrame:
    """Score the admitted orders placed on ``day`` with the latest model ``order_fill_model`` saved in ``output``."""
    books = open_books(spark, source)
    store = Store(spark, output)
    model = GeneralizedLinearRegressionModel.load(
        f"{store.folder}/{store.version.marks[FILL_MODEL]}"
    )
    return _score(model, _admitted_orders_with_features(books), books, day)


def _train(orders: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression by iteratively reweighted least squares, which needs few passes over the data."""
    training_data = orders.select(
        "features", col("filled").cast("double").alias("label")
    )
    # Add both labels for all-zero and all-one features, so the fit has a unique solution even on degenerate data.
    row_id = col("id")
    synthetic_cols = array_repeat((row_id > 1).cast("double"), _FEATURE_COUNT), (
        row_id % 2
    ).cast("double")
    training_data = training_data.union(
        orders.sparkSession.range(4, numPartitions=1).select(*synthetic_cols)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, predictionCol="fill_probability"
    )
    return estimator.fit(
        materialize(training_data).withColumn("features", array_to_vector("features"))
    )


def _score(
    model: GeneralizedLinearRegressionModel, admitted: DataFrame, books: Books, day: str
) -> DataFrame:
    orders = _with_fill_label(
        admitted.filter(is_on_dates("order_dttm", [day])), books.trades
    )
    scored = model.transform(orders.withColumn("features", array_to_vector("features")))
    return scored.select("order_id", "filled", "fill_probability")


def _with_fill_label(orders: DataFrame, trades: DataFrame) -> DataFrame:
    filled = traded_orders(trades).withColumn("filled", lit(True))
    return orders.join(filled, "order_id", "left").fillna({"filled": False})


def _admitted_orders_with_features(books: Books) -> DataFrame:
    """Return the orders that were ever ACTIVE, with ``features`` computed from prior orders of any status."""
    base, quote = base_and_quote("account_currency_id", "order_currency_id")
    hour = floor(
        seconds_between(timestamp_literal("1970-01-01"), col("order_dttm")) / 3600
    ).cast("long")
    orders = with_owner(books.spot_orders, books, "left")
    orders = orders.withColumns(
        {"base": base, "quote": quote, "hour": hour, "log_price": log("price_rate")}
    )
    admitted = orders.join(
        orders_ever_in_status(books, ACTIVE), "order_id", "left_semi"
    )
    admitted = lookup_join(
        admitted, _prior_book_counts(orders), [*_BOOK_KEYS, "hour"], "left"
    )
    admitted = lookup_join(
        admitted, materialize(_prior_pair_stats(orders)), [*_PAIR_KEYS, "hour"], "left"
    )
    return admitted.select(
        "order_id", "order_dttm", _build_features().alias("features")
    )


def _prior_hours_window(
    by: Sequence[str], frame_start: int = Window.unboundedPreceding
) -> WindowSpec:
    """Return a window over prior hourly aggregates, which limits each partition to one row per hour."""
    return Window.partitionBy(*by).orderBy("hour").rowsBetween(frame_start, -1)


def _prior_book_counts(orders: DataFrame) -> DataFrame:
    hourly = orders.groupBy(*_BOOK_KEYS, "hour").count()
    return hourly.select(
        *_BOOK_KEYS,
        "hour",
        F.sum("count").over(_prior_hours_window(_BOOK_KEYS)).alias("same_book"),
    ).dropna()


def _prior_pair_stats(orders: DataFrame) -> DataFrame:
    """Return the prior order count and reference log price for each pair and hour.

    The reference price is a median of hourly medians, making it robust to outliers such as mistyped prices.
    Rounding the log prices keeps cardinality low, so the exact median needs only a small histogram.
    """
    median = F.median(rint(col("log_price") * 1000) / 1000).alias("median")
    hourly = orders.groupBy(*_PAIR_KEYS, "hour").agg(count("*").alias("count"), median)
    reference_log_price = (
        percentile("median", 0.5)
        .over(_prior_hours_window(_PAIR_KEYS, -_PRICE_HOURS))
        .alias("going_log_price")
    )
    return hourly.select(
        *_PAIR_KEYS,
        "hour",
        F.sum("count").over(_prior_hours_window(_PAIR_KEYS)).alias("same_pair"),
        reference_log_price,
    )


def _build_features() -> Column:
    price_aggressiveness = (col("log_price") - col("going_log_price")) * when(
        is_buy(), 1
    ).otherwise(-1)
    lot_share = coalesce(col("same_book") / col("same_pair"), lit(0.0))
    is_common_lot = (lot_share > _COMMON_LOT_SHARE).cast("double")
    price_features = [tanh(price_aggressiveness / scale) for scale in _PRICE_SCALES]
    features = [
        *price_features,
        *(feature * is_common_lot for feature in price_features),
        is_common_lot,
        (lot_share > 0).cast("double"),
        sqrt(lot_share),
        is_buy().cast("double"),
        (col("base").isNull() | col("quote").isNull()).cast("double"),
    ]
    return array(*(coalesce(feature, lit(0.0)) for feature in features))
