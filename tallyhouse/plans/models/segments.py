"""Cluster traders into segments by activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p

from tallyhouse.model import REPLENISHMENT, WITHDRAWAL
from tallyhouse.operators.matching import traded_orders
from tallyhouse.plans.terms import owners
from tallyhouse.session import run_concurrently
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.scratch import materialize, materialize_with_count

_COUNT_COLUMNS = ["order_count", "traded_count", "deposit_count", "withdrawal_count"]


def trader_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, attempts: int = 3
) -> DataFrame:
    """Assign each trader a ``segment`` for fee tier reviews, using k-means on four log-transformed activity counts.

    Traders with identical counts are aggregated into one weighted point, so training runs on far fewer rows
    than there are traders. Fits ``attempts`` models with different seeds and keeps the lowest-cost one.
    """
    traders = materialize(_activity_counts(open_books(spark, source)))
    points, point_count = materialize_with_count(
        traders.groupBy(*_COUNT_COLUMNS).count()
    )
    segments = min(segments, point_count)
    if segments < 2:
        return traders.withColumn("segment", lit(0))
    features = array_to_vector(array(*(log1p(name) for name in _COUNT_COLUMNS)))
    points = points.withColumn("features", features)
    estimator = KMeans(
        k=segments,
        initSteps=segments,
        maxIter=100,
        tol=2e-3,
        weightCol="count",
        predictionCol="segment",
    )
    models = run_concurrently(
        spark,
        lambda seed: estimator.fit(points, {estimator.seed: seed}),
        range(attempts),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(traders.withColumn("features", features)).drop(
        "features"
    )


def _activity_counts(books: Books) -> DataFrame:
    traded = traded_orders(books.trades).withColumn("traded", lit(True))
    orders = books.spot_orders.join(traded, "order_id", "left").groupBy("account_id")
    orders = orders.agg(
        count("*").alias("order_count"), count("traded").alias("traded_count")
    )
    operation_code = col("operation_code")
    transfers = books.transfers.groupBy("account_id").agg(
        count_if(operation_code == REPLENISHMENT).alias("deposit_count"),
        count_if(operation_code == WITHDRAWAL).alias("withdrawal_count"),
    )
    account_activity = (
        owners(books)
        .join(orders, "account_id", "left")
        .join(transfers, "account_id", "left")
    )
    client_activity = account_activity.groupBy("client_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return (
        books.traders.select("client_id")
        .join(client_activity, "client_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
