"""Audits for likely data entry errors in rows that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tallyhouse.model import SPOT_ORDERS, TRADES, TRANSFERS, Table
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.terms import with_pair
from tallyhouse.sources.books import Source, open_books
from tallyhouse.sources.scratch import materialize


def repeated_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per group of duplicate transfers, orders or trades stored under different ids.

    Reports count every duplicate, and settlement pays out every duplicate trade.
    """
    books = open_books(spark, source)

    def count_copies(table: Table) -> DataFrame:
        id_bounds = [
            F.min(table.key).alias("first_id"),
            F.max(table.key).alias("last_id"),
        ]
        counts = (
            books.table(table.name)
            .groupBy(table.columns[1:])
            .agg(*id_bounds, count("*").alias("copies"))
        )
        return counts.select(
            lit(table.name).alias("table_name"), "first_id", "last_id", "copies"
        )

    return union_all(map(count_copies, (TRANSFERS, SPOT_ORDERS, TRADES))).filter(
        col("copies") > 1
    )


def mistyped_prices(
    spark: SparkSession, source: Source, *, factor: float = 4.0
) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below the daily median for their currency pair.

    These outliers can still trade and set the latest price used for portfolio valuation.
    """
    books = open_books(spark, source)
    group_keys = ["order_date", "base_cd", "quote_cd"]
    orders = with_pair(books.spot_orders, books).withColumn(
        "order_date", to_date("order_dttm")
    )
    frequencies = materialize(orders.groupBy(*group_keys, "price_rate").count())
    medians = materialize(
        exact_quantiles(frequencies, group_keys, "price_rate", {"median_price": 0.5})
    )
    price = col("price_rate").cast("double")
    median = col("median_price")
    outliers = lookup_join(orders, medians, group_keys).filter(
        (price > median * factor) | (price * factor < median)
    )
    return outliers.select(
        "order_id", *group_keys, "order_type_code", "price_rate", "median_price"
    )
