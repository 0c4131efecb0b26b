"""Publish the shared views as Parquet exports and SQL temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.masking import register_masking_functions
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.reports.holdings import client_portfolio
from tallyhouse.plans.reports.prices import price_quartiles
from tallyhouse.plans.sharing import views
from tallyhouse.session import run_concurrently
from tallyhouse.sources.books import Source, open_books
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.scratch import scratch_scope

SHARED_VIEWS = (
    views.account_view,
    views.client_view,
    views.client_status_view,
    views.currency_view,
    views.fee_rate_view,
    views.order_view,
    views.order_status_view,
    views.trade_view,
    views.transfer_view,
    price_quartiles,
    client_portfolio,
)


def publish_views(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export each shared view to a Parquet directory, then register the views and masking functions for SQL.

    Republishing overwrites all views. Returns the row and column counts of each registered view.
    """
    books = open_books(spark, source)
    exports = Exports(spark, output)
    with scratch_scope(spark):
        exports.replace(
            dict(
                run_concurrently(
                    spark,
                    lambda view: (view.__name__, view(spark, books)),
                    SHARED_VIEWS,
                )
            )
        )
    return union_all(
        _size(spark.table(name), name) for name in register_views(spark, exports.folder)
    )


def register_views(spark: SparkSession, export_dir: str) -> list[str]:
    """Register the views published in ``export_dir`` and the masking functions, and return the view names."""
    exports = Exports(spark, export_dir)
    view_names = [view.__name__ for view in SHARED_VIEWS]
    for name in view_names:
        exports.read(name).createOrReplaceTempView(name)
    register_masking_functions(spark)
    return view_names


def _size(view: DataFrame, name: str) -> DataFrame:
    return view.agg(lit(name), count("*"), lit(len(view.columns))).toDF(
        "view_name", "row_count", "column_count"
    )
