"""The client status history, maintained from a stream of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.model import CLIENT_STATUSES, STATUS_FEED
from tallyhouse.operators.history import close_superseded_rows, closing_time
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.loading.intake import ValidatedFeed
from tallyhouse.sources.books import Books
from tallyhouse.sources.store import Changes, Upsert
from tallyhouse.streaming.runner import TriggerConfig, StreamJob

LIVE_CLIENT_STATUSES = "live_client_statuses"

_STORED, _FEED = "stored", "feed"


def stream_client_statuses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Merge the status feed into the stored history (SCD Type 2), closing each open row at its client's next change.

    Late-arriving changes are ordered by ``feed_id``: each row retains its original ``valid_to``, and validity
    intervals are recomputed for the clients in each batch. Rows are keyed by ``origin`` and ``row_id``.
    """
    job = StreamJob(spark, "client_statuses", source, output, pace)
    return (
        job.run(job.unique_rows(STATUS_FEED), _merge)
        .table(LIVE_CLIENT_STATUSES)
        .drop("sent_valid_to")
    )


def _merge(batch: DataFrame, books: Books) -> Changes:
    feed = ValidatedFeed.of(batch, STATUS_FEED, books)
    new_rows = _history_rows(feed.valid, _FEED, STATUS_FEED.key)
    if (history := books.find(LIVE_CLIENT_STATUSES)) is None:
        existing_rows = _history_rows(
            books.client_statuses, _STORED, CLIENT_STATUSES.key
        )
    else:
        existing_rows = lookup_join(
            history, new_rows.select("client_id").distinct(), "client_id", "left_semi"
        )

    is_from_feed = col("origin") == _FEED
    reopened = existing_rows.unionByName(new_rows).withColumn(
        "valid_to", col("sent_valid_to")
    )
    with_origin_order = reopened.withColumn("era", is_from_feed.cast("int"))
    updated_history = close_superseded_rows(
        with_origin_order,
        "client_id",
        ["era", "row_id"],
        when(is_from_feed, closing_time()),
    )
    return {
        LIVE_CLIENT_STATUSES: Upsert(updated_history.drop("era"), ["origin", "row_id"]),
        **feed.quarantine(),
    }


def _history_rows(df: DataFrame, origin: str, id_col: str) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        col(id_col).alias("row_id"),
        *CLIENT_STATUSES.columns[1:],
        col("valid_to").alias("sent_valid_to"),
    )
