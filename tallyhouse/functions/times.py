"""Wall-clock arithmetic on ``timestamp_ntz`` that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from tallyhouse.model import TIMESTAMP

# Sentinel valid_to for a status that is still current.
OPEN_END = "9999-01-01 00:00:00"


def timestamp_literal(text: str) -> Column:
    """Return a timestamp literal for an ISO date or timestamp string."""
    return lit(text).cast(TIMESTAMP)


def open_end() -> Column:
    return timestamp_literal(OPEN_END)


def interval_seconds(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("long")


def is_on_dates(column: str, dates: Sequence[str]) -> Column:
    """Check whether a timestamp falls on any of the ISO dates, using range filters to allow predicate pushdown."""
    ts = col(column)
    return reduce(
        or_,
        [
            (ts >= timestamp_literal(date))
            & (ts < timestamp_literal(date) + interval_seconds(86_400))
            for date in dates
        ],
        lit(False),
    )
