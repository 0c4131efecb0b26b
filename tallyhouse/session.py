"""Spark session setup, library settings and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


@dataclass(frozen=True)
class Setting:
    """A positive integer tuning option read from the session config. It affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Number of rows per group that a window function processes at a time.
WINDOW_SLICE_ROWS = Setting("spark.tallyhouse.windowSliceRows", 131_072)
# Number of rows per client or order book that one task processes sequentially.
SEQUENCE_SLICE_ROWS = Setting("spark.tallyhouse.sequenceSliceRows", 524_288)
# Maximum status history length for using an array lookup instead of a temporal join.
SHORT_HISTORY_ROWS = Setting("spark.tallyhouse.shortHistoryRows", 64)
# Estimated table size up to which avoiding a shuffle is not worth an extra Spark job.
SMALL_TABLE_BYTES = Setting("spark.tallyhouse.smallTableBytes", 4 << 20)


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. Omit ``master`` and driver ``memory`` under ``spark-submit``.

    The jobs also run in any other session; they rely only on adaptive query execution (enabled by default)
    to split skewed joins.
    """
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **({"spark.driver.memory": memory} if memory else {}),
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set in the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` for each item concurrently, so that short Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
