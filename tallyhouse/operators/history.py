"""Status histories (SCD Type 2): each of an owner's rows is valid over ``[valid_from, valid_to)``.

Intervals may overlap or be inverted, and an owner may have several open rows. When several rows apply,
the most recently inserted one, which has the highest id, takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.times import micros_between, timestamp_literal, open_end
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.key_sets import prune_for_join
from tallyhouse.operators.keys import split_by_key_uniqueness
from tallyhouse.operators.ordered import last_non_null_before, with_ordered
from tallyhouse.session import SHORT_HISTORY_ROWS
from tallyhouse.sources.scratch import is_small, materialize

# Bits needed for any microsecond offset within years 1 to 9999.
_TIME_BITS = 59


def is_open() -> Column:
    return col("valid_to") == open_end()


@dataclass(frozen=True)
class History:
    """A history table, with the names of its owner and id columns."""

    rows: DataFrame
    owner: str
    row_id: str

    def open_rows(self) -> DataFrame:
        """Return the open rows with a non-null owner."""
        return self.rows.filter(is_open() & col(self.owner).isNotNull())

    def current(self, *columns: str) -> DataFrame:
        """Return each owner's current status: the id and the given columns of its latest open row."""
        return self.open_rows().groupBy(self.owner).agg(*self._of_last_row(columns))

    def currently(self, condition: Column, *columns: str) -> DataFrame:
        """Like ``current``, but only for owners whose current status matches ``condition``."""
        return self._last_meeting(self.open_rows(), condition, columns)

    def at(self, timestamp: Column, condition: Column) -> DataFrame:
        """Return the owners whose status as of a fixed ``timestamp`` matches ``condition``."""
        effective_df = self.rows.filter(
            (col("valid_from") <= timestamp) & (timestamp < col("valid_to"))
        )
        return self._last_meeting(effective_df, condition, ())

    def closed_by(
        self, incoming_df: DataFrame, order_col: str, close_time: Column
    ) -> DataFrame:
        """Return the open rows closed by incoming rows, with ``valid_to`` set to the owner's first non-null ``close_time``."""
        closing_by_owner = incoming_df.filter(close_time.isNotNull()).groupBy(
            self.owner
        )
        first_close_times = closing_by_owner.agg(
            min_by(close_time, order_col).alias("valid_to")
        )
        open_rows = prune_for_join(incoming_df, self.open_rows(), self.owner)
        return lookup_join(
            open_rows.drop("valid_to"), first_close_times, self.owner
        ).select(self.rows.columns)

    def with_value_in_force(
        self, facts: DataFrame, at: str, value_col: str
    ) -> DataFrame:
        """Add the owner's ``value_col`` to each fact as of the timestamp in column ``at``, or null if no status applies."""
        return self.with_covering(facts, at, value_col, value_col).withColumn(
            value_col, array_max(value_col)["value"]
        )

    def with_covering(
        self, facts: DataFrame, at: str, value_col: str, name: str
    ) -> DataFrame:
        """Add an array column ``name`` of the owner's statuses valid at the timestamp in column ``at``; null means none.

        Each ``(row_id, value, rows)`` element summarizes ``rows`` statuses with that value and holds their
        highest id. The join never fans out the facts: short histories are joined as a single array, and
        long ones are joined by time bucket.
        """
        is_valid = col(self.owner).isNotNull() & (col("valid_from") < col("valid_to"))
        intervals = self.rows.filter(is_valid).select(
            self.owner,
            col(self.row_id).alias("row_id"),
            col(value_col).alias("value"),
            "valid_from",
            "valid_to",
        )
        max_short_rows = SHORT_HISTORY_ROWS.of(facts.sparkSession)
        hot_owners = (
            intervals.groupBy(self.owner)
            .count()
            .filter(col("count") > max_short_rows)
            .drop("count")
        )
        if hot_owners.isEmpty():
            return _as_of_join_by_array(facts, intervals, self.owner, at, name)

        hot_owners = materialize(hot_owners)
        short_histories = lookup_join(intervals, hot_owners, self.owner, "left_anti")
        long_histories = lookup_join(intervals, hot_owners, self.owner, "left_semi")
        lookup_times = (
            lookup_join(facts, hot_owners, self.owner, "left_semi")
            .select(self.owner, at)
            .distinct()
        )
        bucket_matches = _as_of_join_by_time_bucket(
            lookup_times, long_histories, self.owner, at, "_from_long"
        )
        joined_df = lookup_join(
            _as_of_join_by_array(facts, short_histories, self.owner, at, name),
            bucket_matches,
            [self.owner, at],
            "left",
        )
        return joined_df.withColumn(name, coalesce(name, "_from_long")).drop(
            "_from_long"
        )

    def _of_last_row(self, columns: Sequence[str]) -> list[Column]:
        return [
            F.max(self.row_id).alias(self.row_id),
            *(max_by(name, self.row_id).alias(name) for name in columns),
        ]

    def _last_meeting(
        self, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Return each owner's latest row if it matches. For large inputs, only owners with multiple rows are shuffled."""
        if is_small(df):
            return self._last_of_several(df, condition, columns)
        unique_df, duplicate_df = split_by_key_uniqueness(df, self.owner)
        matched_df = unique_df.filter(condition & isnotnull(self.row_id)).select(
            self.owner, self.row_id, *columns
        )
        return matched_df.unionByName(
            self._last_of_several(duplicate_df, condition, columns)
        )

    def _last_of_several(
        self, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate to each owner's latest row and keep it if it matches ``condition``.

        Compares ids instead of aggregating the condition's columns, because aggregating strings would force a sort.
        """
        latest_match_id = F.max(when(condition, col(self.row_id))).alias(
            "_last_meeting"
        )
        latest_df = df.groupBy(self.owner).agg(
            latest_match_id, *self._of_last_row(columns)
        )
        return latest_df.filter(col("_last_meeting") == col(self.row_id)).drop(
            "_last_meeting"
        )


def close_superseded_rows(
    incoming_df: DataFrame, owner: str, order_cols: Sequence[str], close_time: Column
) -> DataFrame:
    """Close each open row at the next non-null ``close_time`` among its owner's later rows.

    Rows are ordered by the integer ``order_cols``, not by date, so a backdated row produces an
    inverted interval. Rows with a null owner are left unchanged.
    """
    newest_first = [bitwise_not(column) for column in order_cols]
    with_next_df = with_ordered(
        incoming_df, [owner], newest_first, _next=last_non_null_before(close_time)
    )
    is_superseded = is_open() & col(owner).isNotNull() & col("_next").isNotNull()
    return with_next_df.withColumn(
        "valid_to", when(is_superseded, col("_next")).otherwise(col("valid_to"))
    ).drop("_next")


def closing_time() -> Column:
    """Return the time at which a new row closes the open rows.

    Null if the row starts at the open-end sentinel, which leaves them open for a later row to close.
    """
    return nullif(col("valid_from"), open_end())


def _as_of_join_by_array(
    facts: DataFrame, intervals: DataFrame, owner: str, at: str, name: str
) -> DataFrame:
    status = struct("row_id", "value", lit(1).cast("long").alias("rows")).alias(
        "status"
    )
    histories = intervals.groupBy(owner).agg(
        collect_list(struct(status, "valid_from", "valid_to")).alias("_spans")
    )
    matches = F.filter(
        "_spans",
        lambda interval: (interval["valid_from"] <= col(at))
        & (col(at) < interval["valid_to"]),
    )
    return (
        lookup_join(facts, histories, owner, "left")
        .withColumn(name, matches["status"])
        .drop("_spans")
    )


def _as_of_join_by_time_bucket(
    lookup_times: DataFrame, intervals: DataFrame, owner: str, at: str, name: str
) -> DataFrame:
    """Match timestamps to intervals using an equi-join on time buckets instead of a range join.

    Each interval is split exactly into aligned buckets of 2^level microseconds, at most two per level.
    Statuses are aggregated per bucket, and a timestamp falls in one bucket per level, however many intervals overlap.
    """

    def to_micros(column: str) -> Column:
        return micros_between(timestamp_literal("0001-01-01"), col(column))

    level = explode(sequence(lit(0), lit(_TIME_BITS))).alias("_level")
    bounds_df = intervals.select(
        owner,
        "row_id",
        "value",
        to_micros("valid_from").alias("_from"),
        to_micros("valid_to").alias("_to"),
    )
    start_bucket = expr("shiftright(_from - 1, _level) + 1")
    end_bucket = expr("shiftright(_to, _level)")
    boundary_buckets = array(
        when(start_bucket % 2 != 0, start_bucket),
        when(end_bucket % 2 != 0, end_bucket - 1),
    )
    bucketed_df = (
        bounds_df.select("*", level)
        .filter(start_bucket < end_bucket)
        .withColumn("_block", explode(boundary_buckets))
    )
    bucket_statuses = (
        bucketed_df.filter(col("_block").isNotNull())
        .groupBy(owner, "_level", "_block", "value")
        .agg(F.max("row_id").alias("row_id"), count("*").alias("rows"))
    )
    probe_df = lookup_times.withColumn("_tick", to_micros(at)).select("*", level)
    return (
        lookup_join(
            probe_df.withColumn("_block", expr("shiftright(_tick, _level)")),
            bucket_statuses,
            [owner, "_level", "_block"],
        )
        .groupBy(owner, at, "value")
        .agg(F.max("row_id").alias("row_id"), F.sum("rows").alias("rows"))
        .groupBy(owner, at)
        .agg(collect_list(struct("row_id", "value", "rows")).alias(name))
    )
