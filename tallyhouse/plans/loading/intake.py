"""Feed ingestion: deduplicate, skip already processed rows, validate and quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.model import REJECTED_CHECK, Feed
from tallyhouse.operators.constraints import validate_feed
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.keys import split_by_key_uniqueness
from tallyhouse.sources.books import Books
from tallyhouse.sources.scratch import is_small, materialize
from tallyhouse.sources.store import Append, Changes


def deduplicate_feed(books: Books, feed: Feed) -> DataFrame:
    """Deduplicate the feed by key. For large feeds, only rows with duplicate keys are shuffled."""
    df = books.table(feed.name)
    if is_small(df):
        return df.dropDuplicates([feed.key])
    unique_rows, duplicate_rows = split_by_key_uniqueness(df, feed.key)
    return unique_rows.union(duplicate_rows.dropDuplicates([feed.key]))


def get_invalid_rows(books: Books, feed: Feed) -> DataFrame | None:
    """Return quarantined rows that failed validation, excluding those rejected for insufficient funds."""
    quarantine = books.find(feed.quarantine)
    return (
        None
        if quarantine is None
        else quarantine.filter(col("reason") != REJECTED_CHECK)
    )


def get_unprocessed_rows(books: Books, feed: Feed, journal_table: str) -> DataFrame:
    """Return feed rows that are neither in the job's ``journal_table`` nor already quarantined as invalid.

    Both tables grow without bound, so they are filtered to ids at or above the feed's minimum id.
    """
    df = deduplicate_feed(books, feed)
    in_key_range = col(feed.key) >= books.table(feed.name).agg(F.min(feed.key)).scalar()
    for processed in (books.find(journal_table), get_invalid_rows(books, feed)):
        if processed is not None:
            df = df.join(processed.filter(in_key_range), feed.key, "left_anti")
    return df


@dataclass(frozen=True)
class ValidatedFeed:
    """Feed rows with validation results. ``set_aside`` holds invalid rows already quarantined by another job."""

    feed: Feed
    checked: DataFrame
    set_aside: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, feed: Feed, books: Books) -> ValidatedFeed:
        return cls(
            feed,
            materialize(validate_feed(df, feed, books.table)),
            get_invalid_rows(books, feed),
        )

    @classmethod
    def of_unseen(cls, books: Books, feed: Feed, journal_table: str) -> ValidatedFeed:
        """Validate only the unprocessed feed rows.

        No row is processed twice, provided the job commits its valid rows to ``journal_table`` with its other changes.
        """
        return cls(
            feed,
            materialize(
                validate_feed(
                    get_unprocessed_rows(books, feed, journal_table), feed, books.table
                )
            ),
        )

    @property
    def valid(self) -> DataFrame:
        """The valid rows with their typed values."""
        return self.checked.filter(col("reason").isNull()).select(self.feed.columns)

    def quarantine(self, declined: DataFrame | None = None) -> Changes:
        """Build the change that quarantines invalid rows, and any valid rows in ``declined``, with their raw values."""
        rejected = self.checked.filter(col("reason").isNotNull())
        if self.set_aside is not None:
            already_quarantined = self.set_aside.filter(
                col(self.feed.key) >= rejected.agg(F.min(self.feed.key)).scalar()
            )
            rejected = rejected.join(already_quarantined, self.feed.key, "left_anti")
        if declined is not None:
            unfunded_rows = KeySet.of(declined, self.feed.key).keep(
                self.checked, self.feed.key
            )
            rejected = rejected.unionByName(
                unfunded_rows.withColumn("reason", lit(REJECTED_CHECK))
            )
        return {
            self.feed.quarantine: Append(
                rejected.select(self.feed.key, "sent.*", "reason")
            )
        }
