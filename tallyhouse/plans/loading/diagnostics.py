"""Parsing and validation diagnostics that help feed producers fix their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DataType

from tallyhouse.functions.parsing import (
    is_number,
    needs_rounding,
    parse_money,
    parse_time,
)
from tallyhouse.model import (
    CHECK,
    FEEDS,
    MISSING,
    TIMESTAMP,
    MONEY,
    TOO_LONG,
    UNREADABLE,
    Feed,
)
from tallyhouse.operators.constraints import explode_where, feed_rules, cast_feed
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loading.intake import deduplicate_feed
from tallyhouse.sources.books import Books, Source, open_books
from tallyhouse.sources.store import Replace, Store

# Maps each rejection reason to its constraint type.
_CONSTRAINTS = {
    MISSING: "not_null",
    UNREADABLE: "type",
    TOO_LONG: "too_long",
    CHECK: "check",
}


def parse_feed_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw feed timestamp with its parsed value at second precision, or null if parsing fails."""
    return _raw_values_of_type(open_books(spark, source), TIMESTAMP).withColumn(
        "parsed", parse_time(col("raw_text"))
    )


def conform_feed_decimals(spark: SparkSession, source: Source) -> DataFrame:
    """Cast feed amounts and prices to the stored type and label each as exact, rounded, overflow or unreadable."""
    raw_text = col("raw_text")
    parse_status = (
        when(
            col("conformed").isNull(),
            when(is_number(raw_text), "overflow").otherwise("unreadable"),
        )
        .when(needs_rounding(raw_text), "rounded")
        .otherwise("exact")
    )
    raw_values = _raw_values_of_type(open_books(spark, source), MONEY)
    return (
        raw_values.withColumn("conformed", parse_money(raw_text))
        .withColumn("verdict", parse_status)
        .drop("raw_text")
    )


def feed_constraint_violations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all not-null, type, length and check constraint violations per feed row. Foreign keys are not checked."""
    books = open_books(spark, source)
    violations = union_all(_violations(books, feed) for feed in FEEDS)
    return Store(spark, output).write("feed_constraint_violations", Replace(violations))


def _violations(books: Books, feed: Feed) -> DataFrame:
    def build_violation(column: str, reason: str) -> Column:
        raw_text = col("sent")[column].cast("string")
        return struct(
            lit(column).alias("column_name"),
            lit(_CONSTRAINTS[reason]).alias("violation"),
            raw_text.alias("raw_text"),
        )

    violation = explode_where(
        (rule.broken, build_violation(rule.column, rule.reason))
        for rule in feed_rules(feed)
    )
    violations = cast_feed(deduplicate_feed(books, feed), feed).select(
        feed.key, violation.alias("broken")
    )
    return violations.select(lit(feed.name).alias("feed"), feed.key, "broken.*")


def _raw_values_of_type(books: Books, target_type: DataType) -> DataFrame:
    """Unpivot the feed columns declared as ``target_type`` into one row per non-null raw value."""
    dfs = []
    for feed in FEEDS:
        if columns := [
            field.name for field in feed.payload if field.type == target_type
        ]:
            unpivoted = deduplicate_feed(books, feed).unpivot(
                feed.key, columns, "column_name", "raw_text"
            )
            dfs.append(unpivoted.select(lit(feed.name).alias("feed"), "*"))
    return union_all(dfs).filter(col("raw_text").isNotNull())
