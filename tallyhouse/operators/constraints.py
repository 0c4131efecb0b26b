"""Row-level validation against the model's constraints. A violation flags the row and never fails the job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.parsing import parse_money, parse_time
from tallyhouse.model import (
    CHECK,
    DUPLICATE_KEY,
    MISSING,
    TIMESTAMP,
    MONEY,
    ORPHAN,
    OUT_OF_RANGE,
    TABLES,
    TOO_LONG,
    UNREADABLE,
    Feed,
    Field,
    Table,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.sources.scratch import is_small

ParentLoader = Callable[[str], DataFrame]

_PARSERS = {MONEY: parse_money, TIMESTAMP: parse_time}


class Rule(NamedTuple):
    """A validation rule for one column. ``broken`` is true for rows that violate it, and false or null otherwise."""

    column: str
    reason: str
    broken: Column


def value_rules(field: Field, raw_value: Column | None = None) -> Iterator[Rule]:
    """Yield the validation rules for a field's value. ``raw_value`` is the unparsed input, if available."""
    value = col(field.name)
    if field.required:
        yield Rule(
            field.name, MISSING, (value if raw_value is None else raw_value).isNull()
        )
    if raw_value is not None and field.type in _PARSERS:
        yield Rule(field.name, UNREADABLE, raw_value.isNotNull() & value.isNull())
    if field.max_length is not None:
        yield Rule(field.name, TOO_LONG, char_length(value) > field.max_length)
    if field.codes:
        yield Rule(field.name, CHECK, ~value.isin(*field.codes))
    if field.at_least is not None:
        yield Rule(field.name, CHECK, value < field.at_least)
    if field.above is not None:
        yield Rule(field.name, CHECK, value <= field.above)


def feed_rules(feed: Feed) -> list[Rule]:
    """Return the value rules that apply to the output of ``cast_feed``."""
    return [
        rule
        for field in feed.payload
        for rule in value_rules(field, col("sent")[field.name])
    ]


def cast_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast feed rows to the target table's types, preserving the raw values in the ``sent`` struct."""
    typed_cols = [
        _PARSERS[f.type](col(f.name)).alias(f.name) if f.type in _PARSERS else f.name
        for f in feed.payload
    ]
    return df.select(feed.key, *typed_cols, struct(*feed.columns[1:]).alias("sent"))


def validate_feed(df: DataFrame, feed: Feed, load_parent: ParentLoader) -> DataFrame:
    """Apply ``cast_feed`` and add each row's rejection ``reason``, which is null for valid rows."""
    joined_df, fk_rules = _check_foreign_keys(
        cast_feed(df, feed), feed.links, load_parent
    )
    reason = _first_rejection_reason([*feed_rules(feed), *fk_rules], feed.reasons)
    return joined_df.select(*feed.columns, "sent", reason.alias("reason"))


def validate_fields(
    df: DataFrame, fields: Sequence[Field], load_parent: ParentLoader
) -> DataFrame:
    """Cast the given fields to their declared types and add the first rejection ``reason``, or null if valid."""
    casts = {field.name: col(field.name).try_cast(field.type) for field in fields}
    typed_df = df.withColumns({"_given": struct(*casts), **casts})
    joined_df, rules = _check_foreign_keys(
        typed_df, [field for field in fields if field.parent], load_parent
    )
    for field in fields:
        raw_value = col("_given")[field.name]
        cast_failed = raw_value.isNotNull() & isnull(field.name)
        is_numeric = raw_value.cast("string").try_cast("double").isNotNull()
        rules += [
            Rule(field.name, OUT_OF_RANGE, cast_failed & is_numeric),
            Rule(field.name, UNREADABLE, cast_failed),
        ]
        rules += value_rules(field, raw_value)
    reason = _first_rejection_reason(
        rules, (MISSING, TOO_LONG, OUT_OF_RANGE, UNREADABLE, CHECK, ORPHAN)
    )
    return joined_df.select(*df.columns, reason.alias("reason"))


def find_rejected_keys(
    df: DataFrame, table: Table, load_parent: ParentLoader
) -> DataFrame:
    """Return the distinct keys of typed rows that violate the table's constraints, each with a ``reason``.

    All rows with a duplicate key are rejected. Rows with a null key are not reported.
    """
    field_rules = [rule for field in table.fields for rule in value_rules(field)]
    field_reason = _first_rejection_reason(
        field_rules, (MISSING, TOO_LONG, CHECK)
    ).alias("reason")
    keyed_df = df.filter(col(table.key).isNotNull())
    projected_df = keyed_df.select(
        table.key, *(fk.name for fk in table.links), field_reason
    )
    joined_df, fk_rules = _check_foreign_keys(projected_df, table.links, load_parent)
    validated_df = joined_df.select(
        table.key,
        coalesce("reason", _first_rejection_reason(fk_rules, (ORPHAN,))).alias(
            "reason"
        ),
    )
    reason = (
        when(col("count").isNotNull(), DUPLICATE_KEY)
        .otherwise(col("reason"))
        .alias("reason")
    )
    invalid_df = (
        validated_df.filter(col("reason").isNotNull())
        .groupBy(table.key)
        .agg(F.min("reason").alias("reason"))
    )
    return invalid_df.join(
        find_duplicate_keys(keyed_df, table.key), table.key, "full"
    ).select(table.key, reason)


def explode_where(candidates: Iterable[tuple[Column, Column | str]]) -> Column:
    """Explode ``(condition, value)`` pairs into one row for each value whose condition is true."""
    arrays = [
        when(condition, array(lit(value))).otherwise(array())
        for condition, value in candidates
    ]
    return explode(concat(*arrays))


def _check_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[Field], load_parent: ParentLoader
) -> tuple[DataFrame, list[Rule]]:
    rules = []
    for fk in foreign_keys:
        exists_col = f"_{fk.name}_known"
        parent_keys = load_parent(fk.parent).select(
            col(TABLES[fk.parent].key).alias(fk.name), lit(True).alias(exists_col)
        )
        if is_small(parent_keys):
            df = lookup_join(df, parent_keys, fk.name, "left")
        else:
            df = KeySet.of(parent_keys, fk.name).mark(df, fk.name, exists_col)
        rules.append(
            Rule(
                fk.name,
                ORPHAN,
                col(fk.name).isNotNull() & ~col(exists_col).eqNullSafe(True),
            )
        )
    return df, rules


def _first_rejection_reason(rules: Sequence[Rule], reasons: Sequence[str]) -> Column:
    reason_exprs = [
        when(rule.broken, reason)
        for reason in reasons
        for rule in rules
        if rule.reason == reason
    ]
    return coalesce(*reason_exprs, lit(None).cast("string"))
