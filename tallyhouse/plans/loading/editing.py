"""Update and delete rows in any stored table while enforcing constraints and referential integrity."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.money import to_wide_decimal
from tallyhouse.model import POSTED_MONEY, REFERENCED, STORED_TABLES, TABLES, Table
from tallyhouse.operators.constraints import validate_fields
from tallyhouse.operators.edits import delete_where
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loading.maintenance import with_references
from tallyhouse.sources.books import Books, Ledger, Source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Append, Changes, Replace

APPLIED = "applied"
# Audit tables: the outcome for each row matched by an edit, and the rejected changes with their requested values.
EDITS = "edits"
EDITS_QUARANTINE = "edits_quarantine"


@dataclass(frozen=True)
class Update:
    """Set columns to SQL expressions on rows matching the SQL condition. Primary keys cannot be updated."""

    table: str
    values: Mapping[str, str]
    where: str = "true"


@dataclass(frozen=True)
class Delete:
    """Delete rows matching the SQL condition."""

    table: str
    where: str


Edit = Update | Delete


def edit_stored_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    edits: Sequence[Edit | str] = (),
    name: str = "",
) -> DataFrame:
    """Apply updates and deletes to stored tables in order, rejecting changes that violate a constraint or foreign key.

    An edit is an ``Update``, a ``Delete``, or the JSON equivalent: {"delete": table, "where": SQL} or
    {"update": table, "values": {column: SQL}, "where": SQL}. Edits do not cascade and are committed as one version.
    The job is idempotent per output and ``name``, which defaults to a hash of the edits.

    Returns the ``outcome`` for each step and matched row, with the resulting values of the updated columns as text.
    """
    steps = [
        _validate_edit(_parse_edit(edit) if isinstance(edit, str) else edit)
        for edit in edits
    ]
    if not steps:
        raise ValueError("there are no edits to apply")
    name = name or hashlib.sha256(repr(steps).encode()).hexdigest()[:16]
    ledger = Ledger(spark, source, output)
    idempotency_key = f"edits {name}"
    if idempotency_key not in ledger.version.marks:
        ledger.run(
            partial(apply_edits, edits=steps, name=name),
            marks={idempotency_key: len(steps)},
        )
    return (
        ledger.read(EDITS)
        .filter(col("edit_name") == name)
        .select("step_no", "row_id", "outcome", "value_after")
    )


def apply_edits(books: Books, edits: Sequence[Edit], name: str) -> Changes:
    """Build the ledger changes by applying the edits sequentially. Only matched rows are validated and materialized."""
    audit_logs = []
    for step_no, edit in enumerate(edits, 1):
        table = TABLES[edit.table]
        df = books.table(edit.table)
        condition = expr(edit.where)
        if isinstance(edit, Update):
            outcomes = retained_rows = materialize(
                _apply_update(df.filter(condition), table, edit.values, books)
            )
        else:
            outcomes = materialize(_apply_delete(df.filter(condition), table, books))
            retained_rows = outcomes.filter(col("outcome") != APPLIED)
        books = books.replacing(
            {
                table.name: delete_where(df, condition).union(
                    retained_rows.select(df.columns)
                )
            }
        )
        audit_columns = {
            "edit_name": lit(name),
            "step_no": lit(step_no),
            "table_name": lit(table.name),
        }
        audit_log = outcomes.withColumns(audit_columns).withColumnRenamed(
            table.key, "row_id"
        )
        audit_logs.append(
            audit_log.select(
                *audit_columns, "row_id", "outcome", "value_after", "asked_for"
            )
        )

    audit_log = union_all(audit_logs)
    rejected = audit_log.filter(col("outcome") != APPLIED).withColumnRenamed(
        "outcome", "reason"
    )
    return {
        **{edit.table: Replace(books.table(edit.table)) for edit in edits},
        EDITS: Append(audit_log.drop("asked_for")),
        EDITS_QUARANTINE: Append(rejected.drop("value_after")),
    }


def _apply_update(
    df: DataFrame, table: Table, assignments: Mapping[str, str], books: Books
) -> DataFrame:
    # Posted balances are already at maximum precision, so arithmetic on them would lose scale without this cast.
    decimal_casts = {
        field.name: to_wide_decimal(field.name)
        for field in df.schema
        if field.dataType == POSTED_MONEY
    }
    before = df.withColumns({"_before": struct(*assignments), **decimal_casts})
    proposed = before.withColumns(
        {column: expr(expression) for column, expression in assignments.items()}
    )
    proposed = proposed.withColumn(
        "asked_for", to_json(struct(*assignments), {"ignoreNullFields": "false"})
    )
    validated = validate_fields(
        proposed,
        [field for field in table.fields if field.name in assignments],
        books.table,
    )
    final_values = {
        column: when(isnull("reason"), col(column)).otherwise(col("_before")[column])
        for column in assignments
    }
    value_after = (
        col(*assignments).try_cast("string")
        if len(assignments) == 1
        else to_json(struct(*assignments))
    )
    outcome = coalesce("reason", lit(APPLIED))
    return validated.withColumns(final_values).withColumns(
        {"outcome": outcome, "value_after": value_after}
    )


def _apply_delete(df: DataFrame, table: Table, books: Books) -> DataFrame:
    outcome = when(col("in_use"), REFERENCED).otherwise(APPLIED)
    null_string = lit(None).cast("string")
    flagged_rows = with_references(df, table, books)
    return flagged_rows.withColumns(
        {"outcome": outcome, "value_after": null_string, "asked_for": null_string}
    )


def _parse_edit(edit_json: str) -> Edit:
    fields = json.loads(edit_json)
    return (
        Update(fields.pop("update"), **fields)
        if "update" in fields
        else Delete(fields.pop("delete"), **fields)
    )


def _validate_edit(edit: Edit) -> Edit:
    if TABLES.get(edit.table) not in STORED_TABLES:
        raise ValueError(f"{edit.table!r} is not a stored table")
    if isinstance(edit, Delete):
        return edit
    updatable_columns = TABLES[edit.table].columns[1:]
    if not edit.values or not set(edit.values) <= set(updatable_columns):
        raise ValueError(
            f"an update of {edit.table} must set some of {', '.join(updatable_columns)}"
        )
    return replace(edit, values=dict(edit.values))
