"""Load tables from SQL INSERT scripts without a database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit
from pyspark.sql.types import DoubleType

from tallyhouse.model import STORED_TABLES, Field, Table
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordered import row_number, with_ordered
from tallyhouse.session import default_settings, run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.scripts import (
    POSITION_COLUMNS,
    list_scripts,
    read_scripts,
    parse_rows,
)
from tallyhouse.sources.store import Replace, Store

# Table of statements and rows that failed to parse, with their source position and raw text.
SCRIPTS_QUARANTINE = "scripts_quarantine"

# The JVM does not JIT-compile methods above this size, and parsing all of a row's literals in one would exceed it.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def load_insert_scripts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a directory of SQL INSERT scripts into the nine typed tables, quarantining anything that fails to parse.

    Rows that omit their id are numbered from 1 per table, ordered by file name and position in the file. Nothing is
    posted and no constraints are checked; for that, run ``bulk_load_books`` with this job's output as its source.
    Returns the table name, id and remaining values (as strings) of each loaded row.
    """
    store = Store(spark, output)
    with scratch_scope(spark), default_settings(spark, _CODEGEN_SETTINGS):
        scripts = materialize(list_scripts(spark, source))
        raw_rows = materialize(
            read_scripts(spark, source, scripts), partition_by="table_name"
        )
        insert_headers = materialize(raw_rows.select("head").distinct())

        def parse_table(table: Table) -> tuple[DataFrame, DataFrame]:
            parsed = materialize(
                parse_rows(
                    raw_rows.filter(col("table_name") == table.name),
                    insert_headers,
                    table,
                )
            )
            with_generated_keys = with_ordered(
                parsed.filter("readable AND omits_key"),
                [],
                POSITION_COLUMNS,
                **{table.key: row_number()},
            )
            table_df = (
                parsed.filter("readable AND NOT omits_key")
                .unionByName(with_generated_keys)
                .select(table.columns)
            )
            return table_df, parsed.filter("NOT readable").withColumn(
                "table_name", lit(table.name)
            )

        table_dfs, malformed_dfs = zip(
            *run_concurrently(spark, parse_table, STORED_TABLES)
        )
        rejected_dfs = [raw_rows.filter(isnull("table_name")), *malformed_dfs]
        rejected = union_all(
            df.select(*POSITION_COLUMNS, "table_name", "raw_text")
            for df in rejected_dfs
        )
        rejected_with_script = lookup_join(rejected, scripts, "script_no")
        quarantine = Replace(
            rejected_with_script.select(
                "script", *POSITION_COLUMNS[1:], "table_name", "raw_text"
            )
        )
        table_changes = {
            table.name: Replace(df) for table, df in zip(STORED_TABLES, table_dfs)
        }
        store.commit({**table_changes, SCRIPTS_QUARANTINE: quarantine})
    return union_all(_listing(store.read(table.name), table) for table in STORED_TABLES)


def _listing(rows: DataFrame, table: Table) -> DataFrame:
    def cast_to_string(field: Field) -> Column:
        value = col(field.name)
        return (
            value.try_cast("decimal(38,4)") if field.type == DoubleType() else value
        ).try_cast("string")

    fields = array(*map(cast_to_string, table.fields[1:]))
    return rows.select(lit(table.name), table.key, fields).toDF(
        "table_name", "row_id", "fields"
    )
