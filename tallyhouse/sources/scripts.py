"""Read SQL scripts of ``INSERT ... VALUES`` statements as a data source, parsed with regular expressions in the JVM."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnotnull,
    lit,
    lower,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StringType

from tallyhouse.functions.parsing import is_number, parse_money, parse_time
from tallyhouse.model import TIMESTAMP, MONEY, STORED_TABLES, Field, Table
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import row_number, with_ordered

# Sort key that gives the order of the rows across all scripts.
POSITION_COLUMNS = ("script_no", "statement_no", "row_no")

# Maps each stored table to its singular name in the venue's database. Scripts may use either name.
DATABASE_TABLE_NAMES = {
    "traders": "client",
    "currencies": "currency",
    "fee_rates": "fee_rate",
    "accounts": "account",
    "client_statuses": "client_status",
    "transfers": "transfer_operation",
    "spot_orders": "order",
    "order_statuses": "order_status",
    "trades": "transaction",
}
_TABLE_NAME_BY_ALIAS = {
    name: table.name
    for table in STORED_TABLES
    for name in (table.name, DATABASE_TABLE_NAMES[table.name])
}

# Possessive quantifiers avoid backtracking and stack overflows, regardless of input length.
_STRING = r"(?:'[^']*+')++"
_QUOTED = rf'{_STRING}|"[^"]*+"'
_COMMENT = r"/\*(?s:.*?)\*/|--[^\n]*+"
_QUOTED_OR_COMMENT = f"({_QUOTED})|{_COMMENT}"
_STATEMENT = rf"""(?:[^;'"/-]++|{_QUOTED}|{_COMMENT}|[^;])++"""
_INSERT_HEADER = r'(?i)\AINSERT\s++INTO\s++(?:"?\w++"?\s*+\.\s*+)?"?(\w++)"?\s*+(?:\(([^()]*+)\))?\s*+VALUES\b'
_INSERT = rf"{_INSERT_HEADER}(?=\s*+\()"
_NON_DATA_STATEMENT = r"(?i)\A(?:\z|(?:SET|BEGIN|COMMIT)\b)"
_ROW = rf"(?:[^,'(]++|{_STRING}|\((?:[^'()]++|{_STRING}|\((?:[^'()]++|{_STRING})*+\))*+\)|[^,])++"
_WHITESPACE_CHARS = " \t\r\n\N{ZERO WIDTH NO-BREAK SPACE}"
_OPTIONAL_WHITESPACE = f"[{_WHITESPACE_CHARS}]*+"
_VALUE = rf"\G{_OPTIONAL_WHITESPACE}((?:{_OPTIONAL_WHITESPACE}(?:{_STRING}|[0-9.]++|[^,'{_WHITESPACE_CHARS}]++))*+){_OPTIONAL_WHITESPACE},"
_COMMON_TIMESTAMP = r"\A'\d\d-\d\d-[1-9]\d\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d'\z"
_LEADING_WHITESPACE_OR_COMMENTS = rf"\A(?:[{_WHITESPACE_CHARS}]++|{_COMMENT})++"


def list_scripts(spark: SparkSession, path: str) -> DataFrame:
    """List each ``script`` path with its ``script_no``, numbered in path order, without opening the files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return with_ordered(
        files.select(_address()), [], ["script"], script_no=row_number()
    )


def read_scripts(spark: SparkSession, path: str, scripts: DataFrame) -> DataFrame:
    """Return ``POSITION_COLUMNS``, ``table_name``, ``head`` and ``raw_text`` for each row inserted by ``scripts``.

    Other statements, except for session and transaction control, yield one row with their text and a null table name.
    Quoting can only be resolved from the start of a file, so one task reads each file: split large loads into many files.
    """
    script_texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    statement_cols = posexplode(_extract_matches(col("value"), _STATEMENT)).alias(
        "statement_no", "statement"
    )
    statements = (
        lookup_join(script_texts.select(_address(), statement_cols), scripts, "script")
        .drop("script")
        .hint("rebalance")
    )

    code, header = col("code"), col("head")
    without_comments = when(
        code.contains("/*") | code.contains("--"),
        regexp_replace(code, _QUOTED_OR_COMMENT, "$1"),
    )
    table_name_map = create_map(
        *(lit(name) for pair in _TABLE_NAME_BY_ALIAS.items() for name in pair)
    )
    parsed_statements = (
        statements.withColumn(
            "code", regexp_replace("statement", _LEADING_WHITESPACE_OR_COMMENTS, "")
        )
        .withColumn("code", without_comments.otherwise(code))
        .withColumn("code", _trim_whitespace(code))
        .withColumn("head", regexp_extract(code, _INSERT, 0))
        .withColumn(
            "table_name",
            try_element_at(
                table_name_map, lower(regexp_extract(header, _INSERT_HEADER, 1))
            ),
        )
    )
    inserted_rows = _extract_matches(_strip_bytes(code, octet_length(header), 0), _ROW)
    rows = when(isnotnull("table_name"), inserted_rows).when(
        ~code.rlike(_NON_DATA_STATEMENT), array("statement")
    )
    exploded = parsed_statements.select(
        *POSITION_COLUMNS[:2],
        "table_name",
        "head",
        posexplode(rows).alias("row_no", "raw_text"),
    )
    return exploded.withColumn("raw_text", _trim_whitespace(col("raw_text")))


def parse_rows(raw_rows: DataFrame, headers: DataFrame, table: Table) -> DataFrame:
    """Parse a table's rows from ``read_scripts`` into typed columns, with ``readable`` and ``omits_key`` flags.

    A row is readable if all of its columns belong to the table and each has a literal of the correct type.
    ``headers`` holds the distinct ``head`` values, so that each column list is parsed once rather than per row.
    """
    raw_text = col("raw_text")
    values_text = when(
        raw_text.startswith("(") & raw_text.endswith(")"),
        concat(_strip_bytes(raw_text, lit(1), 1), lit(",")),
    )
    with_positions = lookup_join(raw_rows, _column_positions(headers, table), "head")
    tokenized = with_positions.withColumn(
        "literals", regexp_extract_all(values_text, lit(_VALUE))
    )

    literal_names = {field: f"{field.name}_literal" for field in table.fields}
    literal_cols = {
        name: get("literals", col(f"{field.name}_place"))
        for field, name in literal_names.items()
    }
    value_cols = {
        field.name: _parse_literal(col(name), field)
        for field, name in literal_names.items()
    }
    non_null_flags = {
        f"{name}_given": isnotnull(name) & ~_is_null(col(name))
        for name in literal_names.values()
    }
    is_complete = size("literals") == col("column_count")
    parsed = tokenized.withColumns(
        {**literal_cols, "complete": is_complete}
    ).withColumns({**value_cols, **non_null_flags})
    is_readable = col("complete")
    for column_name, flag_name in zip(value_cols, non_null_flags):
        is_readable &= isnotnull(column_name) | ~col(flag_name)
    validated = parsed.withColumn("readable", is_readable.eqNullSafe(True))
    unreadable_text = when(~col("readable"), raw_text).alias("raw_text")
    return validated.select(
        *POSITION_COLUMNS, unreadable_text, *table.columns, "readable", "omits_key"
    )


def _column_positions(headers: DataFrame, table: Table) -> DataFrame:
    """Return each header's field positions, ``omits_key`` and ``column_count`` (null for unknown or duplicate columns)."""
    table_columns = array(*map(lit, table.columns))
    names = col("names")
    column_lists = headers.select(
        "head",
        _extract_matches(
            lower(regexp_extract("head", _INSERT_HEADER, 2)), r'[^\s,"]+'
        ).alias("names"),
    )
    return column_lists.withColumn(
        "names", when(size(names) > 0, names).otherwise(table_columns)
    ).select(
        "head",
        *(
            (array_position(names, name).cast("int") - 1).alias(f"{name}_place")
            for name in table.columns
        ),
        when(array_intersect(names, table_columns) == names, size(names)).alias(
            "column_count"
        ),
        (~array_contains(names, table.key)).alias("omits_key"),
    )


def _is_null(literal: Column) -> Column:
    return (octet_length(literal) == 4) & (upper(literal) == "NULL")


def _unquote(literal: Column) -> Column:
    """Strip the enclosing quotes from a string literal. Return null for any other literal."""
    content = _strip_bytes(literal, lit(1), 1)
    is_quoted = literal.startswith("'") & literal.endswith("'") & (literal != "'")
    return when(
        is_quoted & (~content.contains("'") | literal.rlike(rf"\A{_STRING}\z")), content
    )


def _parse_literal(literal: Column, field: Field) -> Column:
    """Parse a literal as the field's type, returning null for NULL or invalid input. Quoted numbers are accepted."""
    unquoted = _unquote(literal)
    text = coalesce(unquoted, literal)
    if field.type == StringType():
        return replace(unquoted, lit("''"), lit("'"))
    if field.type == TIMESTAMP:
        dash, raw = lit(b"-"), literal.cast("binary")
        iso = concat(
            raw.substr(8, 4),
            dash,
            raw.substr(5, 2),
            dash,
            raw.substr(2, 2),
            raw.substr(12, 9),
        )
        return when(
            literal.rlike(_COMMON_TIMESTAMP), iso.cast("string").try_cast(TIMESTAMP)
        ).otherwise(parse_time(unquoted))
    if field.type == MONEY:
        return parse_money(text)
    if field.type == BooleanType():
        return when(lower(text).isin("true", "false"), lower(text) == "true")
    if field.type == LongType():
        decimal_value = when(is_number(text), text.try_cast("decimal(38,18)"))
        long_value = coalesce(
            text.try_cast("long"),
            when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
        )
        # A failed cast throws internally, which is too expensive for a literal as common as NULL.
        return when(~_is_null(literal), long_value)
    return text.try_cast(field.type)


def _address() -> Column:
    return col("_metadata.file_path").alias("script")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _strip_bytes(text: Column, leading: Column, trailing: int) -> Column:
    """Strip the given numbers of leading and trailing bytes. Unlike character offsets, byte offsets need no scan."""
    return (
        text.cast("binary")
        .substr(leading + 1, octet_length(text) - leading - trailing)
        .cast("string")
    )


def _trim_whitespace(text: Column) -> Column:
    """Trim surrounding whitespace. Spark scans the whole string to right-trim it, so that is done only when needed."""
    has_trailing_whitespace = reduce(or_, map(text.endswith, _WHITESPACE_CHARS))
    return when(has_trailing_whitespace, btrim(text, lit(_WHITESPACE_CHARS))).otherwise(
        ltrim(text, lit(_WHITESPACE_CHARS))
    )
