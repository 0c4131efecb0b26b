"""Lossless CSV I/O. Preserves quotes, backslashes, line breaks, surrounding whitespace, and empty strings vs. nulls."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tallyhouse.model import Table

RAW_RECORD = "raw_record"

# RFC 4180 quoting. Null is an empty field, and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV with the table's schema. ``RAW_RECORD`` holds the text of malformed records and is null otherwise.

    Multiline CSV is not splittable, so each file is read by one task. Split large loads across many files.
    """
    # Spark reads any field equal to nullValue as null; the default would turn empty strings into nulls.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(table.schema.add(RAW_RECORD, StringType())).options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return reader.csv(path)
