"""Helpers for building small test DataFrames and Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model import TIMESTAMP, MONEY, REQUESTS, TABLES

OPEN_END_DATE = datetime(9999, 1, 1)

_PARSERS_BY_TYPE = {MONEY: Decimal, TIMESTAMP: datetime.fromisoformat}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the rows, spread across several partitions."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).repartition(3)


def append_table_file(
    data_dir: str | Path, name: str, rows: Sequence[tuple | dict]
) -> None:
    """Add a Parquet file to a table's directory. Amounts and timestamps may be passed as strings."""
    table = (TABLES | REQUESTS)[name]
    records = [
        {
            field.name: (
                _PARSERS_BY_TYPE[field.type](value)
                if isinstance(value, str) and field.type in _PARSERS_BY_TYPE
                else value
            )
            for field, value in zip(
                table.fields,
                row.values() if isinstance(row, dict) else row,
                strict=True,
            )
        }
        for row in rows
    ]
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        table_dir / f".{filename}",
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_books(data_dir: str | Path, **tables: Sequence[tuple | dict]) -> str:
    """Write all twelve tables, leaving any that are not provided empty."""
    for name in TABLES:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_books(data_dir: str | Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in TABLES
    }
