"""PII masking. Each rule is defined once in SQL and shared by the DataFrame and SQL APIs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr


def _mask_text_sql(text: str) -> str:
    length = f"char_length({text})"
    return f"if({length} > 4, overlay({text} PLACING repeat('*', {length} - 4) FROM 3), repeat('*', {length}))"


def _mask_email_sql(email: str) -> str:
    local_part = f"substring_index({email}, '@', 1)"
    return f"overlay({email} PLACING {_mask_text_sql(local_part)} FROM 1)"


def mask_text(column: str) -> Column:
    """Replace all but the first two and last two code points with ``*``. Values of four or fewer are fully masked."""
    return expr(_mask_text_sql(f"`{column}`"))


def mask_email(column: str) -> Column:
    """Apply ``mask_text`` to the part before the first ``@``, or to the whole value if it has no ``@``."""
    return expr(_mask_email_sql(f"`{column}`"))


def register_masking_functions(spark: SparkSession) -> None:
    """Register ``mask_text`` and ``mask_email`` as SQL functions. Spark's built-in ``mask`` uses different rules."""
    for name, build_sql in (
        ("mask_text", _mask_text_sql),
        ("mask_email", _mask_email_sql),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS STRING RETURN {build_sql('value')}"
        )
