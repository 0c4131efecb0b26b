"""Parse numeric and timestamp strings from input feeds. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from tallyhouse.functions.times import interval_seconds
from tallyhouse.model import TIMESTAMP, MONEY

_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_SIMPLE_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[012]?[0-9])?\z"
_ZERO = r"\A[^1-9eE]*(?:[eE]|\z)"

_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"(?:[0-9][0-9]?-[0-9][0-9]?-{_YEAR}|{_YEAR}-[0-9][0-9]?-[0-9][0-9]?)"
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](?:\.[0-9]{1,6})?"
_ROUNDS_UP = r"\.[5-9]"
_TIMESTAMP_OVERFLOW = rf"(?:31-12-9999|9999-12-31) 23:59:59{_ROUNDS_UP}"
_TIMESTAMP = rf"\A *(?!{_TIMESTAMP_OVERFLOW}){_DATE}(?: {_TIME_OF_DAY})? *\z"
_DAY_FIRST = r"\A([0-9][0-9]?)-([0-9][0-9]?)-([0-9]{4})"


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number of any magnitude, with an optional sign and exponent."""
    return text.rlike(_NUMBER)


def _extract_exponent(text: Column) -> Column:
    return concat(regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1), lit(".0")).cast(
        "double"
    )


def parse_money(text: Column) -> Column:
    """Parse a number, rounding once to 12 decimal places. Return null if it is malformed or overflows the money type.

    Exponents that shift every digit out of range are handled before the cast, which would try to expand them.
    """
    exponent = _extract_exponent(text)
    castable_text = (
        when(text.rlike(_SIMPLE_NUMBER), text)
        .when(~is_number(text), None)
        .when(text.rlike(_ZERO), "0")
        .when(F.abs(exponent) <= length(text) + MONEY.precision, text)
        .when(exponent < 0, "0")
    )
    return castable_text.try_cast(MONEY)


def needs_rounding(text: Column) -> Column:
    """Check whether a number has nonzero digits beyond the money type's 12 decimal places."""
    fraction_digits = length(regexp_extract(text, r"\.([0-9]*[1-9])", 1))
    trailing_zeros = length(regexp_extract(text, r"\A[ +-]*[0-9]*[1-9](0*)", 1))
    required_scale = when(fraction_digits > 0, fraction_digits).otherwise(
        -trailing_zeros
    ) - _extract_exponent(text)
    return (required_scale > MONEY.scale) & ~text.rlike(_ZERO)


def parse_time(text: Column) -> Column:
    """Parse a day-first or ISO date with an optional time of day, rounding to the nearest second."""
    iso_text = regexp_replace(
        substring_index(trim(text), ".", 1), _DAY_FIRST, "$3-$2-$1"
    )
    carry = when(
        text.contains(".") & text.rlike(_ROUNDS_UP), interval_seconds(1)
    ).otherwise(interval_seconds(0))
    return when(text.rlike(_TIMESTAMP), iso_text.try_cast(TIMESTAMP) + carry)
