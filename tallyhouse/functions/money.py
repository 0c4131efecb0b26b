"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result's precision would exceed 38: the sum of two ``decimal(38,12)``
values has scale 11. To avoid this, amounts are cast with ``to_wide_decimal`` before addition to leave spare
precision, products use types that fit, and ``total`` is applied last. Casts round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.model import BUY, REPLENISHMENT

WIDE_DECIMAL = DecimalType(32, 12)
TOTAL_DECIMAL = DecimalType(38, 12)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_wide_decimal(amount: Column | str) -> Column:
    """Round the amount to 12 decimal places, in a type that supports lossless addition and subtraction."""
    return _to_column(amount).cast(WIDE_DECIMAL)


def total(amount: Column | str) -> Column:
    """Round the amount to 12 decimal places, in the output type used for totals."""
    return _to_column(amount).cast(TOTAL_DECIMAL)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``WIDE_DECIMAL``, replacing null with 0."""
    return coalesce(to_wide_decimal(amount), to_wide_decimal(lit(0)))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum the amount over rows matching the condition, as ``WIDE_DECIMAL``. Return 0 if no rows match."""
    return amount_or_zero(F.sum(when(condition, _to_column(amount))))


def multiply_by_price(amount: Column | str, price: Column | str) -> Column:
    """Return ``amount * price`` with all 24 decimal places, for operands that exceed the stored money type."""
    amount = to_wide_decimal(amount)
    price = _to_column(price).cast(DecimalType(22, 12))
    whole_units = amount.cast(DecimalType(13, 0))
    fraction = (amount - whole_units).cast(DecimalType(12, 12))
    product_type = DecimalType(37, 24)
    return (whole_units * price).cast(product_type) + (fraction * price).cast(
        product_type
    )


def fee_share(fee_rate: Column | str) -> Column:
    """Round a percentage rate to four decimal places and convert it to an exact fraction."""
    return (_to_column(fee_rate).cast(DecimalType(14, 4)) / 100).cast(
        DecimalType(16, 6)
    )


def _with_fee(amount: Column) -> Column:
    return amount * (1 + col("fee_share")).cast(DecimalType(7, 6))


def order_value() -> Column:
    """Return ``order_amt * price_rate`` without rounding."""
    return (col("order_amt") * col("price_rate")).cast(DecimalType(30, 24))


def required_funds() -> Column:
    """Return the funds frozen on order admission: amount plus the fee at ``fee_share``, times the price for a BUY."""
    is_buy = col("order_type_code") == BUY
    return when(is_buy, to_wide_decimal(_with_fee(order_value()))).otherwise(
        to_wide_decimal(_with_fee(col("order_amt")))
    )


def released_funds(is_buyer: Column) -> Column:
    """Return the funds released on order settlement, including the fee at ``fee_share``.

    Unlike ``required_funds``, this rounds before multiplying by the price, so the last decimal places can differ.
    """
    gross_amount = _with_fee(col("order_amt")).cast(DecimalType(16, 12))
    return when(is_buyer, to_wide_decimal(gross_amount * col("price_rate"))).otherwise(
        to_wide_decimal(gross_amount)
    )


def credited_funds(is_buyer: Column) -> Column:
    """Return the funds credited on settlement: the order amount for the buyer, the order value for the seller."""
    return when(is_buyer, to_wide_decimal("order_amt")).otherwise(
        to_wide_decimal(order_value())
    )


def signed_transfer_amount() -> Column:
    """Return a transfer's balance change: positive for a replenishment, negative otherwise."""
    amount = col("operation_amt")
    return when(col("operation_code") == REPLENISHMENT, amount).otherwise(-amount)
