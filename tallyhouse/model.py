"""Schemas and validation rules for the ledger tables and their input feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 12)
# Postings are never clamped, so an account's two balances are stored in this type once any job has posted to them.
POSTED_MONEY = DecimalType(38, 12)
TIMESTAMP = TimestampNTZType()

# Codes for order types, transfer directions and order statuses.
BUY, SELL = "BUY", "SELL"
REPLENISHMENT = "REPLENISHMENT"
WITHDRAWAL = "WITHDRAWAL"
PENDING = "PENDING"
ACTIVE = "ACTIVE"
DENIED = "DENIED"
COMPLETED = "COMPLETED"

# Funds request outcomes that are not order statuses.
BOOKED = "BOOKED"
REJECTED_CHECK = "REJECTED_CHECK"

# Reason codes for rejected rows.
MISSING = "missing"
UNREADABLE = "unreadable"
TOO_LONG = "too_long"
CHECK = "check"
ORPHAN = "orphan"
DUPLICATE_KEY = "duplicate_key"
OUT_OF_RANGE = "out_of_range"
REFERENCED = "referenced"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` is the name of the referenced table."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    codes: tuple[str, ...] = ()
    at_least: int | None = None
    above: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def quarantine(self) -> str:
        """Name of the quarantine table that stores this table's rejected rows."""
        return f"{self.name}_quarantine"


@dataclass(frozen=True)
class Feed(Table):
    """A raw input feed for ``target``. Each rejected row is tagged with the first applicable code in ``reasons``."""

    target: Table
    reasons: tuple[str, ...]

    @property
    def payload(self) -> tuple[Field, ...]:
        """The typed fields that a feed row supplies: all target fields except the primary key."""
        return self.target.fields[1:]


def _key(name: str) -> Field:
    return Field(name, LongType())


def _foreign_key(name: str, parent: Table) -> Field:
    return Field(name, LongType(), required=False, parent=parent.name)


def _text_field(name: str, max_length: int, **constraints) -> Field:
    return Field(name, StringType(), max_length=max_length, **constraints)


def _build_feed(name: str, target: Table, reasons: tuple[str, ...]) -> Feed:
    """Build a feed with its own primary key and with the target's money and timestamp fields typed as strings."""
    raw_fields = [
        replace(f, type=StringType()) if f.type in (MONEY, TIMESTAMP) else f
        for f in target.fields[1:]
    ]
    return Feed(name, (_key("feed_id"), *raw_fields), target, reasons)


TRADERS = Table(
    "traders",
    (
        _key("client_id"),
        _text_field("first_nm", 50),
        _text_field("second_nm", 50),
        _text_field("phone_no", 15, required=False),
        _text_field("email", 50),
        _text_field("country_cd", 3),
        _text_field("passport_series", 20),
        _text_field("passport_no", 20),
    ),
)
CURRENCIES = Table(
    "currencies",
    (
        _key("currency_id"),
        _text_field("currency_nm", 20),
        _text_field("currency_cd", 3),
    ),
)
FEE_RATES = Table(
    "fee_rates",
    (
        _key("status_code"),
        _text_field("status_nm", 20),
        Field("fee_rate", DoubleType()),
    ),
)
ACCOUNTS = Table(
    "accounts",
    (
        _key("account_id"),
        _foreign_key("client_id", TRADERS),
        _text_field("wallet_no", 100),
        _foreign_key("currency_id", CURRENCIES),
        Field("balance_amt", MONEY, at_least=0),
        Field("frozen_balance_amt", MONEY, at_least=0),
    ),
)
CLIENT_STATUSES = Table(
    "client_statuses",
    (
        _key("client_status_id"),
        _foreign_key("client_id", TRADERS),
        Field("verified_flg", BooleanType()),
        Field("frozen_flg", BooleanType()),
        _foreign_key("status_code", FEE_RATES),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
    ),
)
TRANSFERS = Table(
    "transfers",
    (
        _key("operation_id"),
        _foreign_key("account_id", ACCOUNTS),
        _text_field("operation_code", 13, codes=(REPLENISHMENT, WITHDRAWAL)),
        Field("operation_amt", MONEY),
        _text_field("external_wallet_no", 100),
        Field("operation_dttm", TIMESTAMP),
    ),
)
SPOT_ORDERS = Table(
    "spot_orders",
    (
        _key("order_id"),
        _foreign_key("account_id", ACCOUNTS),
        _text_field("order_type_code", 4, codes=(BUY, SELL)),
        Field("order_amt", MONEY, above=0),
        _foreign_key("order_currency_id", CURRENCIES),
        Field("price_rate", MONEY, above=0),
        Field("order_dttm", TIMESTAMP),
        Field("expiration_dttm", TIMESTAMP, required=False),
    ),
)
ORDER_STATUSES = Table(
    "order_statuses",
    (
        _key("order_status_id"),
        _foreign_key("order_id", SPOT_ORDERS),
        _text_field("order_status_code", 9, codes=(PENDING, ACTIVE, DENIED, COMPLETED)),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
    ),
)
TRADES = Table(
    "trades",
    (
        _key("transaction_id"),
        _foreign_key("order_a_id", SPOT_ORDERS),
        _foreign_key("order_b_id", SPOT_ORDERS),
        Field("transaction_dttm", TIMESTAMP),
    ),
)

ORDER_FEED = _build_feed(
    "order_feed", SPOT_ORDERS, (MISSING, UNREADABLE, CHECK, ORPHAN)
)
TRANSFER_FEED = _build_feed(
    "transfer_feed", TRANSFERS, (MISSING, UNREADABLE, TOO_LONG, CHECK, ORPHAN)
)
STATUS_FEED = _build_feed("status_feed", CLIENT_STATUSES, (MISSING, UNREADABLE, ORPHAN))

# Requests for new clients and accounts. An account's owner is an existing client or one from a client request.
CLIENT_REQUESTS = Table("client_requests", (_key("request_id"), *TRADERS.fields[1:]))
ACCOUNT_REQUESTS = Table(
    "account_requests",
    (
        _key("request_id"),
        _foreign_key("client_request_id", CLIENT_REQUESTS),
        *ACCOUNTS.fields[1:],
    ),
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = (
    TRADERS,
    CURRENCIES,
    FEE_RATES,
    ACCOUNTS,
    CLIENT_STATUSES,
    TRANSFERS,
    SPOT_ORDERS,
    ORDER_STATUSES,
    TRADES,
)
FEEDS = (ORDER_FEED, TRANSFER_FEED, STATUS_FEED)
TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS)}
REQUESTS = {table.name: table for table in (CLIENT_REQUESTS, ACCOUNT_REQUESTS)}
