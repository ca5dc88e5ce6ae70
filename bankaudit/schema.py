"""Schemas and constraints for the bank's tables and feeds.

The files do not enforce these constraints. This module is the single source of truth for readers,
checks, loaders and the test data generator.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name. The input to every check, audit and report."""

ID = LongType()
TEXT = StringType()
SCORE = IntegerType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `width` is the maximum length of a string column; None means unlimited."""

    name: str
    data_type: DataType = TEXT
    required: bool = True
    unique: bool = False
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    width: int | None = 255
    default: int | None = None
    sensitive: bool = False

    @property
    def is_text(self) -> bool:
        return self.data_type == TEXT


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    `arrival` names the last stored column, the warehouse ingestion timestamp. `repeats` indicates
    at-least-once delivery, where rows with the same key are exact duplicates.
    """

    name: str
    fields: tuple[Field, ...]
    repeats: bool = False
    arrival: str = "loaded_at"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The stored column names: the declared columns followed by the ingestion timestamp."""
        return [field.name for field in self.fields] + [self.arrival]

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def schema(self, **extra: DataType) -> StructType:
        """Return a schema of the stored columns followed by `extra`. All are nullable so invalid rows can be read."""
        types = (
            {field.name: field.data_type for field in self.fields}
            | {self.arrival: TIME}
            | extra
        )
        return build_struct_type(**types)


@dataclass(frozen=True)
class ForeignKey:
    """A column in `child` that references the primary key of `parent` and has the same name."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key

    @property
    def required(self) -> bool:
        return self.child.field(self.column).required


def build_struct_type(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RISK_TAG = Field("risk_tag", allowed=("Low", "Medium", "High"))

# Common values for two free-text columns. Other values are also valid.
MERCHANT_CATEGORIES = ("Retail", "Food", "Online", "Travel")
ALERT_TYPES = (
    "Unusual Activity",
    "High-Risk Merchant",
    "Suspicious Device",
    "Failed Authentication",
)

CUSTOMER = Table(
    "bank_customer",
    (
        Field("customer_id", ID),
        Field("first_name"),
        Field("last_name"),
        Field("email", unique=True),
        Field("phone", required=False),
        Field("address", required=False, width=None),
        Field("cccd_passport", unique=True, sensitive=True),
        Field("date_of_birth", DATE),
        Field("status", allowed=("Active", "Suspended", "Inactive")),
    ),
)

ACCOUNT = Table(
    "bank_account",
    (
        Field("account_id", ID),
        Field("customer_id", ID),
        Field("account_type", allowed=("Checking", "Savings", "Credit")),
        Field("account_number", unique=True, sensitive=True),
        Field("balance", MONEY, default=0),
        Field("open_date", DATE),
        Field("status", allowed=("Active", "Frozen", "Closed")),
    ),
)

CARD = Table(
    "bank_card",
    (
        Field("card_id", ID),
        Field("account_id", ID),
        Field("card_number", unique=True, sensitive=True),
        Field("card_type", allowed=("Debit", "Credit", "Prepaid")),
        Field("expiry_date", DATE),
        Field("cvv", sensitive=True),
        Field("status", allowed=("Active", "Blocked", "Expired")),
    ),
)

MERCHANT = Table(
    "merchant",
    (
        Field("merchant_id", ID),
        Field("merchant_name"),
        Field("category", required=False),
        Field("location", required=False, width=None),
        Field("risk_score", SCORE, bounds=(0, 100), default=0),
    ),
)

DEVICE = Table(
    "device",
    (
        Field("device_id", ID),
        Field("customer_id", ID),
        Field("device_type", allowed=("Mobile", "Desktop", "Tablet")),
        Field("device_fingerprint", unique=True),
        Field("ip_address", required=False),
        Field("last_used", TIME, required=False),
        Field("status", allowed=("Trusted", "Suspicious", "Blocked")),
        RISK_TAG,
    ),
)

AUTH_LOG = Table(
    "authentication_log",
    (
        Field("auth_log_id", ID),
        Field("customer_id", ID),
        Field("transaction_id", ID, required=False),
        Field("auth_type", allowed=("OTP", "Biometric", "Password")),
        Field("auth_date", TIME),
        Field("status", allowed=("Success", "Failed", "Pending")),
        Field("otp_code", required=False, sensitive=True),
        Field("biometric_data", required=False, sensitive=True),
        Field("device_id", ID, required=False),
        RISK_TAG,
    ),
    repeats=True,
)

PAYMENT = Table(
    "payment_transaction",
    (
        Field("transaction_id", ID),
        Field("account_id", ID),
        Field("card_id", ID, required=False),
        Field("merchant_id", ID),
        Field("amount", MONEY),
        Field("transaction_date", TIME),
        Field(
            "transaction_type", allowed=("Online", "POS", "ATM", "Transfer", "Refund")
        ),
        Field("status", allowed=("Completed", "Pending", "Declined")),
        Field("device_id", ID, required=False),
        Field("auth_log_id", ID, required=False),
        RISK_TAG,
    ),
    repeats=True,
)

ALERT = Table(
    "fraud_alert",
    (
        Field("alert_id", ID),
        Field("transaction_id", ID, required=False),
        Field("customer_id", ID),
        Field("device_id", ID, required=False),
        Field("auth_log_id", ID, required=False),
        Field("alert_type"),
        Field("alert_date", TIME),
        Field("risk_score", SCORE, bounds=(0, 100)),
        Field("status", allowed=("Open", "Resolved", "False")),
        RISK_TAG,
    ),
    repeats=True,
)

BANK_TABLES = (CUSTOMER, ACCOUNT, CARD, MERCHANT, DEVICE, AUTH_LOG, PAYMENT, ALERT)

# Listed in quality report order.
FOREIGN_KEYS = tuple(
    ForeignKey(child, parent)
    for child, parents in (
        (ACCOUNT, [CUSTOMER]),
        (CARD, [ACCOUNT]),
        (PAYMENT, [ACCOUNT, CARD, MERCHANT, DEVICE, AUTH_LOG]),
        (DEVICE, [CUSTOMER]),
        (AUTH_LOG, [CUSTOMER, DEVICE, PAYMENT]),
        (ALERT, [CUSTOMER, PAYMENT, DEVICE, AUTH_LOG]),
    )
    for parent in parents
)


def _define_feed(name: str, **types: DataType) -> Table:
    fields = tuple(
        Field(column, data_type, required=False, width=None)
        for column, data_type in types.items()
    )
    return Table(name, fields, repeats=True, arrival="received_at")


PAYMENT_INTAKE = _define_feed(
    "payment_intake",
    intake_id=ID,
    transaction_id=ID,
    account_id=ID,
    card_id=ID,
    merchant_id=ID,
    amount=TEXT,
    transaction_date=TEXT,
    transaction_type=TEXT,
    status=TEXT,
    device_id=ID,
    auth_log_id=ID,
)

ONBOARDING_RECORD = _define_feed(
    "onboarding_record", record_id=ID, record_type=TEXT, payload=TEXT
)

AUTH_LINK_UPDATE = _define_feed(
    "auth_link_update", update_id=ID, auth_log_id=ID, transaction_id=ID
)

DEVICE_CHANGE = _define_feed(
    "device_change",
    change_id=ID,
    device_id=ID,
    is_delete=BooleanType(),
    changed_at=TIME,
    **{field.name: field.data_type for field in DEVICE.fields[1:]},
)

FEEDS = (PAYMENT_INTAKE, ONBOARDING_RECORD, AUTH_LINK_UPDATE, DEVICE_CHANGE)

TABLES_BY_NAME = {table.name: table for table in BANK_TABLES + FEEDS}


def get_foreign_keys(table: Table) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child is table]


def iter_declared_fields() -> Iterator[tuple[Table, Field]]:
    """Yield (table, field) for every declared column of the eight bank tables, in table and column order."""
    return ((table, field) for table in BANK_TABLES for field in table.fields)
