"""Check suites derived from the declared bank schema. Each suite is a list that can be extended with custom checks."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import collated, literal, format_literals
from bankaudit.functions.times import day_of
from bankaudit.operators.checks import (
    Check,
    ForeignKeyCheck,
    QueryCheck,
    RowCheck,
    UniqueCheck,
)
from bankaudit.operators.frames import read_deduplicated
from bankaudit.operators.joins import join_parent
from bankaudit.schema import (
    ACCOUNT,
    ALERT,
    BANK_TABLES,
    CUSTOMER,
    FOREIGN_KEYS,
    PAYMENT,
    Table,
    Tables,
    iter_declared_fields,
)

# These columns are only required where they are the primary key, which is checked separately.
NULL_CHECK_EXCLUSIONS = ("transaction_id", "card_id", "device_id", "auth_log_id")

# A citizen ID (CCCD) is twelve digits. The default pattern accepts any Unicode decimal digits and one trailing newline.
CITIZEN_ID_PATTERN = r"\A\p{Nd}{12}\n?\z"
STRICT_CITIZEN_ID_PATTERN = r"\A[0-9]{12}\z"


def quality_checks(
    collation: str | None = None, citizen_id: str = CITIZEN_ID_PATTERN
) -> list[Check]:
    """Return the 68 checks in the daily run's quality gate, in report order."""
    return [
        *null_checks(),
        *uniqueness_checks(collation),
        citizen_id_check(citizen_id),
        *foreign_key_checks(),
    ]


def constraint_checks(collation: str | None = None) -> list[Check]:
    """Return the 57 additional checks for constraints that a database would enforce but files do not."""
    return [
        *allowed_value_checks(collation),
        *range_checks(),
        *primary_key_checks(),
        *width_checks(),
    ]


def filter_checks_by_table(table: Table, checks: Iterable[Check]) -> list[Check]:
    return [check for check in checks if check.table == table.name]


def null_checks(exclude: Collection[str] = NULL_CHECK_EXCLUSIONS) -> list[RowCheck]:
    return [
        RowCheck(
            name="Null Check",
            table=table.name,
            column=field.name,
            broken=f"{field.name} IS NULL",
            details="{n} null values found",
        )
        for table, field in iter_declared_fields()
        if field.required and field.name not in exclude
    ]


def uniqueness_checks(collation: str | None = None) -> list[UniqueCheck]:
    return [
        UniqueCheck(
            name="Uniqueness Check",
            table=table.name,
            column=field.name,
            collation=collation,
            details="{n} duplicate values found",
            details_when_clean="No duplicates",
        )
        for table, field in iter_declared_fields()
        if field.unique
    ]


def citizen_id_check(pattern: str = CITIZEN_ID_PATTERN) -> RowCheck:
    return RowCheck(
        name="Format Check",
        table=CUSTOMER.name,
        column="cccd_passport",
        broken=f"cccd_passport IS NULL OR NOT cccd_passport RLIKE {literal(pattern)}",
        details="{n} invalid CCCD formats found",
        details_when_clean="All CCCDs valid",
    )


def foreign_key_checks() -> list[ForeignKeyCheck]:
    return [
        ForeignKeyCheck(
            name="Foreign Key Integrity",
            table=fk.child.name,
            column=fk.column,
            parent=fk.parent.name,
            parent_key=fk.parent.key,
            details="{n} invalid foreign keys found",
        )
        for fk in FOREIGN_KEYS
    ]


def allowed_value_checks(collation: str | None = None) -> list[RowCheck]:
    return [
        RowCheck(
            name="Allowed Values",
            table=table.name,
            column=field.name,
            broken=f"{collated(field.name, collation)} NOT IN ({format_literals(field.allowed)})",
            details="{n} disallowed values found",
        )
        for table, field in iter_declared_fields()
        if field.allowed
    ]


def range_checks() -> list[RowCheck]:
    return [
        RowCheck(
            name="Range",
            table=table.name,
            column=field.name,
            broken=f"{field.name} < {field.bounds[0]} OR {field.name} > {field.bounds[1]}",
            details="{n} values out of range found",
        )
        for table, field in iter_declared_fields()
        if field.bounds
    ]


def primary_key_checks() -> list[UniqueCheck]:
    return [
        UniqueCheck(
            name="Primary Key",
            table=table.name,
            column=table.key,
            forbid_null=True,
            details="{n} repeated or null keys found",
        )
        for table in BANK_TABLES
    ]


def width_checks() -> list[RowCheck]:
    return [
        RowCheck(
            name="Width",
            table=table.name,
            column=field.name,
            # Check the byte length first: it is O(1) and avoids counting code points for most values.
            broken=f"octet_length({field.name}) > {field.width} AND length({field.name}) > {field.width}",
            details="{n} overlong values found",
        )
        for table, field in iter_declared_fields()
        if field.is_text and field.width
    ]


def date_checks(today: date, min_age: int = 18, max_age: int = 80) -> list[Check]:
    """Return four checks for implausible dates, built with the same API as user-defined checks."""
    too_young = f"date_of_birth > add_months({literal(today)}, {-12 * min_age})"
    too_old = f"date_of_birth <= add_months({literal(today)}, {-12 * (max_age + 1)})"
    return [
        RowCheck(
            name="Customer Age", table=CUSTOMER.name, broken=f"{too_young} OR {too_old}"
        ),
        RowCheck(
            name="Future Payment",
            table=PAYMENT.name,
            broken="transaction_date > loaded_at",
        ),
        QueryCheck(
            name="Payment Before Opening",
            table=PAYMENT.name,
            find=_find_payments_before_account_opening,
        ),
        QueryCheck(
            name="Alert Before Payment",
            table=ALERT.name,
            find=_find_alerts_before_payment,
        ),
    ]


def _find_payments_before_account_opening(tables: Tables) -> DataFrame:
    payments = join_parent(
        tables[PAYMENT.name],
        read_deduplicated(tables, ACCOUNT, "open_date"),
        "account_id",
        "inner",
    )
    return payments.filter(day_of("transaction_date") < F.col("open_date"))


def _find_alerts_before_payment(tables: Tables) -> DataFrame:
    alerts = join_parent(
        tables[ALERT.name],
        read_deduplicated(tables, PAYMENT, "transaction_date"),
        "transaction_id",
        "inner",
    )
    return alerts.filter("alert_date < transaction_date")
