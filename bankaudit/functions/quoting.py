"""Format identifiers and literals as Spark SQL, for rules that are declared as SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

Scalar = str | int | date | None


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Datetimes must be naive and are rendered as TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"The bank's times have no zone, but {value} has one")
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def format_literals(values: Iterable[Scalar]) -> str:
    return ", ".join(literal(value) for value in values)


def collated(expression: str, collation: str | None) -> str:
    return f"collate({expression}, {literal(collation)})" if collation else expression


def build_stack_expr(
    column_names: Sequence[str], rows: Sequence[Sequence[object]]
) -> str:
    """Build a `stack` call that expands each input row into `rows`, each with one SQL expression per column."""
    values_sql = ", ".join(str(value) for row in rows for value in row)
    return f"stack({len(rows)}, {values_sql}) AS ({', '.join(column_names)})"
