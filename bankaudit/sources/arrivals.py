"""Split an extract of the eight bank tables into batches by arrival time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from bankaudit.functions.quoting import literal
from bankaudit.functions.times import day_of
from bankaudit.operators.frames import union_all
from bankaudit.schema import BANK_TABLES, Tables


def filter_by_arrival_time(
    tables: Tables, start: datetime | None = None, end: datetime | None = None
) -> dict[str, DataFrame]:
    """Return rows that arrived between `start` (inclusive) and `end` (exclusive). Both bounds are optional."""
    predicates = [
        f"loaded_at {operator} {literal(bound)}"
        for operator, bound in ((">=", start), ("<", end))
        if bound
    ]
    return {
        table.name: tables[table.name].filter(" AND ".join(predicates) or "true")
        for table in BANK_TABLES
    }


def list_arrival_days(tables: Tables) -> list[date]:
    """Return the distinct arrival dates across all tables, in ascending order."""
    days_df = union_all(
        tables[table.name].select(day_of(table.arrival).alias("day"))
        for table in BANK_TABLES
    )
    return sorted(row.day for row in days_df.distinct().collect())
