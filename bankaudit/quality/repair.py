"""Normalize enum values that differ from an allowed value only in case or leading and trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.enums import normalize_enum_value, is_allowed
from bankaudit.quality.violations import COLUMN_KEY, find_domain_violations
from bankaudit.schema import BANK_TABLES, Table, Tables, iter_declared_fields


def repair_tables(tables: Tables) -> dict[str, DataFrame]:
    """Repair and return the tables that have enum columns. Unrepairable values are left unchanged."""
    return {
        table.name: _repair_enum_columns(tables[table.name], table)
        for table in BANK_TABLES
        if any(field.allowed for field in table.fields)
    }


def summarize_repairs(tables: Tables) -> DataFrame:
    """Return each disallowed value with its row count and repaired value (null if unrepairable)."""
    invalid_value_counts = (
        find_domain_violations(tables)
        .groupBy(*COLUMN_KEY, F.col("bad_value").alias("raw_value"))
        .agg(F.sum("copies").alias("row_count"))
    )
    repair_exprs = [
        F.when(
            F.expr(f"table_name = '{table.name}' AND column_name = '{field.name}'"),
            normalize_enum_value(F.col("raw_value"), field),
        )
        for table, field in iter_declared_fields()
        if field.allowed
    ]
    return invalid_value_counts.select(
        *COLUMN_KEY,
        "raw_value",
        F.coalesce(*repair_exprs).alias("repaired_value"),
        "row_count",
    )


def _repair_enum_columns(df: DataFrame, table: Table) -> DataFrame:
    repaired = {}
    for field in table.fields:
        if field.allowed:
            value = F.col(field.name)
            repaired[field.name] = F.coalesce(
                F.when(~is_allowed(value, field), normalize_enum_value(value, field)),
                value,
            )
    return df.withColumns(repaired)
