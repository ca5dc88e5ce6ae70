"""Find the rows and values that fail checks across all tables, so they can be fixed at the source.

`row_id` is a row's primary key and `copies` is the number of times it was delivered, so summing `copies`
for a check gives its violation count in the report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.parsing import is_unparseable
from bankaudit.functions.quoting import literal, build_stack_expr
from bankaudit.operators.checks import Check, RowCheck, find_duplicate_keys
from bankaudit.operators.frames import union_all
from bankaudit.operators.joins import join_parent
from bankaudit.operators.tallies import any_violation_sql
from bankaudit.policy import CASE_AND_ACCENT_INSENSITIVE
from bankaudit.quality import suites
from bankaudit.quality.links import (
    CHILD_ROW_KEY,
    PARENT_ROW_KEY,
    find_orphan_references,
    primary_key_name,
    table_name,
)
from bankaudit.schema import (
    BANK_TABLES,
    PAYMENT,
    PAYMENT_INTAKE,
    TABLES_BY_NAME,
    Tables,
)

COLUMN_KEY = ["table_name", "column_name"]


def find_null_violations(tables: Tables) -> DataFrame:
    return _find_row_violations(tables, suites.null_checks())


def find_domain_violations(tables: Tables) -> DataFrame:
    return _find_row_violations(
        tables, suites.allowed_value_checks(), bad_value=lambda check: check.column
    )


def find_range_violations(tables: Tables) -> DataFrame:
    return _find_row_violations(
        tables, suites.range_checks(), risk_score=lambda check: check.column
    ).drop("column_name")


def find_type_width_violations(tables: Tables) -> DataFrame:
    """Find stored strings that exceed their column width, and unparseable amounts and timestamps in the intake feed."""
    overlong = _find_row_violations(
        tables,
        suites.width_checks(),
        declared_type=lambda check: literal(
            f"varchar({TABLES_BY_NAME[check.table].field(check.column).width})"
        ),
        value_length=lambda check: f"length({check.column})",
    )
    unparseable = union_all(
        tables[PAYMENT_INTAKE.name]
        .filter(is_unparseable(F.col(column), PAYMENT.field(column).data_type))
        .select(
            F.lit(PAYMENT_INTAKE.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(PAYMENT_INTAKE.key).alias("row_id"),
            F.lit(declared_type).alias("declared_type"),
            F.length(column).alias("value_length"),
        )
        for column, declared_type in (
            ("amount", "decimal(15,2)"),
            ("transaction_date", "timestamp"),
        )
    )
    return overlong.drop("copies").unionByName(unparseable.distinct())


def find_invalid_citizen_ids(
    tables: Tables, pattern: str = suites.CITIZEN_ID_PATTERN
) -> DataFrame:
    return (
        suites.citizen_id_check(pattern)
        .offenders(tables)
        .select("customer_id", "cccd_passport")
    )


def find_duplicate_values(tables: Tables) -> DataFrame:
    return find_duplicate_keys(
        _unpivot_unique_columns(tables), [*COLUMN_KEY, "duplicate_value"]
    )


def find_rows_with_duplicate_values(tables: Tables) -> DataFrame:
    """Return rows with a duplicate non-null value in a unique column. `first_id` is the lowest ID with that value."""
    keys = ["value_hash", *COLUMN_KEY, "duplicate_value"]
    values = _unpivot_unique_columns(tables).withColumn(
        "value_hash", F.xxhash64("duplicate_value")
    )
    counts = values.groupBy(*keys).agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("occurrences")
    )
    return join_parent(values, counts.filter("occurrences > 1"), keys, "inner").select(
        *COLUMN_KEY, "row_id", "first_id"
    )


def find_duplicate_values_collated(
    tables: Tables, collation: str = CASE_AND_ACCENT_INSENSITIVE
) -> DataFrame:
    """Return groups of values that are equal under `collation`, each identified by its lowest row ID.

    Exact duplicates are pre-aggregated so the expensive collated comparison only processes distinct values.
    """
    distinct_values = (
        _unpivot_unique_columns(tables)
        .groupBy(*COLUMN_KEY, "duplicate_value")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("occurrences"))
    )
    return (
        distinct_values.groupBy(
            *COLUMN_KEY, F.collate("duplicate_value", collation).alias("collated")
        )
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("occurrences").alias("occurrences"),
            F.count("duplicate_value").alias("spellings"),
        )
        .filter("occurrences > 1")
        .drop("collated")
    )


def find_primary_key_violations(tables: Tables) -> DataFrame:
    keys = union_all(
        tables[table.name].selectExpr(
            f"{position} AS position", f"{table.key} AS row_id"
        )
        for position, table in enumerate(BANK_TABLES)
    )
    duplicates = find_duplicate_keys(keys, ["position", "row_id"])
    return duplicates.select(
        table_name("position").alias("table_name"), "row_id", "occurrences"
    )


def orphan_rows(tables: Tables) -> DataFrame:
    return (
        find_orphan_references(tables)
        .groupBy(*CHILD_ROW_KEY, *PARENT_ROW_KEY)
        .agg(F.count("*").alias("copies"))
        .select(
            table_name("child").alias("table_name"),
            primary_key_name("parent").alias("column_name"),
            "row_id",
            table_name("parent").alias("parent_table"),
            F.col("parent_id").alias("missing_id"),
            "copies",
        )
    )


def _unpivot_unique_columns(tables: Tables) -> DataFrame:
    return union_all(
        _unpivot_by_check(
            tables[table], list(checks), duplicate_value=lambda check: check.column
        )
        for table, checks in groupby(
            suites.uniqueness_checks(), key=lambda check: check.table
        )
    )


def _find_row_violations(
    tables: Tables, checks: Sequence[RowCheck], **extra_columns: Callable[[Check], str]
) -> DataFrame:
    """Find rows that fail `checks`, scanning each table once. `extra_columns` maps output names to SQL builders."""
    dfs = []
    for table, table_checks in groupby(checks, key=lambda check: check.table):
        table_checks = list(table_checks)
        invalid_rows = tables[table].filter(any_violation_sql(table_checks))
        dfs.append(
            _unpivot_by_check(
                invalid_rows,
                table_checks,
                broken=lambda check: check.broken,
                **extra_columns,
            )
        )
    return (
        union_all(dfs)
        .filter("broken")
        .groupBy(*COLUMN_KEY, "row_id", *extra_columns)
        .agg(F.count("*").alias("copies"))
    )


def _unpivot_by_check(
    rows: DataFrame, checks: Sequence[Check], **columns: Callable[[Check], str]
) -> DataFrame:
    table = TABLES_BY_NAME[checks[0].table]
    stack_rows = [
        (literal(check.column), *(build_sql(check) for build_sql in columns.values()))
        for check in checks
    ]
    return rows.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{table.key} AS row_id",
        build_stack_expr(["column_name", *columns], stack_rows),
    )
