"""Split dirty tables into valid rows, which pass every quality check, and quarantined rows.

Rows are always checked against sets of invalid keys, such as missing and quarantined parents, rather than against
another full table. These sets are usually small, in which case the full rows don't need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.concurrency import map_tables_concurrently, run_concurrently
from bankaudit.functions.logic import first_matching_label
from bankaudit.operators.bitmaps import flag_membership
from bankaudit.operators.frames import read_deduplicated
from bankaudit.quality.links import find_missing_parents
from bankaudit.quality.suites import (
    filter_checks_by_table,
    citizen_id_check,
    null_checks,
)
from bankaudit.quality.violations import find_rows_with_duplicate_values
from bankaudit.schema import BANK_TABLES, Table, Tables, get_foreign_keys
from bankaudit.sources.parquet import save, table_path
from bankaudit.sources.scratch import materialize, scratch_scope

REASON_COLUMN = "quarantine_reason"


@dataclass(frozen=True)
class QuarantineResult:
    """The valid and quarantined tables. Every input row appears exactly once across the two."""

    kept: Tables
    quarantined: Tables


@scratch_scope()
def separate(spark: SparkSession, tables: Tables, folder: str) -> QuarantineResult:
    """Write the `kept` and `quarantine` tables under `folder`, overwriting any previous output.

    A row is quarantined, unchanged and with its first failure reason, if it has a null in a checked column,
    a malformed citizen ID, a unique value already used by a row with a lower ID, or a required parent that
    is missing or quarantined. In valid rows, optional foreign keys to such parents are set to null.
    """
    missing_parents, duplicates_df = run_concurrently(
        spark,
        lambda: materialize(find_missing_parents(tables), "missing"),
        lambda: materialize(
            find_rows_with_duplicate_values(tables).filter("row_id > first_id"),
            "duplicates",
        ),
    )
    quarantined: dict[str, DataFrame] = {}
    invalid_keys: dict[Table, DataFrame] = {}

    def write_quarantined_rows(table: Table) -> DataFrame:
        invalid_df = _find_invalid_rows(
            tables[table.name], table, duplicates_df, invalid_keys
        )
        return save(invalid_df, table_path(f"{folder}/quarantine", table.name))

    def write_valid_rows(table: Table) -> DataFrame:
        valid_df = read_deduplicated(tables, table).join(
            quarantined[table.name], table.key, "left_anti"
        )
        return save(
            _nullify_orphan_foreign_keys(valid_df, table, invalid_keys),
            table_path(f"{folder}/kept", table.name),
        )

    for ready_tables in _iter_tables_in_dependency_order():
        quarantined |= map_tables_concurrently(
            spark, write_quarantined_rows, ready_tables
        )
        for table in ready_tables:
            missing_keys = missing_parents.filter(
                F.col("parent") == BANK_TABLES.index(table)
            ).select("parent_id")
            invalid_keys[table] = (
                quarantined[table.name].select(table.key).union(missing_keys)
            )
    return QuarantineResult(
        map_tables_concurrently(spark, write_valid_rows, BANK_TABLES), quarantined
    )


def _iter_tables_in_dependency_order() -> Iterator[tuple[Table, ...]]:
    """Yield groups of tables in topological order. Required foreign keys are acyclic, so one pass is enough."""
    sorter = TopologicalSorter(
        {
            table: [fk.parent for fk in get_foreign_keys(table) if fk.required]
            for table in BANK_TABLES
        }
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        yield ready_tables
        sorter.done(*ready_tables)


def _find_invalid_rows(
    df: DataFrame,
    table: Table,
    duplicates_df: DataFrame,
    invalid_keys: dict[Table, DataFrame],
) -> DataFrame:
    row_checks = filter_checks_by_table(table, [*null_checks(), citizen_id_check()])
    failure_conditions = {
        f"{check.name}: {check.column}": F.expr(check.broken) for check in row_checks
    }
    for field in table.fields:
        if field.unique:
            field_duplicates = duplicates_df.filter(
                f"table_name = '{table.name}' AND column_name = '{field.name}'"
            )
            df = flag_membership(
                df,
                field_duplicates.withColumnRenamed("row_id", table.key),
                table.key,
                f"taken_{field.name}",
            )
            failure_conditions[f"Uniqueness Check: {field.name}"] = F.col(
                f"taken_{field.name}"
            )
    for fk in get_foreign_keys(table):
        if fk.required:
            df = flag_membership(
                df, invalid_keys[fk.parent], fk.column, f"lost_{fk.column}"
            )
            failure_conditions[f"Foreign Key Integrity: {fk.column}"] = F.col(
                f"lost_{fk.column}"
            )
    return (
        df.select(
            *table.columns,
            first_matching_label(failure_conditions).alias(REASON_COLUMN),
        )
        .filter(F.isnotnull(REASON_COLUMN))
        .distinct()
    )


def _nullify_orphan_foreign_keys(
    df: DataFrame, table: Table, invalid_keys: dict[Table, DataFrame]
) -> DataFrame:
    for fk in get_foreign_keys(table):
        if not fk.required:
            df = flag_membership(df, invalid_keys[fk.parent], fk.column, "lost")
            df = df.withColumn(
                fk.column, F.when(~F.col("lost"), F.col(fk.column))
            ).drop("lost")
    return df
