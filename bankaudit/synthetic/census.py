"""Summarize generated batches and validate them against schema and generator constraints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.tagging import is_mistagged
from bankaudit.functions.quoting import literal
from bankaudit.operators.frames import union_all
from bankaudit.quality import suites, violations
from bankaudit.schema import (
    ACCOUNT,
    ALERT,
    AUTH_LOG,
    BANK_TABLES,
    CARD,
    CUSTOMER,
    DEVICE,
    MERCHANT,
    PAYMENT,
    Table,
    Tables,
    get_foreign_keys,
)
from bankaudit.synthetic.generator import (
    ACTIVITY_SPAN,
    EVENT_TIMES,
    FAN_OUTS,
    PAYMENT_AMOUNT_RANGE,
    build_batch_id_sql,
    get_id_block_size,
)


def summarize_batches(tables: Tables, as_of: datetime) -> DataFrame:
    """Return one row per batch with per-table row counts, the amount range and `bad_rows`, which should be 0."""
    extra_cols = {AUTH_LOG: ["transaction_id AS linked_payment"], PAYMENT: ["amount"]}
    table_dfs = [
        tables[table.name].selectExpr(
            f"{build_batch_id_sql(table)} AS batch_id",
            f"{position} AS position",
            *extra_cols.get(table, []),
        )
        for position, table in enumerate(BANK_TABLES)
    ]
    block_sizes = ", ".join(
        f"{literal(table.name)}, {get_id_block_size(table)}" for table in BANK_TABLES
    )
    invalid_df = bad_rows(tables, as_of).selectExpr(
        f"(row_id - 1) div map({block_sizes})[table_name] AS batch_id", "1 AS bad"
    )

    def count_rows(table: Table) -> Column:
        return F.expr(f"count_if(position = {BANK_TABLES.index(table)})")

    return (
        union_all([*table_dfs, invalid_df])
        .groupBy("batch_id")
        .agg(
            count_rows(CUSTOMER).alias("customers"),
            count_rows(ACCOUNT).alias("accounts"),
            count_rows(CARD).alias("cards"),
            count_rows(MERCHANT).alias("merchants"),
            count_rows(DEVICE).alias("devices"),
            count_rows(AUTH_LOG).alias("auth_logs"),
            F.count("linked_payment").alias("linked_logs"),
            count_rows(PAYMENT).alias("payments"),
            count_rows(ALERT).alias("alerts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.count("bad").alias("bad_rows"),
        )
    )


def bad_rows(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the `table_name` and `row_id` of each row that violates a schema or generator constraint."""
    violation_dfs = [
        *(
            _select_row_identifiers(
                tables[table.name].filter(_is_invalid(table, as_of)), table
            )
            for table in BANK_TABLES
        ),
        *(_find_fan_out_violations(tables, table) for table in FAN_OUTS),
        violations.orphan_rows(tables),
        violations.find_primary_key_violations(tables),
        violations.find_rows_with_duplicate_values(tables),
    ]
    return union_all(
        df.select("table_name", "row_id") for df in violation_dfs
    ).distinct()


def _is_invalid(table: Table, as_of: datetime) -> Column:
    checks = [
        *suites.null_checks(exclude=()),
        *suites.allowed_value_checks(),
        *suites.range_checks(),
        *suites.width_checks(),
        suites.citizen_id_check(),
    ]
    conditions = [
        check.broken for check in suites.filter_checks_by_table(table, checks)
    ]
    conditions += [
        f"{build_batch_id_sql(fk.parent)} <> {build_batch_id_sql(table)}"
        for fk in get_foreign_keys(table)
    ]
    if event_time := EVENT_TIMES.get(table):
        conditions.append(
            f"{event_time} NOT BETWEEN {literal(as_of - ACTIVITY_SPAN)} AND {literal(as_of)}"
        )
    has_violation = F.expr(" OR ".join(f"({condition})" for condition in conditions))
    return (
        has_violation | ~F.col("amount").between(*PAYMENT_AMOUNT_RANGE) | is_mistagged()
        if table is PAYMENT
        else has_violation
    )


def _find_fan_out_violations(tables: Tables, child: Table) -> DataFrame:
    fan_out = FAN_OUTS[child]
    parent = fan_out.parent
    keys_df = union_all(
        [
            tables[parent.name].select(parent.key),
            tables[child.name].select(parent.key, child.key),
        ]
    )
    child_counts_df = keys_df.groupBy(parent.key).agg(
        F.count(child.key).alias("children")
    )
    return _select_row_identifiers(
        child_counts_df.filter(
            ~F.col("children").between(fan_out.fewest, fan_out.most)
        ),
        parent,
    )


def _select_row_identifiers(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        f"{literal(table.name)} AS table_name", f"{table.key} AS row_id"
    )
