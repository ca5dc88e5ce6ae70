"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import untrusted_devices
from bankaudit.functions.quoting import literal
from bankaudit.functions.times import day_of
from bankaudit.operators.bitmaps import flag_membership
from bankaudit.operators.frames import compute_summaries, union_all
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import BANK_TABLES, PAYMENT, Table, Tables, get_foreign_keys
from bankaudit.sketches.merging import build_partial_sketches

HLL_LG_CONFIG_K = 14
"""At this precision, a sketch uses at most 16 KB and has a standard error of 0.8%."""


def estimate_column_stats(
    tables: Tables, columns: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Return row, non-null and approximate distinct counts for `columns`, scanning each table once."""
    return union_all(
        _estimate_table_stats(tables[table.name], table, names)
        for table, names in columns.items()
        if names
    )


def estimate_distinct_values(tables: Tables) -> DataFrame:
    """Estimate the distinct count of each unique column and foreign key."""
    columns = {
        table: [field.name for field in table.fields if field.unique]
        + [fk.column for fk in get_foreign_keys(table)]
        for table in BANK_TABLES
    }
    return estimate_column_stats(tables, columns).drop("row_count")


def daily_account_sketches(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build sketches per `payment_date` of all paying `accounts` and those that used an untrusted device (`exposed`)."""
    payments = tables[PAYMENT.name].dropna(subset=["account_id", "transaction_date"])
    return (
        flag_membership(
            payments, untrusted_devices(tables, policy), "device_id", "untrusted"
        )
        .groupBy(day_of("transaction_date").alias("payment_date"))
        .agg(
            F.expr(_hll_sketch_sql("account_id")).alias("accounts"),
            F.expr(_hll_sketch_sql("account_id", "untrusted")).alias("exposed"),
        )
    )


def estimate_accounts_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct paying and exposed accounts over an inclusive date range by merging `daily_account_sketches`."""
    return daily_sketches.filter(
        F.col("payment_date").between(start_date, end_date)
    ).agg(*_merged_estimates())


def estimate_trailing_accounts(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct paying and exposed accounts over a trailing window ending on each payment date (`week_end`)."""
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("payment_date", "age").alias("week_end"))
        .agg(*_merged_estimates(), F.min("age").alias("youngest"))
        .filter("youngest = 0")
        .drop("youngest")
    )


def _estimate_table_stats(
    df: DataFrame, table: Table, column_names: Sequence[str]
) -> DataFrame:
    partial_sketches = build_partial_sketches(
        df.select(*column_names),
        "count(*) AS row_count",
        *(
            f"struct(count({name}) AS filled, {_hll_sketch_sql(name)} AS sketch) AS {name}"
            for name in column_names
        ),
    )
    summary_exprs = [
        {
            "table_name": literal(table.name),
            "column_name": literal(name),
            "row_count": "coalesce(sum(row_count), 0)",
            "filled_rows": f"coalesce(sum({name}.filled), 0)",
            "distinct_estimate": f"least(sum({name}.filled), hll_sketch_estimate(hll_union_agg({name}.sketch)))",
        }
        for name in column_names
    ]
    return compute_summaries(partial_sketches, summary_exprs)


def _hll_sketch_sql(column: str, condition: str = "true") -> str:
    """Build the SQL for an HLL sketch aggregate. Values are hashed first because sketches ignore empty strings."""
    return f"hll_sketch_agg(if({column} IS NOT NULL AND {condition}, xxhash64({column}), NULL), {HLL_LG_CONFIG_K})"


def _merged_estimates() -> list[Column]:
    return [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("accounts", "exposed")
    ]
