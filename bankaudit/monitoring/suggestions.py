"""Infer data quality checks from dirty tables, assuming that rules nearly all rows satisfy are intended constraints.

Spark computes a few summary statistics per column. Candidate rules are derived from those and then run as
regular checks, so each suggestion has an exact violation count and can be added to a suite.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from bankaudit.concurrency import run_concurrently
from bankaudit.functions.quoting import literal, format_literals, build_stack_expr
from bankaudit.operators.checks import Check, ForeignKeyCheck, RowCheck, UniqueCheck
from bankaudit.operators.frames import create_local_df, union_all
from bankaudit.operators.ranking import top_per_group
from bankaudit.operators.tallies import count_violations
from bankaudit.quality import suites
from bankaudit.schema import BANK_TABLES, ID, TABLES_BY_NAME, TEXT, Tables
from bankaudit.sketches.distinct import estimate_column_stats

MIN_ALLOWED_VALUE_SHARE = 0.005
"""Values below this share of a column's non-null rows are treated as invalid, as are values that occur only once."""

SUGGESTIONS_SCHEMA = (
    "table_name string, column_name string, check_name string, rule string, "
    "rows_tested bigint, violations bigint, support double, already_checked boolean"
)


@dataclass(frozen=True)
class Suggestion:
    check: Check
    rule: str
    rows_tested: int
    violations: int = 0

    @property
    def support(self) -> float:
        return 1 - self.violations / self.rows_tested


def suggest_checks(
    spark: SparkSession,
    tables: Tables,
    min_support: float = 0.95,
    min_value_share: float = MIN_ALLOWED_VALUE_SHARE,
) -> list[Suggestion]:
    """Suggest not-null, allowed-value, format, key and foreign key checks that hold for `min_support` of the rows.

    Every column with a non-null value is evaluated using ratios only, so the rules don't depend on table size.
    """
    columns_by_table = {
        table: [field.name for field in table.fields] for table in BANK_TABLES
    }
    column_stats = sorted(
        estimate_column_stats(tables, columns_by_table)
        .filter("filled_rows > 0")
        .collect()
    )
    text_stats = [stats for stats in column_stats if _get_column_type(stats) == TEXT]
    enum_suggestions, format_suggestions = run_concurrently(
        spark,
        lambda: (
            list(
                _suggest_allowed_values(
                    tables, text_stats, min_support, min_value_share
                )
            )
            if text_stats
            else []
        ),
        lambda: (
            list(_suggest_formats(tables, text_stats, min_support))
            if text_stats
            else []
        ),
    )
    enum_columns = {
        (suggestion.check.table, suggestion.check.column)
        for suggestion in enum_suggestions
    }
    format_suggestions = [
        suggestion
        for suggestion in format_suggestions
        if (suggestion.check.table, suggestion.check.column) not in enum_columns
    ]
    candidates = [
        *_suggest_null_checks(column_stats, min_support),
        *enum_suggestions,
        *format_suggestions,
        *_suggest_keys(column_stats, min_support),
    ]
    violation_counts = count_violations(
        spark, tables, [candidate.check for candidate in candidates]
    )
    evaluated = (
        replace(candidate, violations=count)
        for candidate, count in zip(candidates, violation_counts)
    )
    return [suggestion for suggestion in evaluated if suggestion.support >= min_support]


def build_suggestion_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the suggestions as a DataFrame, flagging those whose column already has that type of check."""
    existing_checks = [
        *suites.null_checks(exclude=()),
        *suites.quality_checks(),
        *suites.constraint_checks(),
    ]
    existing_keys = {
        (check.table, check.column, check.name) for check in existing_checks
    }
    rows = []
    for suggestion in suggest_checks(spark, tables):
        check_key = (
            suggestion.check.table,
            suggestion.check.column,
            suggestion.check.name,
        )
        rows.append(
            (
                *check_key,
                suggestion.rule,
                suggestion.rows_tested,
                suggestion.violations,
                suggestion.support,
                check_key in existing_keys,
            )
        )
    return create_local_df(spark, rows, SUGGESTIONS_SCHEMA)


def _suggest_null_checks(
    column_stats: Sequence[Row], min_support: float
) -> Iterator[Suggestion]:
    for stats in column_stats:
        if stats.filled_rows >= min_support * stats.row_count:
            check = RowCheck(
                name="Null Check",
                **_get_check_target(stats),
                broken=f"{stats.column_name} IS NULL",
            )
            yield Suggestion(check, "NOT NULL", stats.row_count)


def _suggest_allowed_values(
    tables: Tables,
    column_stats: Sequence[Row],
    min_support: float,
    min_value_share: float,
) -> Iterator[Suggestion]:
    """Suggest allowed-value checks, keeping only the most frequent case or whitespace variant of each value.

    Fewer than 1 / `min_value_share` values per column can pass the threshold, which bounds what the driver collects.
    """
    thresholds_sql = format_literals(
        int(max(1, min_value_share * stats.filled_rows)) for stats in column_stats
    )
    value_counts_df = (
        _unpivot_text_values(tables, column_stats)
        .groupBy("position", "text")
        .agg(F.count("*").alias("holders"))
    )
    variant_groups = value_counts_df.filter(
        f"holders > array({thresholds_sql})[position]"
    ).groupBy("position", F.lower(F.trim("text")))
    canonical_df = variant_groups.agg(
        F.max(F.struct("holders", "text")).alias("leader")
    ).select("position", "leader.*")
    for position, rows in groupby(
        sorted(canonical_df.collect()), key=lambda row: row.position
    ):
        stats = column_stats[position]
        allowed_counts = {row.text: row.holders for row in rows if row.text.strip()}
        if sum(allowed_counts.values()) >= min_support * stats.filled_rows:
            yield _build_value_suggestion(
                "Allowed Values",
                stats,
                f"IN ({format_literals(sorted(allowed_counts))})",
            )


def _suggest_formats(
    tables: Tables, column_stats: Sequence[Row], min_support: float
) -> Iterator[Suggestion]:
    """Suggest a regex from each column's most common `shape`: the value with decimal and hex digits masked as 0."""
    shape_counts_df = (
        _unpivot_text_values(tables, column_stats)
        .groupBy("position", F.regexp_replace("text", "[1-9a-f]", "0").alias("shape"))
        .agg(
            F.count("*").alias("holders"),
            F.expr("count_if(text RLIKE '[a-f]') AS hexadecimal"),
        )
    )
    for top_shape in sorted(
        top_per_group(
            shape_counts_df, ["position"], [F.desc("holders"), "shape"], 1, "rank"
        ).collect()
    ):
        stats = column_stats[top_shape.position]
        if top_shape.holders >= min_support * stats.filled_rows:
            digit_class = (
                "[0-9a-f]"
                if top_shape.hexadecimal > (1 - min_support) * top_shape.holders
                else "[0-9]"
            )
            runs = ("".join(run) for _, run in groupby(top_shape.shape))
            pattern = "".join(
                f"{digit_class}{{{len(run)}}}" if run[0] == "0" else re.escape(run)
                for run in runs
            )
            yield _build_value_suggestion(
                "Format Check", stats, "RLIKE " + literal(rf"\A{pattern}\z")
            )


def _suggest_keys(
    column_stats: Sequence[Row], min_support: float
) -> Iterator[Suggestion]:
    """Suggest key constraints for id and text columns only, as amounts and timestamps may be unique by chance."""
    for stats in column_stats:
        if stats.distinct_estimate < min_support * stats.row_count:
            continue
        if _get_column_type(stats) == TEXT:
            yield Suggestion(
                UniqueCheck(name="Uniqueness Check", **_get_check_target(stats)),
                "UNIQUE",
                stats.row_count,
            )
        elif _get_column_type(stats) == ID:
            check = UniqueCheck(
                name="Primary Key", **_get_check_target(stats), forbid_null=True
            )
            yield Suggestion(check, "PRIMARY KEY", stats.row_count)
            yield from _suggest_foreign_keys(column_stats, check)


def _suggest_foreign_keys(
    column_stats: Sequence[Row], primary_key: Check
) -> Iterator[Suggestion]:
    """Suggest foreign keys by matching the key's column name, as sequential ids overlap across unrelated tables."""
    for stats in column_stats:
        if (
            stats.column_name == primary_key.column
            and stats.table_name != primary_key.table
        ):
            check = ForeignKeyCheck(
                name="Foreign Key Integrity",
                **_get_check_target(stats),
                parent=primary_key.table,
                parent_key=primary_key.column,
            )
            yield Suggestion(
                check,
                f"FOREIGN KEY TO {primary_key.table}.{primary_key.column}",
                stats.filled_rows,
            )


def _unpivot_text_values(tables: Tables, column_stats: Sequence[Row]) -> DataFrame:
    """Unpivot the columns' non-null values into `text`, with `position` as the column's index in `column_stats`."""
    columns_by_table = defaultdict(list)
    for position, stats in enumerate(column_stats):
        columns_by_table[stats.table_name].append((position, stats.column_name))
    unpivoted_df = union_all(
        tables[table].selectExpr(build_stack_expr(["position", "text"], columns))
        for table, columns in columns_by_table.items()
    )
    return unpivoted_df.filter("text IS NOT NULL")


def _build_value_suggestion(name: str, stats: Row, rule: str) -> Suggestion:
    check = RowCheck(
        name=name, **_get_check_target(stats), broken=f"{stats.column_name} NOT {rule}"
    )
    return Suggestion(check, rule, stats.filled_rows)


def _get_column_type(stats: Row) -> DataType:
    return TABLES_BY_NAME[stats.table_name].field(stats.column_name).data_type


def _get_check_target(stats: Row) -> dict[str, str]:
    return {"table": stats.table_name, "column": stats.column_name}
