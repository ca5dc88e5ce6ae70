"""Profile the declared columns using one scan per table and a single shared shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import literal, build_stack_expr
from bankaudit.functions.times import EPOCH
from bankaudit.operators.frames import create_local_df, union_all
from bankaudit.schema import (
    BANK_TABLES,
    DATE,
    ID,
    MONEY,
    SCORE,
    TEXT,
    TIME,
    Tables,
    iter_declared_fields,
)

COLUMNS = list(iter_declared_fields())
"""A column's `position` is its index in this list."""

# Non-string values are encoded as integers for counting, which is lossless and cheaper than casting to string.
_NUMERIC_SQL_BY_TYPE = {
    TEXT: "bigint(NULL)",
    ID: "{}",
    SCORE: "bigint({})",
    MONEY: "bigint({} * 100)",
    DATE: "bigint(unix_date({}))",
    TIME: f"({{}} - {literal(EPOCH)}) div INTERVAL 1 MICROSECOND",
}


def value_counts(tables: Tables) -> DataFrame:
    """Count rows (`holders`) per column and value. The value is in `text` or `number`; both are null for nulls."""
    unpivoted_dfs = []
    for table in BANK_TABLES:
        stack_rows = [
            (
                position,
                field.name if field.is_text else "string(NULL)",
                _NUMERIC_SQL_BY_TYPE[field.data_type].format(field.name),
            )
            for position, (field_table, field) in enumerate(COLUMNS)
            if field_table is table
        ]
        unpivoted_dfs.append(
            tables[table.name].selectExpr(
                build_stack_expr(["position", "text", "number"], stack_rows)
            )
        )
    return (
        union_all(unpivoted_dfs)
        .groupBy("position", "text", "number")
        .agg(F.count("*").alias("holders"))
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return one row of exact statistics per column. The result contains no data values, so it is safe to share."""
    not_null_sql = "(text IS NOT NULL OR number IS NOT NULL)"
    by_column = value_counts(tables).groupBy("position")
    stats_df = by_column.agg(
        F.expr("sum(holders) AS row_count"),
        F.expr(f"sum(holders) FILTER (WHERE NOT {not_null_sql}) AS null_count"),
        F.expr(f"count_if({not_null_sql}) AS distinct_count"),
        F.expr(f"max(holders) FILTER (WHERE {not_null_sql}) AS top_count"),
        F.expr("min(length(text)) AS min_length"),
        F.expr("max(length(text)) AS max_length"),
    )
    column_names_df = create_local_df(
        stats_df.sparkSession,
        [
            (position, table.name, field.name)
            for position, (table, field) in enumerate(COLUMNS)
        ],
        "position int, table_name string, column_name string",
    )
    profile_df = column_names_df.join(stats_df, "position", "left").drop("position")
    return profile_df.fillna(
        0, ["row_count", "null_count", "distinct_count", "top_count"]
    )
