"""Data-skipping predicates that limit scans of sorted files to the ranges a batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64


def build_range_predicate(df: DataFrame, column: str) -> str:
    """Build a SQL predicate of up to about `MAX_RANGES` ranges covering an integer or date column's non-null values.

    Values are grouped by the longest bit prefix that stays within the limit. A small set of values is therefore
    listed individually, while any number of recent sequential IDs covers one narrow range.
    """
    is_date = dict(df.dtypes)[column] == "date"
    values = df.selectExpr(
        f"bigint({'unix_date' if is_date else ''}({column})) AS number"
    ).dropna()
    shifts = range(0, 64, 4)
    prefix_counts = values.selectExpr(
        *(f"approx_count_distinct(number >> {shift}, 0.1)" for shift in shifts)
    ).first()
    shift = next(
        shift for shift, count in zip(shifts, prefix_counts) if count <= MAX_RANGES
    )
    ranges = sorted(
        values.groupBy(F.expr(f"number >> {shift}"))
        .agg(F.min("number"), F.max("number"))
        .collect()
    )
    to_sql = "date_from_unix_date({})".format if is_date else str
    return (
        " OR ".join(
            f"{column} >= {to_sql(low)} AND {column} <= {to_sql(high)}"
            for _, low, high in ranges
        )
        or "false"
    )
