"""Sketch-based payment summaries: amount quantiles, hot keys and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import literal, build_stack_expr
from bankaudit.operators.frames import read_deduplicated
from bankaudit.quality import links
from bankaudit.schema import PAYMENT, Tables, get_foreign_keys
from bankaudit.sketches.merging import build_partial_sketches

UPPER_PER_MILLES = (500, 900, 950, 990, 999)


def estimate_amount_quantiles(
    tables: Tables, per_milles: Sequence[int] = UPPER_PER_MILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate amount quantiles per payment type. Each is an observed amount with rank error at most 1 / `accuracy`."""
    estimates = F.percentile_approx(
        "amount", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    return (
        read_deduplicated(tables, PAYMENT, "transaction_type", "amount")
        .filter("amount IS NOT NULL")
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("payments"),
            F.map_from_arrays(F.lit(list(per_milles)), estimates).alias("estimates"),
        )
        .select(
            "transaction_type",
            "payments",
            F.explode("estimates").alias("per_mille", "amount_estimate"),
        )
        .select("transaction_type", "per_mille", "payments", "amount_estimate")
    )


def find_hot_keys(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Return all foreign key values found in at least `min_share` of payment rows, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. With 20 / `min_share`
    counters, that is under 0.25 * `min_share`, so a threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    columns = [foreign_key.column for foreign_key in get_foreign_keys(PAYMENT)]
    num_counters = ceil(20 / min_share)
    top_k = ceil(2 / min_share)
    sketch_exprs = [
        f"approx_top_k_accumulate({column}, {num_counters}) AS {column}"
        for column in columns
    ]
    partial_sketches_df = build_partial_sketches(
        tables[PAYMENT.name].select(*columns), "count(*) AS row_count", *sketch_exprs
    )
    stack_expr = build_stack_expr(
        ["column_name", "sketch"], [(literal(column), column) for column in columns]
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS leaders"
    return (
        partial_sketches_df.selectExpr("row_count", stack_expr)
        .groupBy("column_name")
        .agg(F.expr(top_k_expr), F.sum("row_count").alias("total_rows"))
        .selectExpr(
            "column_name", "inline(leaders) AS (key_id, rows_estimate)", "total_rows"
        )
        .filter(
            F.isnotnull("key_id")
            & (F.col("rows_estimate") >= 0.75 * min_share * F.col("total_rows"))
        )
    )


def missing_parents(tables: Tables) -> DataFrame:
    """Return the distinct payment foreign key values missing from their parent tables, using ID bitmaps."""
    missing_df = links.find_missing_parents(tables, get_foreign_keys(PAYMENT))
    return missing_df.select(
        links.primary_key_name("parent").alias("column_name"),
        F.col("parent_id").alias("missing_id"),
    )
