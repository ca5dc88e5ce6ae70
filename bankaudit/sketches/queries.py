"""Approximate queries over a directory of Parquet tables. Output goes to a scratch directory unless `output_dir` is set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankaudit.sketches import distinct, payments
from bankaudit.sources.parquet import ParquetTables, save, table_path
from bankaudit.sources.scratch import scratch_folder


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each unique column and foreign key."""
    return distinct.estimate_distinct_values(ParquetTables(spark, data_dir))


def approx_weekly_accounts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of paying accounts in each trailing week, overall and from untrusted devices."""
    path = table_path(
        output_dir or scratch_folder(spark, "sketches"), "daily_account_sketches"
    )
    return distinct.estimate_trailing_accounts(
        save(distinct.daily_account_sketches(ParquetTables(spark, data_dir)), path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per payment type, for calibrating limits."""
    return payments.estimate_amount_quantiles(ParquetTables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, cards, merchants, devices and auth logs referenced by at least 1% of payments."""
    return payments.find_hot_keys(ParquetTables(spark, data_dir))


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in payments, using ID bitmaps."""
    return payments.missing_parents(ParquetTables(spark, data_dir))
