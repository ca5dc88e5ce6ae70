"""Monitoring queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.functions.times import DAY
from bankaudit.monitoring import arrival, drift, profile, suggestions
from bankaudit.policy import DEFAULT_AS_OF
from bankaudit.sources.parquet import ParquetTables


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, skew and lengths of every declared column without exposing values."""
    return profile.profile_columns(ParquetTables(spark, data_dir))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer not-null, allowed-value, format, key and foreign key rules from the raw data."""
    return suggestions.build_suggestion_report(spark, ParquetTables(spark, data_dir))


def load_health(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report outages, duplicates and late rows in the three event tables, including every hour of the last 30 days."""
    return arrival.compute_load_health(
        spark, ParquetTables(spark, data_dir), as_of - 30 * DAY, as_of
    )


def orphan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations by load date, both those resolved by a late parent and those still unresolved."""
    return arrival.compute_orphan_history(ParquetTables(spark, data_dir))


def amount_drift(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the drift of the last week's payment amounts from earlier ones, by payment type."""
    return drift.compute_amount_drift(ParquetTables(spark, data_dir), as_of - 7 * DAY)
