"""Risk reports over a directory of Parquet tables. `output_dir` defaults to a scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.policy import DEFAULT_AS_OF
from bankaudit.reporting import alerts, summaries
from bankaudit.schema import ALERT
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's spending, findings for the three audit rules, failed authentications and open alerts."""
    return summaries.summarize_customer_risk(ParquetTables(spark, data_dir))


def top_exposed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants in each category by total flagged payment amount."""
    return summaries.rank_exposed_merchants(ParquetTables(spark, data_dir))


def audit_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and findings by day, payment type and merchant category, including all subtotals."""
    return summaries.build_audit_cube(ParquetTables(spark, data_dir))


def raise_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Append an open alert to the store for each audit finding without one, and return the new alerts."""
    tables = ParquetTables(spark, data_dir)
    store = alerts.AlertStore(spark, output_dir or scratch_folder(spark, "alerts"))
    store.start_from(tables[ALERT.name])
    return store.raise_alerts(tables, as_of).select(
        "transaction_id",
        "alert_type",
        "alert_id",
        "customer_id",
        "device_id",
        "auth_log_id",
        "alert_date",
        "status",
    )


def alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit rules' precision and recall against alerts that investigators confirmed or dismissed."""
    return alerts.compute_rule_coverage(ParquetTables(spark, data_dir))
