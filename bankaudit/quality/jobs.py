"""The data quality stage of the daily pipeline: run the checks, publish the report, and stop on any failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankaudit.operators.checks import Check
from bankaudit.operators.reports import (
    raise_on_failure,
    failed_checks,
    publish_report,
    run_checks,
    show_report,
)
from bankaudit.quality.incremental import report_on_store
from bankaudit.quality.suites import constraint_checks, quality_checks
from bankaudit.schema import Tables
from bankaudit.sources.store import BankStore


def check_quality(
    spark: SparkSession,
    tables: Tables,
    report_dir: str,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Run the quality checks, publish `data_quality_report.csv` and show the outcome. Failures don't raise."""
    return _publish_and_show_report(
        run_checks(spark, tables, quality_checks() if checks is None else checks),
        report_dir,
    )


def check_new_batches(
    store: BankStore, report_dir: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Like `check_quality` on the whole store, but read only the batches added since the last call."""
    return _publish_and_show_report(report_on_store(store, checks), report_dir)


def require_quality(report: DataFrame) -> None:
    """Quality gate: raise `ChecksFailed` if any check in a published report failed. No rows are removed."""
    raise_on_failure(report, "Data quality checks failed")


def check_constraints(
    spark: SparkSession, tables: Tables, report_dir: str
) -> DataFrame:
    """Run the constraint checks and publish `constraint_report.csv`."""
    report = run_checks(spark, tables, constraint_checks())
    publish_report(report, report_dir, "constraint_report")
    return report


def _publish_and_show_report(report: DataFrame, report_dir: str) -> DataFrame:
    publish_report(report, report_dir, "data_quality_report")
    show_report(report, "Data Quality Check Summary")
    show_report(failed_checks(report), "Failed Checks")
    return report
