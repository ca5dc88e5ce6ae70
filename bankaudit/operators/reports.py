"""Build, display, publish and enforce PASS/FAIL reports. A report has one row per check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.operators.checks import Check
from bankaudit.operators.frames import create_local_df
from bankaudit.operators.tallies import count_violations
from bankaudit.schema import Tables
from bankaudit.sources.files import create_output_writer

PASS, FAIL, SKIPPED = "PASS", "FAIL", "SKIPPED"

REPORT_SCHEMA = (
    "check_order int, table_name string, column_name string, check_name string, "
    "status string, details string, violations bigint"
)

# The columns of the published CSV report, with their headers.
CSV_HEADERS = {
    "table_name": "Table",
    "column_name": "Column",
    "check_name": "Check",
    "status": "Status",
    "details": "Details",
}


class ChecksFailed(Exception):
    """Raised when checks fail. `report` holds all results, and `failed` holds the failures as dictionaries."""

    def __init__(self, message: str, report: DataFrame, failed: list[dict]):
        super().__init__(message)
        self.report = report
        self.failed = failed
        for check in failed:
            self.add_note(
                ", ".join(check[column] for column in CSV_HEADERS if check[column])
            )


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Run all checks without stopping on failure. Using the returned report does not rescan any table."""
    return build_check_report(spark, checks, count_violations(spark, tables, checks))


def build_check_report(
    spark: SparkSession, checks: Sequence[Check], violation_counts: Sequence[int | None]
) -> DataFrame:
    """Build a report from checks and their violation counts. A count of None marks the check as skipped."""
    rows = []
    for check_order, (check, count) in enumerate(
        zip(checks, violation_counts, strict=True), start=1
    ):
        status, details = (
            (SKIPPED, None)
            if count is None
            else (FAIL if count else PASS, check.describe(count))
        )
        rows.append(
            (check_order, check.table, check.column, check.name, status, details, count)
        )
    return create_local_df(spark, rows, REPORT_SCHEMA)


def failed_checks(report: DataFrame) -> DataFrame:
    return report.filter(F.col("status") == FAIL)


def raise_on_failure(report: DataFrame, message: str) -> None:
    """Raise `ChecksFailed` if any check failed."""
    if failed := [row.asDict() for row in failed_checks(report).collect()]:
        raise ChecksFailed(message, report, failed)


def show_report(report: DataFrame, title: str) -> None:
    """Print the report without truncation, unless it is empty."""
    if row_count := len(report.collect()):
        print(f"{title}:")
        report.show(row_count, truncate=False)


def publish_report(report: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite the directory `<output_dir>/<name>.csv` with the report as a single CSV file in check order."""
    sorted_report = report.coalesce(1).sortWithinPartitions("check_order")
    output_df = sorted_report.select(*CSV_HEADERS).toDF(*CSV_HEADERS.values())
    path = f"{output_dir}/{name}.csv"
    create_output_writer(output_df, path).csv(path, header=True, escape='"')
