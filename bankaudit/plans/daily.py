"""The daily pipeline: append the day's batch, validate all stored data, and audit it if the quality gate passes.

Every step is idempotent, so an interrupted run can simply be restarted. Execution errors are raised.
Failed checks are not: they mark the run as failed and are returned in its reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.audit.rules import build_audit_checks, audit_risk
from bankaudit.operators.checks import Check, RowCheck
from bankaudit.operators.frames import create_local_df, union_all
from bankaudit.operators.reports import (
    ChecksFailed,
    publish_report,
    run_checks,
    build_check_report,
)
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.quality.jobs import check_new_batches, check_quality, require_quality
from bankaudit.quality.quarantine import separate
from bankaudit.schema import BANK_TABLES, Tables
from bankaudit.sources import files
from bankaudit.sources.store import BankStore, day_ending_at
from bankaudit.synthetic.jobs import append_synthetic_batches

SUMMARY_COLUMNS = [
    "stage",
    "check_order",
    "table_name",
    "column_name",
    "check_name",
    "status",
    "violations",
]


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run. `succeeded` is whether the quality gate passed; audit findings don't affect it."""

    succeeded: bool
    reports: dict[str, DataFrame]

    def summary(self, *extra_columns: str) -> DataFrame:
        """Union the reports of all stages into one DataFrame."""
        stage_reports = (
            report.withColumn("stage", F.lit(stage))
            for stage, report in self.reports.items()
        )
        return union_all(stage_reports).select(*SUMMARY_COLUMNS, *extra_columns)


@dataclass(frozen=True)
class Inspection:
    """Validation settings for a run. `incremental` checks read only the new batches and their persisted state."""

    checks: Sequence[Check] | None = None
    policy: AuditPolicy = DEFAULT_POLICY
    incremental: bool = False

    def of(self, store: BankStore, as_of: datetime) -> RunResult:
        """Validate the whole store, and audit it if the quality gate passes."""
        tables = store.tables()
        report_dir = f"{store.location}/reports"
        if self.incremental:
            quality_report = check_new_batches(store, report_dir, self.checks)
        else:
            quality_report = check_quality(store.spark, tables, report_dir, self.checks)
        return _run_gate_and_audit(
            quality_report, tables, store.location, as_of, self.policy
        )


DEFAULT_VALIDATION_CONFIG = Inspection()


def run_daily(
    spark: SparkSession,
    location: str,
    as_of: datetime,
    batch: Tables,
    inspection: Inspection = DEFAULT_VALIDATION_CONFIG,
) -> RunResult:
    """Append `batch` to the store at `location` under the day ending at `as_of`, then validate and audit the store."""
    store = BankStore(spark, location)
    store.append(day_ending_at(as_of), batch)
    return inspection.of(store, as_of)


def run_on_snapshot(
    spark: SparkSession,
    location: str,
    as_of: datetime,
    snapshot: Tables,
    inspection: Inspection = DEFAULT_VALIDATION_CONFIG,
) -> RunResult:
    """Run the daily pipeline on a full-history snapshot, appending only the rows with new IDs."""
    store = BankStore(spark, location)
    appended_counts = store.append_missing(day_ending_at(as_of), snapshot)
    report_rows = [
        (order, table.name, appended_counts[table.name])
        for order, table in enumerate(BANK_TABLES, start=1)
    ]
    load_report = create_local_df(
        spark, report_rows, "check_order int, table_name string, new_rows bigint"
    )
    result = inspection.of(store, as_of)
    return replace(result, reports={"load": load_report, **result.reports})


def run_on_generated_data(
    spark: SparkSession,
    location: str,
    as_of: datetime,
    batches: int,
    seed: int,
    inspection: Inspection = DEFAULT_VALIDATION_CONFIG,
) -> RunResult:
    """Run the daily pipeline with newly generated synthetic batches as the day's data."""
    store = BankStore(spark, location)
    append_synthetic_batches(store, batches, seed, as_of)
    return inspection.of(store, as_of)


def run_with_quarantine(
    spark: SparkSession,
    location: str,
    as_of: datetime,
    tables: Tables,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> RunResult:
    """Quarantine invalid rows, then validate and audit the cleaned tables as written to storage."""
    quarantine_result = separate(spark, tables, location)
    row_count_checks = [
        RowCheck(name="Quarantined", table=table.name, broken="true")
        for table in BANK_TABLES
    ]
    quarantine_report = run_checks(
        spark, quarantine_result.quarantined, row_count_checks
    ).select("check_order", "table_name", "violations")
    quality_report = check_quality(spark, quarantine_result.kept, f"{location}/reports")
    result = _run_gate_and_audit(
        quality_report, quarantine_result.kept, location, as_of, policy
    )
    return replace(result, reports={"quarantine": quarantine_report, **result.reports})


def _run_gate_and_audit(
    quality: DataFrame,
    tables: Tables,
    location: str,
    as_of: datetime,
    policy: AuditPolicy,
) -> RunResult:
    """Publish the audit report under `<location>/reports` and the run status under `<location>/runs`."""
    spark = quality.sparkSession
    try:
        require_quality(quality)
    except ChecksFailed:
        rules = build_audit_checks(as_of, policy)
        result = RunResult(
            False,
            {
                "quality": quality,
                "audit": build_check_report(spark, rules, [None] * len(rules)),
            },
        )
    else:
        result = RunResult(
            True,
            {"quality": quality, "audit": audit_risk(spark, tables, as_of, policy)},
        )
    publish_report(result.reports["audit"], f"{location}/reports", "risk_audit_report")
    status = "SUCCEEDED" if result.succeeded else "FAILED"
    files.write_text(spark, f"{location}/runs/{day_ending_at(as_of)}.status", status)
    return result
