"""Data quality queries over a directory of Parquet tables. `output_dir` defaults to a scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.concurrency import map_concurrently
from bankaudit.functions.times import DAY
from bankaudit.operators.checks import find_duplicate_keys
from bankaudit.operators.reports import failed_checks, run_checks
from bankaudit.policy import DEFAULT_AS_OF
from bankaudit.quality import catalog, jobs, repair, suites, violations
from bankaudit.quality.incremental import IncrementalQualityChecker
from bankaudit.schema import BANK_TABLES
from bankaudit.sources.arrivals import filter_by_arrival_time
from bankaudit.sources.parquet import ParquetTables, read_as_stored, save_tables
from bankaudit.sources.scratch import scratch_folder


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    collation: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the null, uniqueness, citizen ID and foreign key checks and publish the results."""
    report_dir = output_dir or scratch_folder(spark, "reports")
    return jobs.check_quality(
        spark,
        ParquetTables(spark, data_dir),
        report_dir,
        suites.quality_checks(collation),
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    fail: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the failed quality checks. An empty result means downstream steps may run.

    If `fail` is set and any check fails, raise `ChecksFailed` with those checks after publishing the full report.
    """
    report = quality_report(spark, data_dir, output_dir=output_dir)
    if fail:
        jobs.require_quality(report)
    return failed_checks(report)


def constraint_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the allowed value, range, primary key and width checks and publish a separate report."""
    tables = ParquetTables(spark, data_dir)
    report = jobs.check_constraints(
        spark, tables, output_dir or scratch_folder(spark, "reports")
    )
    return report.drop("check_order", "details")


def custom_date_checks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check for implausible ages, future payments, payments before account opening and alerts before their payment."""
    report = run_checks(
        spark, ParquetTables(spark, data_dir), suites.date_checks(as_of.date())
    )
    return report.select("check_name", "table_name", "status", "violations")


def incremental_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the quality report after a backfill and each of two daily batches, processing only new rows each time."""
    tables = ParquetTables(spark, data_dir)
    checker = IncrementalQualityChecker(
        spark, output_dir or scratch_folder(spark, "quality-state")
    )
    checker.add_batch(1, filter_by_arrival_time(tables, end=as_of - 2 * DAY))
    checker.add_batch(2, filter_by_arrival_time(tables, as_of - 2 * DAY, as_of - DAY))
    checker.add_batch(3, filter_by_arrival_time(tables, as_of - DAY))
    return checker.history()


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared columns with their null check coverage and any schema drift in the files."""
    table_names = [table.name for table in BANK_TABLES]
    schemas = map_concurrently(
        spark, lambda name: read_as_stored(spark, data_dir, name).schema, table_names
    )
    return catalog.build_schema_catalog(spark, dict(zip(table_names, schemas)))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null in a required column."""
    return violations.find_null_violations(ParquetTables(spark, data_dir))


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate emails, citizen IDs, account numbers, card numbers and device fingerprints."""
    return violations.find_duplicate_values(ParquetTables(spark, data_dir))


def duplicate_values_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates under a case- and accent-insensitive collation."""
    return violations.find_duplicate_values_collated(ParquetTables(spark, data_dir))


def duplicate_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (order, line number) keys in `lineitem`, a table outside the bank schema."""
    return find_duplicate_keys(
        read_as_stored(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def invalid_citizen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose citizen ID is not twelve digits."""
    return violations.find_invalid_citizen_ids(ParquetTables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose foreign key references a missing parent row."""
    return violations.orphan_rows(ParquetTables(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose type, status or risk tag is not an allowed value."""
    return violations.find_domain_violations(ParquetTables(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants and alerts whose risk score is outside the range 0 to 100."""
    return violations.find_range_violations(ParquetTables(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys, which would inflate counts and totals."""
    return violations.find_primary_key_violations(ParquetTables(spark, data_dir))


def type_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that don't fit their declared type or width."""
    return violations.find_type_width_violations(ParquetTables(spark, data_dir))


def repair_enum_values(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the tables with normalized enum values and return a summary of repaired and unrepairable values."""
    tables = ParquetTables(spark, data_dir)
    save_tables(
        spark,
        repair.repair_tables(tables),
        output_dir or scratch_folder(spark, "repaired"),
    )
    return repair.summarize_repairs(tables)
