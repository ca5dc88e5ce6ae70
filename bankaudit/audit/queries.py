"""Audit queries over a directory of Parquet tables. Output goes to a scratch directory unless `output_dir` is set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.audit import authentication, limits, parties, rules, tagging
from bankaudit.audit.ledger import FindingsLedger
from bankaudit.functions.times import DAY
from bankaudit.policy import CASE_AND_ACCENT_INSENSITIVE, DEFAULT_AS_OF, AuditPolicy
from bankaudit.sources.arrivals import filter_by_arrival_time
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder


def audit_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the three risk rules and report their findings without failing."""
    return rules.audit_risk(spark, ParquetTables(spark, data_dir), as_of).drop(
        "table_name", "column_name"
    )


def audit_report_collated(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the audit with a case- and accent-insensitive collation, so "otp" also counts as strong authentication."""
    policy = AuditPolicy(collation=CASE_AND_ACCENT_INSENSITIVE)
    return rules.audit_risk(spark, ParquetTables(spark, data_dir), as_of, policy).drop(
        "table_name", "column_name"
    )


def audit_findings_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Record and return the findings of the last three nightly runs, each marked as new, standing or cleared."""
    tables = ParquetTables(spark, data_dir)
    ledger = FindingsLedger(spark, output_dir or scratch_folder(spark, "ledger"))
    for run_number, run_time in enumerate([as_of - 2 * DAY, as_of - DAY], start=1):
        ledger.record(
            run_number, filter_by_arrival_time(tables, end=run_time), run_time
        )
    ledger.record(3, tables, as_of)
    return ledger.read()


def high_value_weak_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments above 10 million VND without OTP or biometric authentication."""
    return rules.find_high_value_weak_auth(ParquetTables(spark, data_dir))


def untrusted_device_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments from suspicious or blocked devices."""
    return rules.find_untrusted_device_payments(ParquetTables(spark, data_dir))


def daily_limit_breaches(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return customers who paid over 20 million VND in the last 24 hours without any strong authentication."""
    return rules.daily_limit_breaches(ParquetTables(spark, data_dir), as_of)


def daily_limit_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily limit breaches for every calendar day and store them partitioned by date."""
    history = limits.BreachHistory(
        spark, output_dir or scratch_folder(spark, "breaches")
    )
    history.backfill(ParquetTables(spark, data_dir))
    return history.read()


def rolling_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily limit over a rolling window ending at each payment, to catch breaches that span midnight."""
    return limits.find_rolling_breaches(ParquetTables(spark, data_dir))


def late_payment_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-days where the midnight limit check was wrong due to late-arriving payments or auth logs."""
    return limits.find_late_payment_misses(ParquetTables(spark, data_dir))


def audit_threshold_sweep(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the findings the two amount rules would raise at limits from 5 to 100 million VND."""
    return limits.sweep_thresholds(ParquetTables(spark, data_dir), as_of)


def split_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of payments just under the limit that suggest structuring to avoid strong authentication."""
    return limits.find_split_payment_bursts(ParquetTables(spark, data_dir))


def high_value_unproven_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value payments whose auth log has a strong type but fails validation."""
    return authentication.find_high_value_invalid_auth(ParquetTables(spark, data_dir))


def auth_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and auth log pairs where only one references the other."""
    return authentication.find_link_mismatches(ParquetTables(spark, data_dir))


def recover_missing_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments with no auth log to their most likely authentication attempt."""
    return authentication.recover_missing_auth(ParquetTables(spark, data_dir))


def payments_after_failed_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with three or more failed authentications in the prior 30 minutes, a sign of account takeover."""
    return authentication.find_payments_after_failures(ParquetTables(spark, data_dir))


def sample_auth_logs(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Randomly sample ten auth logs from each daily batch. The sample is deterministic for a given seed."""
    return authentication.sample_logs(
        ParquetTables(spark, data_dir), per_batch=10, seed=seed
    )


def ownership_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made with someone else's card, device or authentication."""
    return parties.find_ownership_mismatches(ParquetTables(spark, data_dir))


def inactive_party_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments from inactive customers, frozen or closed accounts, or blocked or expired cards."""
    return parties.find_inactive_party_payments(ParquetTables(spark, data_dir))


def untrusted_device_at_payment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments from devices that were suspicious or blocked at payment time, regardless of current status."""
    return parties.find_untrusted_at_payment_time(ParquetTables(spark, data_dir))


def risk_tag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose stored risk tag is inconsistent with their amount."""
    return tagging.find_risk_tag_mismatches(ParquetTables(spark, data_dir))
