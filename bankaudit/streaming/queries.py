"""Entry points that run streaming jobs over a directory of Parquet tables until all available data is processed.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new files. Without
`output_dir`, it starts over in a scratch directory. A backlog is processed in micro-batches of about `batch_bytes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankaudit.monitoring.arrival import EVENT_TIMES, deliveries
from bankaudit.schema import AUTH_LOG, CUSTOMER, PAYMENT, PAYMENT_INTAKE
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder
from bankaudit.streaming.audits import (
    HighValueMonitor,
    SlidingLimitMonitor,
    UntrustedDeviceTotals,
)
from bankaudit.streaming.base import read_stream
from bankaudit.streaming.checks import HourlyQualityMonitor, DuplicateValueMonitor
from bankaudit.streaming.delays import DeliveryDelayMonitor
from bankaudit.streaming.loads import IntakeUpsert, PaymentLoad
from bankaudit.streaming.sign_ins import FailureStreaks, SignInSessions

BATCH_BYTES = 64 << 30


def stream_payment_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Load each incoming payment exactly once, partitioned by payment date, and return daily totals."""
    job = PaymentLoad(spark, output_dir or scratch_folder(spark, "stream"))
    return job.catch_up(
        read_stream(spark, data_dir, PAYMENT, maxBytesPerTrigger=batch_bytes)
    )


def stream_intake_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate incoming gateway messages and upsert the latest valid version of each payment."""
    job = IntakeUpsert(spark, output_dir or scratch_folder(spark, "stream"))
    return job.catch_up(
        read_stream(spark, data_dir, PAYMENT_INTAKE, maxBytesPerTrigger=batch_bytes)
    )


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run data quality checks on incoming payments and maintain an hourly pass/fail status."""
    job = HourlyQualityMonitor(
        spark,
        output_dir or scratch_folder(spark, "stream"),
        ParquetTables(spark, data_dir),
    )
    return job.catch_up(
        read_stream(spark, data_dir, PAYMENT, maxBytesPerTrigger=batch_bytes)
    )


def stream_delivery_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly counts of records that arrive too late to be evaluated by the daily limit rule."""
    job = DeliveryDelayMonitor(spark, output_dir or scratch_folder(spark, "stream"))
    streams = {
        table.name: read_stream(spark, data_dir, table, maxBytesPerTrigger=batch_bytes)
        for table in EVENT_TIMES
    }
    return job.catch_up(deliveries(streams))


def stream_duplicate_values(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Detect duplicate emails and citizen IDs as customer records arrive."""
    job = DuplicateValueMonitor(spark, output_dir or scratch_folder(spark, "stream"))
    return job.catch_up(
        read_stream(spark, data_dir, CUSTOMER, maxBytesPerTrigger=batch_bytes)
    )


def stream_high_value_auth(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flag high-value payments for which no matching strong authentication log arrives within a day."""
    job = HighValueMonitor(spark, output_dir or scratch_folder(spark, "stream"))
    payments_df = read_stream(spark, data_dir, PAYMENT, maxBytesPerTrigger=batch_bytes)
    auth_logs_df = read_stream(
        spark, data_dir, AUTH_LOG, maxBytesPerTrigger=batch_bytes
    )
    return job.catch_up(job.merge_streams(payments_df, auth_logs_df))


def stream_untrusted_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain running payment totals for each suspicious or blocked device."""
    job = UntrustedDeviceTotals(
        spark,
        output_dir or scratch_folder(spark, "stream"),
        ParquetTables(spark, data_dir),
    )
    return job.catch_up(
        read_stream(spark, data_dir, PAYMENT, maxBytesPerTrigger=batch_bytes)
    )


def stream_daily_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Monitor the daily limit over 24-hour windows that slide every six hours."""
    job = SlidingLimitMonitor(
        spark,
        output_dir or scratch_folder(spark, "stream"),
        ParquetTables(spark, data_dir),
    )
    return job.catch_up(
        read_stream(spark, data_dir, PAYMENT, maxBytesPerTrigger=batch_bytes)
    )


def stream_failed_auth_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Detect streaks of three or more failed authentications per customer, and the success that ended each."""
    job = FailureStreaks(spark, output_dir or scratch_folder(spark, "stream"))
    return job.catch_up(
        read_stream(spark, data_dir, AUTH_LOG, maxBytesPerTrigger=batch_bytes)
    )


def stream_auth_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize authentication attempts and report whether each session had a successful strong authentication."""
    job = SignInSessions(spark, output_dir or scratch_folder(spark, "stream"))
    return job.catch_up(
        read_stream(spark, data_dir, AUTH_LOG, maxBytesPerTrigger=batch_bytes)
    )
