"""Load jobs over a directory of Parquet tables. Without `output_dir`, output is written to a scratch directory."""

from __future__ import annotations

import secrets
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from bankaudit.loading import devices, intake, payloads, payments
from bankaudit.loading.auth_links import linked_logs
from bankaudit.loading.encryption import ColumnCipher
from bankaudit.loading.onboarding import OnboardingLoader, get_assigned_ids
from bankaudit.schema import (
    AUTH_LOG,
    DEVICE,
    DEVICE_CHANGE,
    MERCHANT,
    ONBOARDING_RECORD,
    PAYMENT,
    PAYMENT_INTAKE,
)
from bankaudit.sources.arrivals import list_arrival_days
from bankaudit.sources.parquet import ParquetTables, save, save_tables, table_path
from bankaudit.sources.scratch import scratch_folder
from bankaudit.sources.store import BankStore


def load_onboarding(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load customers and their accounts, cards and devices from onboarding records, assigning new IDs."""
    tables = ParquetTables(spark, data_dir)
    loader = OnboardingLoader(
        spark, output_dir or scratch_folder(spark, "onboarding"), "customer"
    )
    loader.start_from(tables)
    loader.load(tables[ONBOARDING_RECORD.name])
    return get_assigned_ids(loader)


def load_merchant_onboarding(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load merchants from onboarding records, assigning new IDs and defaulting omitted risk scores to 0."""
    tables = ParquetTables(spark, data_dir)
    loader = OnboardingLoader(
        spark, output_dir or scratch_folder(spark, "onboarding"), "merchant"
    )
    loader.start_from(tables)
    loader.load(tables[ONBOARDING_RECORD.name])
    return loader.created(MERCHANT).drop("item_path", MERCHANT.arrival)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to balances and merchant risk scores omitted from onboarding records, preserving explicit nulls."""
    return payloads.resolve_defaults(
        ParquetTables(spark, data_dir)[ONBOARDING_RECORD.name]
    )


def load_payment_intake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and risk-tag gateway messages; load the valid ones and quarantine the rest."""
    messages_df = ParquetTables(spark, data_dir)[PAYMENT_INTAKE.name]
    return intake.load_messages(
        messages_df, output_dir or scratch_folder(spark, "intake")
    )


def enum_guard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load gateway messages in hourly batches, rejecting any batch that contains a disallowed type or status."""
    messages_df = ParquetTables(spark, data_dir)[PAYMENT_INTAKE.name]
    return intake.load_valid_hourly_batches(
        messages_df, output_dir or scratch_folder(spark, "intake")
    )


def upsert_payments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the gateway's new payments, settlements and corrections into the stored payments."""
    tables = ParquetTables(spark, data_dir)
    ledger = payments.PaymentLedger(
        spark, output_dir or scratch_folder(spark, "ledger")
    )
    ledger.start_from(tables[PAYMENT.name])
    return ledger.merge(tables[PAYMENT_INTAKE.name])


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that differ between the gateway and the warehouse, with the differing columns."""
    return payments.reconcile(ParquetTables(spark, data_dir))


def link_auth_logs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the authentication log, linking each attempt to its payment using the latest update."""
    path = table_path(output_dir or scratch_folder(spark, "linked"), AUTH_LOG.name)
    logs_df = save(linked_logs(ParquetTables(spark, data_dir)), path)
    return logs_df.select(
        "auth_log_id", "transaction_id", "previous_transaction_id", "was_updated"
    )


def merge_device_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored devices. Changes may arrive out of order."""
    tables = ParquetTables(spark, data_dir)
    registry = devices.DeviceRegistry(
        spark, output_dir or scratch_folder(spark, "devices")
    )
    registry.start_from(tables[DEVICE.name])
    registry.merge(tables[DEVICE_CHANGE.name])
    return registry.devices().drop(DEVICE.arrival)


def device_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each device's status history as validity intervals (SCD Type 2)."""
    path = table_path(
        output_dir or scratch_folder(spark, "devices"), "device_status_history"
    )
    return save(devices.build_status_history(ParquetTables(spark, data_dir)), path)


def encrypt_sensitive_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    key: bytes | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the tables with their sensitive columns encrypted, and show that each value can be decrypted.

    Without `key`, this is a trial run with a random ephemeral key, so `output_dir` is not allowed.
    """
    if output_dir and not key:
        raise ValueError(
            "Tables that are kept need the caller's key, or nobody could ever read them"
        )
    cipher = ColumnCipher(spark, key or secrets.token_bytes(32))
    encrypted_tables = cipher.encrypt(ParquetTables(spark, data_dir))
    return cipher.recover(
        save_tables(
            spark, encrypted_tables, output_dir or scratch_folder(spark, "encrypted")
        )
    )
