"""Validate, parse and load raw messages from the payment gateway."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.tagging import risk_tag
from bankaudit.concurrency import run_concurrently
from bankaudit.functions.enums import enforce_enum, is_allowed, enum_error_message
from bankaudit.functions.logic import first_matching_label
from bankaudit.functions.parsing import try_parse
from bankaudit.functions.times import HOUR, floor_time
from bankaudit.operators.frames import union_all
from bankaudit.operators.ranking import latest_per_key
from bankaudit.schema import ID, PAYMENT, PAYMENT_INTAKE, TEXT
from bankaudit.sources.commits import AppendTable
from bankaudit.sources.parquet import save

QUARANTINE_SCHEMA = PAYMENT_INTAKE.schema(rejected_for=TEXT)

_TEXT_ENCODED_FIELDS = (PAYMENT.field("amount"), PAYMENT.field("transaction_date"))
_ENUM_FIELDS = (PAYMENT.field("transaction_type"), PAYMENT.field("status"))


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass validation, with text-encoded fields parsed to their schema types."""
    return _parse_text_fields(messages.filter(_first_invalid_column().isNull()))


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that fail validation, with the name of the first invalid column in `rejected_for`."""
    return messages.withColumn("rejected_for", _first_invalid_column()).filter(
        "rejected_for IS NOT NULL"
    )


def get_latest_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each payment, ignoring any newer invalid messages."""
    return latest_per_key(
        get_valid_messages(messages), ["transaction_id"], ["intake_id"]
    )


def quarantine_invalid(messages: DataFrame, folder: str) -> DataFrame:
    """Append invalid messages to `<folder>/quarantine`, skipping duplicates, and return that table."""
    quarantine = AppendTable(
        messages.sparkSession, f"{folder}/quarantine", QUARANTINE_SCHEMA
    )
    quarantine.append_missing(get_invalid_messages(messages).distinct(), "intake_id")
    return quarantine.read()


def load_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Store valid messages as risk-tagged payments, quarantine the rest, and return each message's outcome."""
    spark = messages.sparkSession
    accepted = AppendTable(spark, f"{folder}/accepted", PAYMENT.schema(intake_id=ID))
    payments = (
        get_valid_messages(messages)
        .distinct()
        .withColumnRenamed("received_at", "loaded_at")
    )
    rejected, _ = run_concurrently(
        spark,
        lambda: quarantine_invalid(messages, folder),
        lambda: accepted.append_missing(
            payments.withColumn("risk_tag", risk_tag("intake_id")), "intake_id"
        ),
    )
    outcomes = union_all([accepted.read(), _parse_text_fields(rejected)])
    return outcomes.select(
        "intake_id",
        "transaction_id",
        "amount",
        "transaction_date",
        "rejected_for",
        "risk_tag",
    )


def load_valid_hourly_batches(messages: DataFrame, folder: str) -> DataFrame:
    """Write the hourly batches that contain no disallowed type or status, and return each batch's validation result.

    A rejected batch reports the error from its invalid message with the lowest `intake_id`.
    """
    error = F.coalesce(
        *(
            enum_error_message(F.col(field.name), PAYMENT, field)
            for field in _ENUM_FIELDS
        )
    )
    batched = messages.distinct().withColumn(
        "batch_hour", floor_time("received_at", HOUR)
    )
    has_error = F.isnotnull("error")
    batch_results = (
        batched.withColumn("error", error)
        .groupBy("batch_hour")
        .agg(
            F.count("*").alias("batch_rows"),
            F.count_if(has_error).alias("bad_rows"),
            F.bool_and(~has_error).alias("committed"),
            F.min_by("error", F.when(has_error, F.col("intake_id"))).alias(
                "error_message"
            ),
        )
    )
    batch_results = save(batch_results, f"{folder}/hour_verdicts")
    committed = batched.join(
        batch_results.filter("committed"), "batch_hour", "left_semi"
    )
    save(
        committed.withColumns(
            {field.name: enforce_enum(PAYMENT, field) for field in _ENUM_FIELDS}
        ),
        f"{folder}/committed",
    )
    return batch_results


def _parse_text_fields(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            field.name: try_parse(F.col(field.name), field.data_type)
            for field in _TEXT_ENCODED_FIELDS
        }
    )


def _first_invalid_column() -> Column:
    return first_matching_label(
        {name: F.isnull(name) for name in ("account_id", "merchant_id")}
        | {
            field.name: try_parse(F.col(field.name), field.data_type).isNull()
            for field in _TEXT_ENCODED_FIELDS
        }
        | {field.name: ~is_allowed(F.col(field.name), field) for field in _ENUM_FIELDS}
    )
