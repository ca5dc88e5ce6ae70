"""Streaming ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.concurrency import run_concurrently
from bankaudit.functions.money import money_total
from bankaudit.functions.times import interval
from bankaudit.loading import intake
from bankaudit.loading.payments import MESSAGE_COLUMNS
from bankaudit.monitoring.arrival import LATE_THRESHOLD
from bankaudit.schema import DATE, ID, PAYMENT, PAYMENT_INTAKE, build_struct_type
from bankaudit.sources.commits import AppendTable, KeyedTable
from bankaudit.streaming.base import Journal, StreamJob, add_to_totals


class PaymentLoad(StreamJob):
    """Stores each payment once, unmodified, partitioned by `payment_date`. The table also serves as the journal."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = PAYMENT.schema(payment_date=DATE)
        self.payments = AppendTable(
            spark, f"{output_dir}/{PAYMENT.name}", schema, partition_by="payment_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        Journal(self.payments, "transaction_date", "payment_date").take(
            batch_df, batch_id
        )

    def result(self) -> DataFrame:
        """Return daily control totals."""
        is_late = F.col("loaded_at") - F.col("transaction_date") > interval(
            LATE_THRESHOLD
        )
        return (
            self.payments.read()
            .groupBy("payment_date")
            .agg(
                F.count("*").alias("payments"),
                money_total("amount").alias("total_amount"),
                F.count_if(is_late).alias("late_payments"),
            )
        )


class IntakeUpsert(StreamJob):
    """Upserts each payment's latest valid message by `intake_id` and quarantines each invalid message once."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        message_fields = {
            name: PAYMENT.field(name).data_type for name in MESSAGE_COLUMNS
        }
        schema = build_struct_type(
            transaction_id=ID, intake_id=ID, **message_fields, valid_messages=ID
        )
        self.payments = KeyedTable(
            spark, f"{output_dir}/payments", schema, ["transaction_id"]
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", intake.QUARANTINE_SCHEMA
        )
        self._journal = Journal.of(self, PAYMENT_INTAKE, *PAYMENT_INTAKE.columns[1:])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = self._journal.take(batch_df, batch_id)
        latest_value_aggs = dict.fromkeys(
            MESSAGE_COLUMNS, lambda name: F.max_by(name, "intake_id")
        )
        measures = {"intake_id": F.max, **latest_value_aggs, "valid_messages": F.sum}
        valid_df = intake.get_valid_messages(messages_df).withColumn(
            "valid_messages", F.lit(1)
        )
        run_concurrently(
            self.spark,
            lambda: add_to_totals(self.payments, valid_df, measures, batch_id),
            lambda: self.quarantine.append(
                intake.get_invalid_messages(messages_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.payments.read().drop(
            "card_id", "transaction_type", "device_id", "auth_log_id"
        )
