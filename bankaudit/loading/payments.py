"""Reconcile gateway messages with stored payments and upsert them into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.audit.tagging import risk_tag
from bankaudit.concurrency import run_concurrently
from bankaudit.loading.intake import get_latest_valid_messages, quarantine_invalid
from bankaudit.operators.frames import read_deduplicated
from bankaudit.schema import ID, MONEY_TOTAL, PAYMENT, PAYMENT_INTAKE, TEXT, Tables
from bankaudit.sources.commits import KeyedTable

MESSAGE_COLUMNS = [
    field.name for field in PAYMENT.fields[1:] if field.name in PAYMENT_INTAKE.columns
]
"""The nine non-key payment columns included in a gateway message."""


def reconcile(tables: Tables) -> DataFrame:
    """Return payments that are missing or differ from their latest valid message, with the differing columns."""
    comparison_df = _compare_with_stored(
        get_latest_valid_messages(tables[PAYMENT_INTAKE.name]),
        read_deduplicated(tables, PAYMENT, *MESSAGE_COLUMNS),
    )
    return comparison_df.filter("stored IS NULL OR differing_columns <> ''").select(
        "transaction_id",
        "intake_id",
        F.when(F.isnull("stored"), "missing").otherwise("different").alias("outcome"),
        "differing_columns",
        (F.col("amount") - F.coalesce("stored.amount", F.lit(0)))
        .cast(MONEY_TOTAL)
        .alias("amount_gap"),
    )


class PaymentLedger:
    """Persisted payment table that tracks the last merged message and its outcome for each row."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        schema = PAYMENT.schema(intake_id=ID, merge_number=ID, outcome=TEXT)
        self._table = KeyedTable(
            spark, f"{output_dir}/{PAYMENT.name}", schema, [PAYMENT.key]
        )

    def start_from(self, payments_df: DataFrame) -> None:
        """Seed the ledger with existing payments, unless it is already initialized."""
        null_merge_columns = dict.fromkeys(
            ["intake_id", "merge_number", "outcome"], F.lit(None)
        )
        self._table.upsert(
            payments_df.distinct().withColumns(null_merge_columns), commit=0
        )

    def payments(self) -> DataFrame:
        return self._table.read().select(*PAYMENT.columns)

    def merge(self, messages_df: DataFrame) -> DataFrame:
        """Upsert each payment's latest valid message, unless a newer one has already been merged.

        Returns the full table with this merge's `outcome` per row: inserted, updated or unchanged.
        """
        commit = self._table.next_commit()
        comparison_df = _compare_with_stored(
            get_latest_valid_messages(messages_df), self._table.read()
        )
        is_same_amount = F.col("amount") == F.col("stored.amount")
        changes_df = comparison_df.filter(
            "stored.intake_id IS NULL OR intake_id > stored.intake_id"
        ).withColumns(
            {
                "risk_tag": F.when(is_same_amount, F.col("stored.risk_tag")).otherwise(
                    risk_tag("intake_id")
                ),
                "loaded_at": F.coalesce("stored.loaded_at", "received_at"),
                "merge_number": F.lit(commit),
                "outcome": F.when(F.isnull("stored"), "inserted")
                .when(F.col("differing_columns") != "", "updated")
                .otherwise("unchanged"),
            }
        )
        run_concurrently(
            self._table.spark,
            lambda: quarantine_invalid(messages_df, self._folder),
            lambda: self._table.upsert(changes_df, commit),
        )
        outcome = F.when(F.col("merge_number") == commit, F.col("outcome")).otherwise(
            "unchanged"
        )
        return self._table.read().select(
            PAYMENT.key, *MESSAGE_COLUMNS, outcome.alias("outcome")
        )


def _compare_with_stored(messages_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add the matching payment as a `stored` struct, plus `differing_columns`. Both are null for unmatched messages."""
    stored_df = payments_df.select(
        PAYMENT.key, F.struct(*payments_df.columns[1:]).alias("stored")
    )
    differing_names = [
        F.expr(f"if({name} <=> stored.{name}, NULL, '{name}')")
        for name in MESSAGE_COLUMNS
    ]
    joined_df = messages_df.join(stored_df, PAYMENT.key, "left")
    return joined_df.withColumn(
        "differing_columns",
        F.when(F.isnotnull("stored"), F.concat_ws(",", *differing_names)),
    )
