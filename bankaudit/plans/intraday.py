"""Intraday batch ingestion with retries and backfills, producing a quality report after each batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankaudit.concurrency import run_concurrently
from bankaudit.operators.frames import create_local_df
from bankaudit.operators.reports import FAIL, REPORT_SCHEMA
from bankaudit.quality.incremental import report_on_store
from bankaudit.schema import Tables
from bankaudit.sources.commits import AppendTable
from bankaudit.sources.store import BankStore

RUN_SCHEMA = f"run_number int, batch_name string, appended_rows bigint, stored_rows bigint, {REPORT_SCHEMA}"


def ingest_batch(
    spark: SparkSession, location: str, label: str, day: date, batch: Tables
) -> None:
    """Append a batch unless an identical one is already stored, and record the store's quality report as a new run.

    A failed check neither removes rows nor blocks later batches. An interrupted run can simply be restarted.
    """
    store = BankStore(spark, location)
    reports = run_reports(spark, location)
    store.append(day, batch)
    report, current_counts, previous_counts = run_concurrently(
        spark,
        lambda: report_on_store(store).collect(),
        store.row_counts,
        lambda: dict(
            reports.read_commits(reports.commits()[-1:])
            .select("table_name", "stored_rows")
            .collect()
        ),
    )
    run_number = len(reports.commits()) + 1
    table_stats = {
        table: (count - previous_counts.get(table, 0), count)
        for table, count in current_counts.items()
    }
    rows = [
        (run_number, label, *table_stats[check_result.table_name], *check_result)
        for check_result in report
    ]
    reports.append(create_local_df(spark, rows, RUN_SCHEMA).coalesce(1), run_number)


def run_reports(spark: SparkSession, location: str) -> AppendTable:
    """Return the table that stores the full quality report of every run."""
    return AppendTable(spark, f"{location}/run_reports", StructType.fromDDL(RUN_SCHEMA))


def summarize_runs(spark: SparkSession, location: str) -> DataFrame:
    """Return appended and stored row counts, failures and the run's quality gate status for each run and table."""
    return (
        run_reports(spark, location)
        .read()
        .groupBy(
            "run_number", "table_name", "batch_name", "appended_rows", "stored_rows"
        )
        .agg(
            F.count_if(F.col("status") == FAIL).alias("failed_checks"),
            F.sum("violations").alias("violations"),
        )
        .withColumn(
            "gate_open",
            F.sum("failed_checks").over(Window.partitionBy("run_number")) == 0,
        )
    )
