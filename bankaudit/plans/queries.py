"""Daily pipelines over a directory of Parquet tables. Without `output_dir`, the store uses a scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.functions.times import DAY
from bankaudit.operators.frames import union_all
from bankaudit.plans import daily, intraday
from bankaudit.policy import CASE_AND_ACCENT_INSENSITIVE, DEFAULT_AS_OF, AuditPolicy
from bankaudit.quality.suites import quality_checks
from bankaudit.sources.arrivals import filter_by_arrival_time
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder
from bankaudit.sources.store import BankStore, day_ending_at
from bankaudit.synthetic.jobs import DEFAULT_SEED, count_required_batches


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the rows that arrived since the last run, check quality, and run the risk audit unless a check failed.

    An empty store is first bootstrapped with an initial load of all rows from before the last day.
    """
    tables = ParquetTables(spark, data_dir)
    store = BankStore(spark, output_dir or scratch_folder(spark, "store"))
    if not store.batches():
        store.append(
            day_ending_at(as_of - DAY),
            filter_by_arrival_time(tables, end=as_of - DAY),
            "opening",
        )
    return daily.run_daily(
        spark, store.location, as_of, store.later_arrivals(tables)
    ).summary()


def daily_run_accumulating(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline on two consecutive full-history snapshots, with case- and accent-insensitive collation."""
    tables = ParquetTables(spark, data_dir)
    location = output_dir or scratch_folder(spark, "store")
    config = daily.Inspection(
        quality_checks(CASE_AND_ACCENT_INSENSITIVE),
        AuditPolicy(collation=CASE_AND_ACCENT_INSENSITIVE),
    )
    snapshots = {
        as_of - DAY: filter_by_arrival_time(tables, end=as_of - DAY),
        as_of: tables,
    }
    results = [
        daily.run_on_snapshot(spark, location, cutoff, snapshot, config)
        for cutoff, snapshot in snapshots.items()
    ]
    return union_all(
        result.summary("new_rows").selectExpr(f"{run_number} AS run_number", "*")
        for run_number, result in enumerate(results, start=1)
    )


def intraday_batch_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Report quality after each load: history, two batches of the last day, a retry, and a prior-day backfill."""
    tables = ParquetTables(spark, data_dir)
    location = output_dir or scratch_folder(spark, "store")
    periods = {
        "history": (None, as_of - 2 * DAY),
        "backfill": (as_of - 2 * DAY, as_of - DAY),
        "morning": (as_of - DAY, as_of - DAY / 2),
        "evening": (as_of - DAY / 2, None),
    }
    for label in ("history", "morning", "evening", "morning", "backfill"):
        start, end = periods[label]
        intraday.ingest_batch(
            spark,
            location,
            label,
            day_ending_at(end or as_of),
            filter_by_arrival_time(tables, start, end),
        )
    return intraday.summarize_runs(spark, location)


def daily_run_generated(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline on synthetic data with as many customers as the input dataset."""
    num_batches = count_required_batches(ParquetTables(spark, data_dir))
    location = output_dir or scratch_folder(spark, "store")
    return daily.run_on_generated_data(
        spark, location, as_of, num_batches, seed
    ).summary()


def daily_run_quarantined(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline on dirty data, quarantining invalid rows so the quality gate passes and the audit runs."""
    location = output_dir or scratch_folder(spark, "quarantine")
    return daily.run_with_quarantine(
        spark, location, as_of, ParquetTables(spark, data_dir)
    ).summary()
