"""Generate test data sized to match a directory of Parquet tables. `output_dir` defaults to a scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.policy import DEFAULT_AS_OF
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder
from bankaudit.sources.store import BankStore
from bankaudit.synthetic.census import summarize_batches
from bankaudit.synthetic.jobs import (
    DEFAULT_SEED,
    append_synthetic_batches,
    count_required_batches,
)


def generate_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a synthetic dataset sized to the customer count in `data_dir`, then summarize and validate each batch."""
    store = BankStore(spark, output_dir or scratch_folder(spark, "store"))
    num_batches = count_required_batches(ParquetTables(spark, data_dir))
    append_synthetic_batches(store, num_batches, seed, as_of)
    return summarize_batches(store.tables(), as_of)
