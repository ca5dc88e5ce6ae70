"""Data generation step: append a day's synthetic batches to a store."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame

from bankaudit.operators.frames import union_all
from bankaudit.schema import BANK_TABLES, CUSTOMER, Tables
from bankaudit.sources.store import BankStore, day_ending_at
from bankaudit.synthetic.generator import ROWS_PER_BATCH, build_batch_id_sql, generate

DEFAULT_SEED = 42


def append_synthetic_batches(
    store: BankStore, num_batches: int, seed: int, as_of: datetime
) -> None:
    """Append `num_batches` new batches for the run at `as_of`. Reruns with the same arguments are idempotent."""
    commit_name = f"generated-{as_of:%Y%m%d-%H%M%S-%f}-{num_batches}-{seed}"
    store.append(
        day_ending_at(as_of),
        generate_next_batches(store, num_batches, seed, as_of),
        commit_name,
    )


def generate_next_batches(
    store: BankStore, num_batches: int, seed: int, as_of: datetime
) -> dict[str, DataFrame]:
    """Generate `num_batches` batches with IDs higher than those already in the store."""
    next_batch_id = 0
    if store.batches():
        tables = store.tables()
        batch_ids_df = union_all(
            tables[table.name].selectExpr(f"{build_batch_id_sql(table)} AS batch_id")
            for table in BANK_TABLES
        )
        next_batch_id = batch_ids_df.selectExpr(
            "coalesce(max(batch_id) + 1, 0)"
        ).first()[0]
    return generate(
        store.spark, range(next_batch_id, next_batch_id + num_batches), seed, as_of
    )


def count_required_batches(tables: Tables) -> int:
    """Return the number of batches needed to match the customer count in `tables`, rounded up."""
    return ceil(tables[CUSTOMER.name].count() / ROWS_PER_BATCH[CUSTOMER])
