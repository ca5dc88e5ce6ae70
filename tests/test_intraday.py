"""Tests for the data quality state maintained across intraday runs."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bankaudit.plans import intraday
from bankaudit.session import settings
from bankaudit.sources.store import BankStore
from tests.support import NOON, make_bank_tables, row, values


def make_template_with_many_merchants(spark):
    template = make_bank_tables(spark, merchant=[row(1)])
    merchant_ids = F.expr("explode(sequence(1L, 12000L))")
    return template | {
        "merchant": template["merchant"].withColumn("merchant_id", merchant_ids)
    }


def test_large_batch_is_aggregated_across_many_tasks(spark, tmp_path, tiny_tasks):
    intraday.ingest_batch(
        spark,
        str(tmp_path),
        "history",
        NOON.date(),
        make_template_with_many_merchants(spark),
    )

    merchant_summary_df = intraday.summarize_runs(spark, str(tmp_path)).filter(
        "table_name = 'merchant'"
    )
    assert values(merchant_summary_df, "stored_rows", "violations", "gate_open") == [
        (12_000, 0, True)
    ]
    rows_per_task = [
        pq.read_metadata(part).num_rows
        for part in tmp_path.glob("quality_state/*/keys-*/commit=1/*.parquet")
    ]
    assert sum(rows_per_task) == 12_000 and max(rows_per_task) <= 1000


def test_stored_batch_can_be_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "bankaudit.sources.store.ROW_GROUP_BYTES", 16 << 10, raising=False
    )
    store = BankStore(spark, str(tmp_path))
    store.append(NOON.date(), make_template_with_many_merchants(spark))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        rows_per_task = values(
            store.tables()["merchant"].groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_task) == 12_000 and max(rows_per_task) <= 6000
