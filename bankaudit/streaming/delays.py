"""Streaming monitor for ingestion latency in the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.monitoring.arrival import with_delay
from bankaudit.schema import ID, TEXT, TIME, build_struct_type
from bankaudit.sources.commits import KeyedTable
from bankaudit.sources.scratch import materialize
from bankaudit.streaming.base import StreamJob


class DeliveryDelayMonitor(StreamJob):
    """Aggregates a `deliveries` stream into total count, late count and max delay per log table and arrival hour.

    There is no deduplication or join, so the state is one row per table and hour and is kept in the state store.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = build_struct_type(
            table_name=TEXT,
            load_hour=TIME,
            deliveries=ID,
            late_deliveries=ID,
            max_delay_seconds=ID,
        )
        self._hours = KeyedTable(
            spark, f"{output_dir}/hours", schema, ["table_name", "load_hour"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_delay(stream_df)
            .groupBy(*self._hours.key)
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if("is_late").alias("late_deliveries"),
                F.max("delay_seconds").alias("max_delay_seconds"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: the state store only updates on evaluation, which an already committed write skips.
        self._hours.upsert(materialize(batch_df, "hours"), batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()
