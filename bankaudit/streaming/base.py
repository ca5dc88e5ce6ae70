"""Base class and shared utilities for streaming jobs.

Source rows may arrive days late or be duplicated, and each must be counted exactly once. No watermark can bound
this state, so it is kept in tables rather than in the state store, and each micro-batch is merged into them with
batch queries. Unlike stateful streaming operators, batch queries pre-aggregate rows before the shuffle and
handle skewed keys adaptively.

Writes are idempotent: each is committed under its micro-batch ID and reads only earlier commits. After a restart,
Spark replays the unfinished micro-batch, which completes the missing writes and skips the committed ones.

State is sorted by date or key, so a micro-batch reads only the dates or keys it can affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from bankaudit.functions.times import day_of, interval
from bankaudit.operators.frames import Measures, aggregate, conform_to_schema
from bankaudit.schema import DATE, Table
from bankaudit.sources.commits import AppendTable, KeyedTable
from bankaudit.sources.parquet import table_path
from bankaudit.sources.scratch import materialize, scratch_scope


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, **options: str | int
) -> DataFrame:
    """Read a table's Parquet files as a stream. Options such as `maxBytesPerTrigger` limit the micro-batch size."""
    # Use a glob so that the path can match either a single file or a directory.
    return (
        spark.readStream.schema(table.schema())
        .options(**options)
        .parquet(table_path(data_dir, f"{{{table.name}}}"))
    )


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their checkpoint and tables in `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations before micro-batches are passed to `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all rows processed so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with an optional trigger, such as `processingTime="1 minute"`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.process))
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class Journal:
    """A deduplicated, append-only log of selected columns from the rows a job has ingested.

    Duplicates are exact copies, so they have the same `day` as the original. Deduplication therefore scans only
    the dates present in a micro-batch; other files are skipped through partition pruning or file statistics.
    """

    def __init__(self, rows: AppendTable, time: str, day: str):
        self.rows = rows
        self._time = time
        self._day = day

    @classmethod
    def of(
        cls, job: StreamJob, table: Table, *columns: str, time: str | None = None
    ) -> Journal:
        """Create a journal of the table's key and `columns`, deriving `day` from `time` (default: arrival time)."""
        fields = [table.schema()[name] for name in (table.key, *columns)] + [
            StructField("day", DATE)
        ]
        rows = AppendTable(
            job.spark,
            f"{job.folder}/{table.name}_journal",
            StructType(fields),
            sort_by="day",
        )
        return cls(rows, time or table.arrival, "day")

    def take(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's distinct rows whose keys do not appear in earlier batches."""
        new_df = conform_to_schema(
            batch_df.withColumn(self._day, day_of(self._time)), self.rows.schema
        )
        if self.rows.commits(before=batch_id):
            key = self.rows.schema.names[0]
            day = F.col(self._day)
            days = [row[0] for row in new_df.select(day).distinct().collect()]
            existing_df = self.rows.read(before=batch_id).filter(
                day.isin(list(filter(None, days))) | day.isNull()
            )
            new_df = new_df.join(existing_df.select(key), key, "left_anti")
        return self.rows.append(new_df.distinct(), batch_id)


def get_date_bounds(
    rows: DataFrame, time: str, margin: timedelta = timedelta()
) -> tuple[Column, Column]:
    """Return the min and max dates of `time`, padded by `margin`, as literals. Both are null for empty input."""
    bounds_df = rows.agg(
        F.min(time) - interval(margin), F.max(time) + interval(margin)
    ).toDF("first", "last")
    first_day, last_day = bounds_df.select(
        F.unix_date(day_of("first")), F.unix_date(day_of("last"))
    ).first()
    return F.date_from_unix_date(F.lit(first_day)), F.date_from_unix_date(
        F.lit(last_day)
    )


def add_to_totals(
    totals: KeyedTable,
    rows: DataFrame,
    measures: Measures,
    batch_id: int,
    **derived_cols: Column,
) -> DataFrame:
    """Merge a micro-batch's rows into the running totals and return the updated totals.

    `derived_cols` are additional table columns that are recomputed from the totals.
    """
    updates_df = aggregate(rows, totals.key, measures)
    if batch_id:
        updates_df = materialize(updates_df, "added")
        existing_df = totals.rows_for(updates_df, before=batch_id).drop(*derived_cols)
        updates_df = aggregate(
            updates_df.unionByName(existing_df), totals.key, measures
        )
    return totals.upsert(updates_df.withColumns(derived_cols), batch_id)
