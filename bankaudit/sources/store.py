"""Warehouse for the eight bank tables, loaded incrementally in any number of batches per day.

Tables are partitioned by `batch_date` and `batch_name`. Writes across tables are not atomic, so a batch is marked
complete only after all eight finish, and readers see only complete batches. Reloading a complete batch is a
no-op; reloading an incomplete one overwrites any partial output from the interrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.concurrency import map_tables_concurrently, map_concurrently
from bankaudit.functions.quoting import literal
from bankaudit.functions.times import MICROSECOND, day_of
from bankaudit.operators.frames import (
    checksum_sql,
    conform_to_schema,
    union_all,
    with_defaults,
)
from bankaudit.schema import BANK_TABLES, DATE, PAYMENT, TEXT, Table, Tables
from bankaudit.sources import files

BATCH_DATE = "batch_date"
BATCH_NAME = "batch_name"

ROW_GROUP_BYTES = 8 << 20
"""Each row group is read by a single task, so small row groups let checks scan a large batch in parallel."""


class Batch(NamedTuple):
    day: date
    name: str

    def __str__(self) -> str:
        return f"{self.day}.{self.name}"


def day_ending_at(as_of: datetime) -> date:
    """Return the batch date for a run at `as_of`. A run at midnight loads the previous day."""
    return (as_of - MICROSECOND).date()


class BankStore:
    """Batch-partitioned storage for the eight bank tables. Empty tables are created on first use of a location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        map_concurrently(spark, self._create, BANK_TABLES)

    def batches(self) -> list[Batch]:
        """Return the complete batches, sorted by date."""
        markers = files.glob_paths(
            self.spark, f"{self.location}/_complete/????-??-??.*"
        )
        labels = (marker.rsplit("/", 1)[1].split(".", 1) for marker in markers)
        return sorted(Batch(date.fromisoformat(day), name) for day, name in labels)

    def tables(self, batches: Collection[Batch] | None = None) -> dict[str, DataFrame]:
        """Read all eight tables from complete batches, optionally limited to `batches`. Rows include `batch_date`."""
        labels = [
            str(batch)
            for batch in self.batches()
            if batches is None or batch in batches
        ]
        batch_filter = F.concat_ws(".", BATCH_DATE, BATCH_NAME).isin(labels)
        return map_tables_concurrently(
            self.spark,
            lambda table: self._read(table).filter(batch_filter).drop(BATCH_NAME),
            BANK_TABLES,
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def append(self, day: date, tables: Tables, batch_name: str | None = None) -> None:
        """Write `tables` as a batch for `day`, unless the same batch is already stored under any date.

        Batches are identified by a checksum of their rows. Pass a `batch_name` (letters, digits and hyphens) instead
        if a retry can produce different rows, as with generated data, or if the batch already has an identifier.
        """
        conformed_tables = map_tables_concurrently(
            self.spark,
            lambda table: _to_storage_schema(tables[table.name], table),
            BANK_TABLES,
        )
        if batch_name is None:
            checksums = _by_table(
                conformed_tables, lambda table: checksum_sql(table.columns)
            )
            batch_name = f"rows-{sha256(repr(sorted(checksums.items())).encode()).hexdigest()[:32]}"
        if any(batch.name == batch_name for batch in self.batches()):
            return

        def write_table(table: Table) -> None:
            partition_dir = (
                f"{self._folder(table)}/{BATCH_DATE}={day}/{BATCH_NAME}={batch_name}"
            )
            conformed_tables[table.name].write.option(
                "parquet.block.size", ROW_GROUP_BYTES
            ).parquet(partition_dir, mode="overwrite")

        map_concurrently(self.spark, write_table, BANK_TABLES)
        self._mark_complete(Batch(day, batch_name))

    def append_missing(self, day: date, snapshot: Tables) -> dict[str, int]:
        """Append deduplicated snapshot rows whose IDs are not yet stored, and return the inserted row count per table."""
        missing_tables = self._missing(snapshot, self.batches())
        deduplicated_tables = {
            table.name: missing_tables[table.name].distinct()
            for table in BANK_TABLES
            if table.repeats
        }
        batch = Batch(day, self._unused_name())
        self.append(day, missing_tables | deduplicated_tables, batch.name)
        return self.row_counts([batch])

    def append_by_arrival(self, days: Iterable[date], tables: Tables) -> None:
        """Append rows that arrived on each of `days` and are not yet stored for those days, in one pass per table."""
        days, batch_name = sorted(set(days)), self._unused_name()
        existing_batches = [batch for batch in self.batches() if batch.day in days]
        incoming_tables = {
            table.name: tables[table.name].filter(day_of(table.arrival).isin(days))
            for table in BANK_TABLES
        }
        missing_tables = self._missing(incoming_tables, existing_batches)
        if (
            not days
            or existing_batches
            and not any(_by_table(missing_tables, lambda table: "count(*)").values())
        ):
            return

        def write_table(table: Table) -> None:
            partition_columns = {
                BATCH_DATE: day_of(table.arrival),
                BATCH_NAME: F.lit(batch_name),
            }
            writer = (
                _to_storage_schema(missing_tables[table.name], table)
                .withColumns(partition_columns)
                .hint("rebalance", BATCH_DATE)
                .write
            )
            writer.option("partitionOverwriteMode", "dynamic").option(
                "parquet.block.size", ROW_GROUP_BYTES
            ).parquet(
                self._folder(table),
                mode="overwrite",
                partitionBy=list(partition_columns),
            )

        map_concurrently(self.spark, write_table, BANK_TABLES)
        map_concurrently(
            self.spark, self._mark_complete, [Batch(day, batch_name) for day in days]
        )

    def later_arrivals(self, tables: Tables) -> dict[str, DataFrame]:
        """Return the rows of a cumulative extract that arrived after each stored table's high-water mark."""
        high_water_marks = _by_table(
            self.tables(), lambda table: f"max({table.arrival})"
        )
        predicates = {
            name: f"loaded_at > {literal(timestamp)}" if timestamp else "true"
            for name, timestamp in high_water_marks.items()
        }
        return {
            name: tables[name].filter(predicate)
            for name, predicate in predicates.items()
        }

    def row_counts(self, batches: Collection[Batch] | None = None) -> dict[str, int]:
        return _by_table(self.tables(batches), lambda table: "count(*)")

    def inventory(self) -> DataFrame:
        """Return the row count and ID range for each table and batch date."""
        tables = self.tables()
        ids_df = union_all(
            tables[table.name].select(
                F.lit(table.name).alias("table_name"),
                BATCH_DATE,
                F.col(table.key).alias("id"),
            )
            for table in BANK_TABLES
        )
        return ids_df.groupBy("table_name", BATCH_DATE).agg(
            F.count("*").alias("stored_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _create(self, table: Table) -> None:
        schema_path = f"{self._folder(table)}/_schema.json"
        if not files.exists(self.spark, schema_path):
            files.write_text(self.spark, schema_path, table.schema().json())

    def _read(self, table: Table) -> DataFrame:
        derived_columns = {"payment_date": DATE} if table is PAYMENT else {}
        schema = table.schema(**derived_columns, batch_date=DATE, batch_name=TEXT)
        return self.spark.read.schema(schema).parquet(self._folder(table))

    def _missing(
        self, tables: Tables, batches: Collection[Batch]
    ) -> dict[str, DataFrame]:
        """Return the rows of each table whose IDs are not in the given batches."""
        stored_tables = self.tables(batches) if batches else {}

        def find_missing_rows(table: Table) -> DataFrame:
            df = tables[table.name]
            return (
                df.join(
                    stored_tables[table.name].select(table.key), table.key, "left_anti"
                )
                if stored_tables
                else df
            )

        return map_tables_concurrently(self.spark, find_missing_rows, BANK_TABLES)

    def _unused_name(self) -> str:
        """Return the next batch name. It is stable across restarts, so a retry overwrites any partial output."""
        return f"load-{len(self.batches())}"

    def _mark_complete(self, batch: Batch) -> None:
        files.write_text(self.spark, f"{self.location}/_complete/{batch}")


def _by_table(tables: Tables, build_agg_expr: Callable[[Table], str]) -> dict:
    """Compute one SQL aggregate per table in a single job."""
    agg_dfs = (
        tables[table.name].selectExpr(literal(table.name), build_agg_expr(table))
        for table in BANK_TABLES
    )
    return dict(
        union_all(agg_df.toDF("table", "figure") for agg_df in agg_dfs).collect()
    )


def _to_storage_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the storage schema. Payments get `payment_date`, as row group pruning works on DATE but not TIMESTAMP_NTZ."""
    df = conform_to_schema(with_defaults(df, table), table.schema())
    return (
        df.withColumn("payment_date", day_of("transaction_date"))
        if table is PAYMENT
        else df
    )
