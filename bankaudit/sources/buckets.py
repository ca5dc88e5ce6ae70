"""Bucketed Parquet tables that avoid a shuffle when joined on the bucket key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bankaudit.sources import files


@dataclass(frozen=True)
class BucketedTable:
    """A table stored as one file per bucket, each sorted by `key`. `schema` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    buckets: int

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must be partitioned by the key with one partition per bucket."""
        with self._in_catalog() as table_name:
            df.select(*self.spark.table(table_name).columns).write.insertInto(
                table_name, overwrite=True
            )

    def read(self) -> DataFrame:
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the path as an external table, since Spark reads bucket metadata only from the catalog."""
        table_name = f"bucketed_{uuid4().hex}"
        key_columns = ", ".join(self.key)
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema}) USING parquet
            CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.buckets} BUCKETS LOCATION {{path}}""",
            path=files.qualify_path(self.spark, self.path),
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
