"""Read and write Parquet tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankaudit.concurrency import map_concurrently
from bankaudit.schema import TABLES_BY_NAME, Table, Tables
from bankaudit.sources.files import create_output_writer


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


class ParquetTables(Mapping[str, DataFrame]):
    """A mapping of the bank tables and feeds in a directory, read with their declared schemas.

    Tables are loaded lazily, so the directory needs to contain only those that a job uses.
    A column missing from a file is filled with its declared default, if any. Explicit nulls are preserved.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(
                _build_schema_with_defaults(TABLES_BY_NAME[name])
            )
            self._opened[name] = reader.parquet(table_path(self._folder, name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES_BY_NAME)

    def __len__(self) -> int:
        return len(TABLES_BY_NAME)


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table in `data_dir`, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, overwriting the previous run's output, and read it back."""
    create_output_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_tables(
    spark: SparkSession, tables: Tables, output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables in the layout that `ParquetTables` reads."""
    saved_dfs = map_concurrently(
        spark, lambda name: save(tables[name], table_path(output_dir, name)), tables
    )
    return dict(zip(tables, saved_dfs))


def _build_schema_with_defaults(table: Table) -> StructType:
    """Build the schema with `EXISTS_DEFAULT` metadata, which Spark uses to fill columns missing from a file."""
    schema = table.schema()
    for field in table.fields:
        if field.default is not None:
            default_expr = f"CAST({field.default} AS {field.data_type.simpleString()})"
            schema[field.name].metadata = {"EXISTS_DEFAULT": default_expr}
    return schema
