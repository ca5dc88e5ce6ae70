"""Read and write lossless CSV extracts.

Files follow RFC 4180 and have a header. Null is an empty field and the empty string is `""`, so no sentinel
value is reserved. Whitespace and line breaks inside values are preserved.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bankaudit.concurrency import map_tables_concurrently, map_concurrently
from bankaudit.schema import BANK_TABLES, Table, Tables
from bankaudit.sources.files import create_output_writer
from bankaudit.sources.scratch import materialize

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000


def write_extract(spark: SparkSession, tables: Tables, output_dir: str) -> None:
    """Write each bank table to a `<name>.csv` directory under `output_dir`."""

    def write_table(table: Table) -> None:
        df = tables[table.name].select(*table.columns)
        path = f"{output_dir}/{table.name}.csv"
        create_output_writer(df, path).options(
            **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        ).csv(path)

    map_concurrently(spark, write_table, BANK_TABLES)


def read_extract(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Parse and materialize every table in full. Column pruning would otherwise hide malformed values in unused columns."""

    def parse_table(table: Table) -> DataFrame:
        return materialize(
            read_table(spark, f"{data_dir}/{table.name}.csv", table), "csv"
        )

    return map_tables_concurrently(spark, parse_table, BANK_TABLES)


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV table with its declared schema, failing on a mismatched header or malformed record."""
    # Spark parses any field equal to `nullValue` as null, even if quoted, so use a value that won't occur in the data.
    reader = spark.read.options(
        **CSV_OPTIONS,
        nullValue=uuid4().hex,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    return reader.schema(table.schema()).csv(path)
