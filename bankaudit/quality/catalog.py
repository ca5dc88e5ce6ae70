"""A catalog of the declared schema, compared against the stored schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankaudit.operators.frames import create_local_df
from bankaudit.quality.suites import null_checks
from bankaudit.schema import BANK_TABLES

CATALOG_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, "
    "is_required boolean, null_checked boolean, stored_as_declared boolean"
)


def build_schema_catalog(
    spark: SparkSession, stored_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per declared column. `is_required` uses the declared schema, as stored columns are all nullable."""
    null_checked_columns = {(check.table, check.column) for check in null_checks()}
    stored_fields = {
        (name, field.name, field.dataType)
        for name, schema in stored_schemas.items()
        for field in schema
    }
    rows = [
        (
            table.name,
            field.name,
            ordinal,
            field.data_type.simpleString(),
            field.required,
            (table.name, field.name) in null_checked_columns,
            (table.name, field.name, field.data_type) in stored_fields,
        )
        for table in BANK_TABLES
        for ordinal, field in enumerate(table.fields, start=1)
    ]
    return create_local_df(spark, rows, CATALOG_SCHEMA)
