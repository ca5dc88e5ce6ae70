"""Helpers for creating, combining and casting DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankaudit.functions.quoting import quote_identifier
from bankaudit.schema import Table, Tables

Measures = Mapping[str, Callable[[str], Column]]
"""Maps each column to an aggregate function that can be reapplied to partial results, such as sum, min or max."""

ENTRIES_PER_TASK = 250_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(
    df: DataFrame, group_cols: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Group by `group_cols` and aggregate each measure, keeping its column name."""
    return df.groupBy(*group_cols).agg(
        *(agg_func(name).alias(name) for name, agg_func in measures.items())
    )


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], max_entries: int
) -> DataFrame:
    """Repartition by key, sized for a stage that holds up to `max_entries` groups or sorted rows in total.

    Adaptive query execution (AQE) would use the compressed size, which greatly underestimates memory usage.
    """
    if max_entries <= ENTRIES_PER_TASK:
        return df.repartition(*key_cols)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(ceil(max_entries / ENTRIES_PER_TASK), parallelism), *key_cols
    )


def compute_summaries(
    df: DataFrame, summaries: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute one row per summary in a single pass, even if `df` is empty.

    Each summary maps output column names to SQL aggregate expressions.
    """
    struct_fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in summary.items())
        for summary in summaries
    )
    structs = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs}) AS summaries").select(F.inline("summaries"))


def read_deduplicated(tables: Tables, table: Table, *columns: str) -> DataFrame:
    """Read a table without duplicates, selecting its key and `columns`, or all columns if none are given.

    Duplicates are exact copies, so deduplicating after column pruning is safe, and each task
    deduplicates its own partition before the shuffle.
    """
    df = tables[table.name].select(
        *([table.key, *columns] if columns else table.columns)
    )
    return df.distinct() if table.repeats else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(field.name)} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in schema
        )
    )


def checksum_sql(columns: Iterable[str]) -> str:
    """Build a SQL checksum aggregate that ignores row order. `xxhash64` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add each column missing from `df` that has a declared default. Explicit nulls are preserved."""
    missing_fields = [
        field
        for field in table.fields
        if field.default is not None and field.name not in df.columns
    ]
    return df.select(
        "*",
        *(
            F.lit(field.default).cast(field.data_type).alias(field.name)
            for field in missing_fields
        ),
    )


def highest(df: DataFrame, key: str) -> Column:
    """Return the maximum ID, or 0 for an empty table, as a scalar subquery for assigning new IDs."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
