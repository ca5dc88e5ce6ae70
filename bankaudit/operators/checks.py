"""Data quality check definitions. A check fails if it finds any violation, so empty tables pass."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import collated, quote_identifier
from bankaudit.schema import Tables


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """Base class holding a check's report metadata. In `details`, `{n}` is replaced by the violation count."""

    name: str
    table: str | None = None
    column: str | None = None
    details: str = "{n} violations found"
    details_when_clean: str | None = None

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return one row per violation counted in the report."""

    def describe(self, violation_count: int) -> str:
        if violation_count == 0 and self.details_when_clean:
            return self.details_when_clean
        return self.details.format(n=violation_count)


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Flags rows that match the SQL predicate `broken`."""

    broken: str

    def offenders(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.broken)


@dataclass(frozen=True, kw_only=True)
class UniqueCheck(Check):
    """Flags duplicate values in a column, treating nulls as equal.

    With `forbid_null`, as for a primary key, even a single null is a violation.
    """

    collation: str | None = None
    forbid_null: bool = False

    @property
    def compared_value(self) -> str:
        return collated(quote_identifier(self.column), self.collation)

    def offenders(self, tables: Tables) -> DataFrame:
        values = tables[self.table].select(
            F.expr(self.compared_value).alias(self.column)
        )
        value_counts = values.groupBy(self.column).agg(
            F.count("*").alias("occurrences")
        )
        return value_counts.filter(
            (F.col("occurrences") > 1)
            | (F.isnull(self.column) & F.lit(self.forbid_null))
        )


@dataclass(frozen=True, kw_only=True)
class ForeignKeyCheck(Check):
    """Flags rows whose non-null foreign key has no match in the parent's key column."""

    parent: str
    parent_key: str

    def offenders(self, tables: Tables) -> DataFrame:
        child_df = tables[self.table].filter(F.isnotnull(self.column))
        parent_df = tables[self.parent].select(
            F.col(self.parent_key).alias("_parent_key")
        )
        return child_df.join(
            parent_df, F.col(self.column) == F.col("_parent_key"), "left_anti"
        )


@dataclass(frozen=True, kw_only=True)
class QueryCheck(Check):
    """Wraps an arbitrary query as a check. Every row returned by `find` is a violation."""

    find: Callable[[Tables], DataFrame]

    def offenders(self, tables: Tables) -> DataFrame:
        return self.find(tables)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate values of a single-column or composite key, with their counts in `occurrences`."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
