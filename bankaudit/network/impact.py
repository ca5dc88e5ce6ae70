"""Trace the downstream impact of invalid rows through foreign key references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.operators.frames import union_all
from bankaudit.operators.graphs import AdjacencyTable, breadth_first_search
from bankaudit.operators.tallies import any_violation_sql
from bankaudit.quality.links import (
    CHILD_ROW_KEY,
    PARENT_ROW_KEY,
    find_orphan_references,
    links,
    table_name,
)
from bankaudit.quality.suites import filter_checks_by_table, null_checks
from bankaudit.schema import BANK_TABLES, Tables


def trace_violation_impact(tables: Tables) -> DataFrame:
    """Return rows that fail a null or foreign key check (depth 0) and all their transitive dependents.

    Removing all of these rows leaves tables that pass both kinds of check.
    """
    null_violations = [
        tables[table.name]
        .filter(any_violation_sql(filter_checks_by_table(table, null_checks())))
        .selectExpr(f"{table.key} AS row_id", f"{table_index} AS child")
        for table_index, table in enumerate(BANK_TABLES)
    ]
    invalid_rows = union_all(
        [*null_violations, find_orphan_references(tables).select(*CHILD_ROW_KEY)]
    ).distinct()
    edges_by_parent = AdjacencyTable(links(tables), PARENT_ROW_KEY[::-1])

    def find_dependents(frontier: DataFrame) -> DataFrame:
        """Return the rows that directly reference a row in `frontier`.

        Only edges into the frontier's tables are read, which after a few steps leaves just logs and payments.
        """
        table_indexes = [
            table_index
            for (table_index,) in frontier.select("child").distinct().collect()
        ]
        references = edges_by_parent.edges_of(frontier.toDF(*PARENT_ROW_KEY)).filter(
            F.col("parent").isin(table_indexes)
        )
        return references.select(*CHILD_ROW_KEY).distinct()

    affected_rows = breadth_first_search(invalid_rows, CHILD_ROW_KEY, find_dependents)
    return affected_rows.select(
        table_name("child").alias("table_name"), "row_id", "depth"
    )
