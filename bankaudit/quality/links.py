"""Unpivot any number of foreign keys into one DataFrame so they can be validated in a single pass.

Tables are identified by their index in `BANK_TABLES`, which keeps the shuffled rows narrow.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import format_literals, build_stack_expr
from bankaudit.operators.bitmaps import find_missing_ids
from bankaudit.operators.frames import union_all
from bankaudit.operators.joins import join_parent
from bankaudit.schema import BANK_TABLES, FOREIGN_KEYS, ForeignKey, Tables
from bankaudit.sources.scratch import materialize

CHILD_ROW_KEY = ["row_id", "child"]
PARENT_ROW_KEY = ["parent_id", "parent"]


def links(
    tables: Tables, *extra_exprs: str, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return `CHILD_ROW_KEY`, `PARENT_ROW_KEY` and extra SQL expressions for each non-null foreign key reference."""
    return union_all(
        tables[child.name].selectExpr(
            f"{child.key} AS row_id",
            f"{BANK_TABLES.index(child)} AS child",
            build_stack_expr(
                PARENT_ROW_KEY,
                [(fk.column, BANK_TABLES.index(fk.parent)) for fk in child_fks],
            ),
            *extra_exprs,
        )
        for child, child_fks in groupby(keys, key=lambda fk: fk.child)
    ).filter("parent_id IS NOT NULL")


def get_parent_rows(
    tables: Tables, *extra_exprs: str, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return `PARENT_ROW_KEY` and extra SQL expressions for each row of the referenced parent tables."""
    return union_all(
        tables[parent.name].selectExpr(
            f"{parent.key} AS parent_id",
            f"{BANK_TABLES.index(parent)} AS parent",
            *extra_exprs,
        )
        for parent in dict.fromkeys(fk.parent for fk in keys)
    )


def find_missing_parents(
    tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each `PARENT_ROW_KEY` that is referenced but doesn't exist."""
    return find_missing_ids(
        links(tables, keys=keys), get_parent_rows(tables, keys=keys), *PARENT_ROW_KEY
    )


def find_orphan_references(tables: Tables) -> DataFrame:
    """Return the rows of `links` that reference a missing parent.

    The missing parents are materialized first. There are usually few, so Spark can broadcast them and avoid a shuffle.
    """
    return join_parent(
        links(tables),
        materialize(find_missing_parents(tables), "missing"),
        PARENT_ROW_KEY,
        "left_semi",
    )


def table_name(index_expr: str) -> Column:
    return F.expr(
        f"array({format_literals(table.name for table in BANK_TABLES)})[{index_expr}]"
    )


def primary_key_name(index_expr: str) -> Column:
    return F.expr(
        f"array({format_literals(table.key for table in BANK_TABLES)})[{index_expr}]"
    )
