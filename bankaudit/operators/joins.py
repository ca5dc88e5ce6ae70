"""Joins that handle data skew from null and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.operators.frames import read_deduplicated
from bankaudit.schema import Table, Tables
from bankaudit.session import get_shuffle_partitions
from bankaudit.sources.scratch import materialize

TILE_SIZE = 256


def join_parent(
    df: DataFrame, parent_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `parent_df`, which must be unique on the join key. The first key column must be an integer.

    `how` is "left", "inner", "left_semi" or "left_anti". No broadcast is forced: Spark chooses one when
    `parent_df` is small enough. Otherwise, two techniques prevent skew in the shuffle join:

    - Rows with a null key, which may be half the input, are distributed by a hash of their first column
      instead of all going to one partition.
    - Adaptive query execution (AQE) splits a skewed partition, but only if both sides come directly from
      a shuffle and nothing relies on the join's output partitioning. Joining on the key's bitwise complement
      ensures both, even next to an aggregation on the same key. Two consecutive joins on the same key would
      share a partitioning again, so combine their parent DataFrames first.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    parent_keys = {name: f"_parent_{name}" for name in join_keys}
    salted_key = F.coalesce(join_keys[0], F.xxhash64(df.columns[0]))
    conditions = [
        F.isnotnull(join_keys[0]),
        F.bitwise_not(salted_key) == F.bitwise_not(parent_keys[join_keys[0]]),
        *(F.col(name) == F.col(parent_keys[name]) for name in join_keys[1:]),
    ]
    return df.join(parent_df.withColumnsRenamed(parent_keys), conditions, how).drop(
        *parent_keys.values()
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], side: int = TILE_SIZE
) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides to distribute the output across tasks.

    AQE detects skew from a task's input size, not its output row count. This join splits each key's cross
    product into tiles of about `side` by `side` rows. A left row is hashed to one grid row and replicated
    across all grid columns, and vice versa for a right row, so each pair is produced exactly once.
    """
    tagged_keys = left.selectExpr(*join_keys, "true AS _left").union(
        right.selectExpr(*join_keys, "false")
    )
    grid_sizes = tagged_keys.groupBy(*join_keys).agg(
        F.expr(f"int(ceil(count_if(_left) / {side})) AS _rows"),
        F.expr(f"int(ceil(count_if(NOT _left) / {side})) AS _columns"),
    )
    grid_sizes = materialize(grid_sizes.filter("bigint(_rows) * _columns > 1"), "grids")

    def assign_tiles(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            df.join(grid_sizes, list(join_keys), "left")
            .select(
                *df.columns,
                F.pmod(
                    F.hash(*df.columns), F.coalesce(f"{salted_axis}s", F.lit(1))
                ).alias(salted_axis),
                F.expr(
                    f"explode(sequence(0, coalesce({replicated_axis}s, 1) - 1)) AS {replicated_axis}"
                ),
            )
            .repartition(
                get_shuffle_partitions(df.sparkSession), *join_keys, "_row", "_column"
            )
        )

    left_tiles = assign_tiles(left, "_row", "_column").hint("merge")
    return left_tiles.join(
        assign_tiles(right, "_column", "_row"), [*join_keys, "_row", "_column"]
    ).drop("_row", "_column")


def look_up(
    df: DataFrame, tables: Tables, parent: Table, *columns: str, **aliases: str
) -> DataFrame:
    """Left join columns from `parent` on its key, with nulls for unmatched rows. Pass `new="old"` to alias a column."""
    parent_df = read_deduplicated(tables, parent, *columns, *aliases.values()).toDF(
        parent.key, *columns, *aliases
    )
    return join_parent(df, parent_df, parent.key)


def update_by_key(
    df: DataFrame, updates: DataFrame, key: str, column: str
) -> DataFrame:
    """Set `column` on matching rows to the value in `updates`, even if null. `updates` must be unique on `key`.

    Adds `previous_<column>` and `was_updated`. Updates with unmatched keys are ignored, not inserted.
    """
    new_values = updates.select(
        key, F.col(column).alias("_new_value"), F.lit(True).alias("was_updated")
    )
    is_matched = F.isnotnull("was_updated")
    updated_value = (
        F.when(is_matched, F.col("_new_value")).otherwise(F.col(column)).alias(column)
    )
    return join_parent(df, new_values, key).select(
        *(updated_value if name == column else name for name in df.columns),
        F.col(column).alias(f"previous_{column}"),
        is_matched.alias("was_updated"),
    )
