"""Top-N selection per group. Each task prunes rows before the shuffle, so no task receives an entire skewed group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_cols`."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_cols`, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample `sample_size` rows per group, numbered in `draw_number`. Smaller groups are returned in full.

    `key` must be unique. The sample depends only on the key and the seed, not on row order or partitioning.
    """
    return top_per_group(
        df, group_cols, [F.xxhash64(key, F.lit(seed)), key], sample_size, "draw_number"
    )
