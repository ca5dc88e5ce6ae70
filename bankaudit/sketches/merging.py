"""Tree aggregation for merging sketches across many partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASKS_PER_MERGE = 1000


def build_partial_sketches(rows: DataFrame, *agg_exprs: str) -> DataFrame:
    """Compute partial SQL aggregates over groups of partitions, for the caller to merge.

    On a large scan, a global aggregation would shuffle every partition's sketches, gigabytes in total, to a single task.
    """
    return rows.groupBy(F.expr(f"spark_partition_id() div {TASKS_PER_MERGE}")).agg(
        *map(F.expr, agg_exprs)
    )
