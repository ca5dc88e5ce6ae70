"""Running aggregates and row numbering over sequences too large for one task.

A window partitioned by customer sends all of that customer's rows to one task. These operators first
range-partition the rows into evenly sized slices, so a hot key, even at a single timestamp, can span
multiple slices. Windows then run within each slice, seeded with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankaudit.operators.frames import Measures, aggregate, create_local_df, union_all
from bankaudit.sources.scratch import materialize, scratch_scope

SLICE_ID = "_slice"
TIME_COLUMN = "at"


def assign_range_slices(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `order_cols` and add `SLICE_ID`, which is non-decreasing in that order.

    Range boundaries are sampled, so the result is materialized to keep them stable across later reads.
    """
    return materialize(
        rows.repartitionByRange(*order_cols).withColumn(
            SLICE_ID, F.spark_partition_id()
        ),
        "slices",
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    measures: Measures,
    include_own: bool = True,
) -> DataFrame:
    """Replace each measure with its running aggregate per key, including the current row if `include_own` is set.

    `sliced_df` must come from `assign_range_slices(rows, [key, *order_cols])` and may have been filtered since.
    """
    slice_window = Window.partitionBy(key).orderBy(SLICE_ID)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        aggregate(sliced_df, [key, SLICE_ID], measures)
        .select(
            key,
            SLICE_ID,
            (F.row_number().over(slice_window) > 1).alias("_carried"),
            *(
                agg_func(name).over(preceding_slices).alias(name)
                for name, agg_func in measures.items()
            ),
        )
        .filter("_carried")
    )
    running_window = (
        Window.partitionBy(SLICE_ID, key)
        .orderBy(F.asc_nulls_last("_carried"), *order_cols)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_own else -1
        )
    )
    return (
        union_all([sliced_df, carryover_df])
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in measures.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def aggregate_as_of(
    probes: DataFrame, events: DataFrame, key: str, measures: Measures
) -> DataFrame:
    """For each probe row, aggregate its key's events at or before its timestamp. Measures are null if there are none.

    Both inputs need the key, a timestamp in `TIME_COLUMN`, and an ID as their first column, which lets rows
    with equal timestamps be split across slices. Events with a null timestamp sort first. With `max` over a
    struct whose first field is the event time, this is an as-of join. Probes and events are unioned rather
    than joined, so the work is linear in the row count.
    """
    id_col = probes.columns[0]
    events = events.select(
        F.col(events.columns[0]).alias(id_col), key, TIME_COLUMN, *measures
    )
    timeline = union_all(
        [
            probes.withColumn("_is_probe", F.lit(True)),
            events.withColumn("_is_probe", F.lit(False)),
        ]
    )
    order_cols = [TIME_COLUMN, "_is_probe"]
    running_aggs = with_running_aggregates(
        assign_range_slices(timeline, [key, *order_cols, id_col]),
        key,
        order_cols,
        measures,
    )
    return running_aggs.filter("_is_probe").drop("_is_probe", SLICE_ID)


def with_offsets(
    rows: DataFrame, order_cols: Sequence[str], sizes: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in `sizes`. `order_cols` must uniquely identify a row.

    A size of 1 numbers the rows from 0; larger sizes reserve a block of numbers for each row.
    """
    sliced_df = assign_range_slices(rows.withColumns(dict(sizes)), order_cols)
    slice_offsets = _compute_slice_offsets(sliced_df, list(sizes))
    schema = ", ".join([f"{SLICE_ID} int", *(f"_start_{name} long" for name in sizes)])
    running_window = (
        Window.partitionBy(SLICE_ID)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = [
        (
            F.col(f"_start_{name}") + F.sum(name).over(running_window) - F.col(name)
        ).alias(name)
        for name in sizes
    ]
    return (
        sliced_df.repartitionById(max(len(slice_offsets), 1), SLICE_ID)
        .join(
            F.broadcast(create_local_df(rows.sparkSession, slice_offsets, schema)),
            SLICE_ID,
        )
        .select(*rows.columns, *offsets)
    )


@scratch_scope()
def is_among_highest(
    rows: DataFrame, score: str, key: str, count: int, total: int
) -> Column:
    """Return a predicate matching exactly the top `count` of `total` rows by score, breaking ties by lowest key.

    An approximate quantile with bounded error filters out nearly all other rows, so only the candidates are sorted.
    """
    if count == 0:
        return F.lit(False)
    relative_error = 0.001
    (min_score,) = rows.approxQuantile(
        score, [max(0.0, 1 - (count + 2) / total - 2 * relative_error)], relative_error
    )
    candidates = rows.filter(F.col(score) >= min_score).select(
        score, key, (-F.col(score)).alias("_descending")
    )
    ranked_df = with_offsets(candidates, ["_descending", key], {"_rank": F.lit(1)})
    cutoff_row = ranked_df.filter(F.col("_rank") == count - 1).first()
    return (F.col(score) > cutoff_row[score]) | (
        (F.col(score) == cutoff_row[score]) & (F.col(key) <= cutoff_row[key])
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, size_cols: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return each slice ID with the sums of `size_cols` over all preceding slices.

    Collects at most one row per shuffle partition to the driver.
    """
    slice_offsets, running_totals = [], [0] * len(size_cols)
    for slice_id, *slice_totals in sorted(
        sliced_df.groupBy(SLICE_ID).sum(*size_cols).collect()
    ):
        slice_offsets.append((slice_id, *running_totals))
        running_totals = [
            offset + total for offset, total in zip(running_totals, slice_totals)
        ]
    return slice_offsets
