"""Ingestion monitoring: outages, duplicates, late-arriving rows, and parent rows loaded after their children."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankaudit.functions.logic import is_true
from bankaudit.functions.times import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    explode_hours,
    elapsed,
    floor_time,
    interval,
)
from bankaudit.operators.frames import aggregate, read_deduplicated, union_all
from bankaudit.operators.joins import join_parent
from bankaudit.quality.links import (
    PARENT_ROW_KEY,
    primary_key_name,
    links,
    get_parent_rows,
    table_name,
)
from bankaudit.schema import (
    ALERT,
    AUTH_LOG,
    BANK_TABLES,
    PAYMENT,
    Tables,
    get_foreign_keys,
)
from bankaudit.sources.scratch import materialize

EVENT_TIMES = {AUTH_LOG: "auth_date", PAYMENT: "transaction_date", ALERT: "alert_date"}
LATE_THRESHOLD = DAY
BASELINE_DAYS = 7


def deliveries(tables: Tables) -> DataFrame:
    """Union the three event tables (batch or streaming) as `table_name`, `id`, `happened_at` and `loaded_at`."""
    return union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS id",
            f"{event_time_col} AS happened_at",
            "loaded_at",
        )
        for table, event_time_col in EVENT_TIMES.items()
    )


def with_delay(df: DataFrame) -> DataFrame:
    """Add `load_hour`, `delay_seconds` and `is_late` to the output of `deliveries`."""
    return df.withColumns(
        {
            "load_hour": floor_time("loaded_at", HOUR),
            "delay_seconds": elapsed(F.col("happened_at"), F.col("loaded_at"), SECOND),
            "is_late": is_true(
                F.col("loaded_at") - F.col("happened_at") > interval(LATE_THRESHOLD)
            ),
        }
    )


def compute_load_health(
    spark: SparkSession, tables: Tables, start: datetime, end: datetime
) -> DataFrame:
    """Return ingestion metrics per event table and load hour, including empty hours from `start` to `end`.

    `low_volume` flags a distinct row count below half the previous week's mean for the same hour of day.
    """
    deliveries_df = deliveries(tables)
    arrivals_df = with_delay(
        deliveries_df.groupBy(*deliveries_df.columns).count()
    ).selectExpr(
        "table_name",
        "load_hour",
        "count AS delivered_rows",
        "1 AS distinct_rows",
        "int(is_late) AS late_rows",
        "delay_seconds AS max_delay_seconds",
    )
    count_aggs = dict.fromkeys(["delivered_rows", "distinct_rows", "late_rows"], F.sum)
    hour_spine_df = (
        spark.range(1)
        .select(
            F.explode(F.lit([table.name for table in EVENT_TIMES])).alias("table_name")
        )
        .select(
            "table_name",
            explode_hours(start, end).alias("load_hour"),
            *(F.lit(0).alias(name) for name in count_aggs),
        )
    )
    aggregations = count_aggs | {"max_delay_seconds": F.max}
    hourly_df = aggregate(
        union_all([arrivals_df, hour_spine_df]),
        ["table_name", "load_hour"],
        aggregations,
    )

    same_hour_window = Window.partitionBy("table_name", F.hour("load_hour")).orderBy(
        F.unix_date(day_of("load_hour"))
    )
    baseline_total = F.sum("distinct_rows").over(
        same_hour_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    return hourly_df.withColumn(
        "low_volume",
        is_true(F.col("distinct_rows") * 2 * BASELINE_DAYS < baseline_total),
    )


def compute_orphan_history(tables: Tables) -> DataFrame:
    """Count child rows whose parent is on time, late or missing, per foreign key and load date."""
    child_tables = {
        table.name: read_deduplicated(
            tables,
            table,
            "loaded_at",
            *(foreign_key.column for foreign_key in get_foreign_keys(table)),
        )
        for table in BANK_TABLES
    }
    return (
        join_parent(
            links(child_tables, "date(loaded_at) AS batch_date"),
            _find_late_or_missing_parents(tables),
            PARENT_ROW_KEY,
        )
        .withColumn("wait", F.datediff("parent_date", "batch_date"))
        .groupBy("child", "parent", "batch_date")
        .agg(
            F.expr("count(*) AS child_rows"),
            F.expr("count_if(wait > 0) AS healed"),
            F.expr(
                "count_if(first_needed IS NOT NULL AND parent_date IS NULL) AS orphaned"
            ),
            F.expr("max(wait) FILTER (WHERE wait > 0) AS max_wait_days"),
        )
        .select(
            table_name("child").alias("table_name"),
            primary_key_name("parent").alias("column_name"),
            "batch_date",
            "child_rows",
            F.expr("child_rows - healed - orphaned AS on_time"),
            "healed",
            "orphaned",
            "max_wait_days",
        )
    )


def _find_late_or_missing_parents(tables: Tables) -> DataFrame:
    """Return the small set of parent keys that are missing or were loaded on a later date than their first child."""
    references_df = links(tables, "date(loaded_at) AS first_needed")
    parents_df = get_parent_rows(tables, "date(loaded_at) AS parent_date")
    first_seen_df = aggregate(
        union_all([references_df, parents_df]),
        PARENT_ROW_KEY,
        {"first_needed": F.min, "parent_date": F.min},
    )
    return materialize(
        first_seen_df.filter("parent_date IS NULL OR parent_date > first_needed"),
        "awaited",
    )
