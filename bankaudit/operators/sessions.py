"""Sessionize events per key, ending a session when inactivity exceeds a given gap.

Events in the same gap-length time bucket always share a session, so they are pre-aggregated into one
span per bucket. The window that merges spans then processes at most one row per key and bucket,
regardless of how many events the key has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankaudit.functions.times import floor_time, interval
from bankaudit.operators.frames import Measures, aggregate


def sessionize(
    events: DataFrame, key: str, time_col: str, gap: timedelta, measures: Measures
) -> DataFrame:
    """Return one row per session with the key, `started_at`, `ended_at` and the aggregated measures."""
    return merge_spans(
        to_spans(events, key, time_col, gap, measures), key, gap, measures
    )


def to_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta, measures: Measures
) -> DataFrame:
    """Pre-aggregate events into partial sessions with the same schema that `sessionize` returns."""
    event_spans = events.withColumns(
        {"started_at": F.col(time_col), "ended_at": F.col(time_col)}
    )
    return _aggregate_sessions(event_spans, key, floor_time(time_col, gap), measures)


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart. Previously computed sessions are also valid spans."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    session_expiry = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    flagged_spans = spans.withColumn("_opens", F.col("started_at") > session_expiry)
    return _aggregate_sessions(
        flagged_spans, key, F.count_if("_opens").over(window), measures
    )


def _aggregate_sessions(
    spans: DataFrame, key: str, session_id: Column, measures: Measures
) -> DataFrame:
    time_bounds = {"started_at": F.min, "ended_at": F.max}
    return aggregate(
        spans.withColumn("_session", session_id),
        [key, "_session"],
        {**time_bounds, **measures},
    ).drop("_session")
