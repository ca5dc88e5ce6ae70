"""SparkSession setup and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark.sql import SparkSession

SETTINGS = {
    # Rely on adaptive query execution to choose broadcast joins and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has hundreds of stages, many with the same generated code. Compile it once and cache it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_SMALL_TASK = 200_000
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}

_task_sizing_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("bankaudit").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the shuffle partition count with `rows` to keep tasks small.

    Spark sizes tasks by compressed bytes, but an ID that compresses to a few bytes takes a hundred or more during
    aggregation and sorting. Unlike `repartition`, this preserves map-side aggregation. Settings that already give
    smaller tasks are kept. A lock serializes these blocks so that each restores its caller's settings.
    """
    with _task_sizing_lock:
        sizes = {
            key: min(max_bytes, _parse_byte_size(spark.conf.get(key)))
            for key, max_bytes in SMALL_TASK_BYTES.items()
        }
        num_partitions = max(
            get_shuffle_partitions(spark), ceil(rows / ROWS_PER_SMALL_TASK)
        )
        with settings(spark, sizes | {"spark.sql.shuffle.partitions": num_partitions}):
            yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)(\w?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
