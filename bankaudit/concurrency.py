"""Run independent Spark actions concurrently so that small tables don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from bankaudit.schema import Table

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions in the caller's job group and context, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    return run_concurrently(spark, *(partial(action, item) for item in items))


def map_tables_concurrently(
    spark: SparkSession, action: Callable[[Table], Result], tables: Collection[Table]
) -> dict[str, Result]:
    """Run an action on each table concurrently and return the results keyed by table name."""
    return {
        table.name: result
        for table, result in zip(tables, map_concurrently(spark, action, tables))
    }
