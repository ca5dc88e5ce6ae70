"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bankaudit.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application or the `scratch_scope`."""
    path = f"{_get_scratch_root(spark)}/bankaudit-{purpose}-{uuid4().hex}"
    temp_dir = TemporaryFolder(spark, path)
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return path


def create_app_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that lasts until the application exits, ignoring any active `scratch_scope`."""
    return Context().run(scratch_folder, spark, purpose)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so that they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage and lets Spark plan downstream joins from the actual data size.
    """
    path = f"{scratch_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
