"""Running numpy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from bankaudit.sources import files
from bankaudit.sources.scratch import create_app_scratch_folder

BATCH_BYTES = 1 << 20

_contexts_with_library: WeakSet = WeakSet()
_library_lock = Lock()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields each batch of results as a mapping from column name to values."""
    _distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def batch_udf(
    function: Callable, result_type: str, size: int = BATCH_BYTES
) -> Callable[..., Column]:
    """A column function that calls `function` with Arrow arrays, the first holding about `size` bytes or elements."""
    _distribute_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns):
        columns = [
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
            for column in columns
        ]
        parts = (
            function(*(column[part] for column in columns))
            for part in _parts(columns[0], size)
        )
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(_to_arrow_array(part, arrow_type) for part in parts),
            ]
        )

    run.__name__ = function.__name__
    return F.arrow_udf(run, result_type)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches of about `size` bytes or list elements of a column. No row is split."""
    for batch in batches:
        for part in _parts(batch[column], size):
            yield batch[part]


def slice_by_size(sizes: np.ndarray, size: int = BATCH_BYTES) -> list[slice]:
    """Runs of consecutive rows whose `sizes` add up to about `size`."""
    _, starts = np.unique(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // size, return_index=True
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def _parts(values: pa.Array, size: int) -> list[slice]:
    if pa.types.is_primitive(values.type):
        return [slice(None)]
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_size(measure(values).fill_null(0).to_numpy(), size)


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _distribute_library(spark: SparkSession) -> None:
    """Hand this library's source to the executors, once per application, so that they needn't have it installed."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    with _library_lock:
        if context in _contexts_with_library or not package.is_dir():
            return
        content = BytesIO()
        with ZipFile(content, "w", strict_timestamps=False) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        path = f"{create_app_scratch_folder(spark, 'code')}/{package.name}-tasks.zip"
        files.write_bytes(spark, path, content.getvalue())
        context.addPyFile(path)
        _contexts_with_library.add(context)
