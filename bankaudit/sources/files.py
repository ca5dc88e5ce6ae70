"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    return _resolve_path(spark, path)[1].toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a marker, creating parent directories as needed."""
    file_system, target = _resolve_path(spark, path)
    stream = file_system.create(target)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_output_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer for `path` that overwrites only the output of a previous run.

    A hidden marker file next to the path identifies it as job output. Raises `FileExistsError` if the path
    exists without a marker or contains input files of `df`.
    """
    spark = df.sparkSession
    file_system, target = _resolve_path(spark, path)
    marker = f"{target.getParent().toString()}/.{target.getName()}.output"
    if not file_system.exists(target):
        write_text(spark, marker)
    elif not exists(spark, marker):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    elif any(
        f"{target.toUri().getRawPath()}/" in input_file
        for input_file in df.inputFiles()
    ):
        raise FileExistsError(f"{path} can't be replaced by rows that are read from it")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


class TemporaryFolder:
    """A temporary directory that is deleted on application exit or by `remove`. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._path = _resolve_path(spark, path)
        if self._file_system.exists(self._path):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
