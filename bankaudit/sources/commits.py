"""Parquet tables with atomic, numbered commits.

Each commit is written to its own `commit=N` directory and becomes visible once Spark writes the `_SUCCESS` marker.
Committed files are immutable, so an interrupted job loses no data, and retrying a commit
is idempotent. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from bankaudit.operators.frames import conform_to_schema, create_local_df
from bankaudit.operators.pruning import build_range_predicate
from bankaudit.operators.ranking import latest_per_key
from bankaudit.sources import files

COMMIT_COLUMN = "commit"
TOMBSTONE_COLUMN = "removed"
COMMITS_PER_SNAPSHOT = 24
ROWS_PER_SORTED_PAGE = 1000


class AppendTable:
    """An append-only table, optionally partitioned by the `partition_by` column.

    Setting `sort_by` lets filters on that column skip Parquet pages with no matching values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._sort_by = sort_by

    def commits(self, before: int | None = None) -> list[int]:
        markers = files.glob_paths(
            self.spark, f"{self.path}/{COMMIT_COLUMN}=*/_SUCCESS"
        )
        commit_ids = sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed rows, or only those from commits earlier than `before`."""
        return self.read_commits(self.commits(before)).drop(COMMIT_COLUMN)

    def read_commits(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including the commit ID column."""
        schema = StructType([*self.schema, StructField(COMMIT_COLUMN, LongType())])
        if not commit_ids:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commit_ids)).select(*schema.names)

    def append(self, rows: DataFrame, commit: int | None = None) -> DataFrame:
        """Write `rows` as `commit` (the next one by default) unless it already exists, and return that commit's rows."""
        commit = self.next_commit() if commit is None else commit
        if not files.exists(self.spark, f"{self._folder(commit)}/_SUCCESS"):
            rows = conform_to_schema(rows, self.schema)
            if self._partition_by:
                rows = rows.hint("rebalance", self._partition_by)
            options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
            if self._sort_by:
                rows = rows.sortWithinPartitions(self._sort_by)
                options["parquet.page.row.count.limit"] = ROWS_PER_SORTED_PAGE
            writer = rows.write.options(**options)
            writer.parquet(
                self._folder(commit), mode="overwrite", partitionBy=self._partition_by
            )
        return self.read_commits([commit]).drop(COMMIT_COLUMN)

    def append_missing(self, rows: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose key is not already in the table."""
        return self.append(rows.join(self.read().select(key), key, "left_anti"))

    def _folder(self, commit: int) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Each commit contains only changed rows.

    Upsert write volume therefore scales with the changes, regardless of table size. Reads apply later
    commits on top of the latest full snapshot, and commits are periodically compacted into a new snapshot.
    Files are sorted by the first key column, which enables data skipping for filters on that column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.key = list(key)
        storage_schema = StructType(
            [*schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        self._changes = AppendTable(
            spark, f"{path}/changes", storage_schema, sort_by=key[0]
        )
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", storage_schema, sort_by=key[0]
        )

    def next_commit(self) -> int:
        return self._changes.next_commit()

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current table state, or the state just before commit `before`.

        `where` is pushed down to the file scans. Once it matches a row, it must match all later versions of that row.
        Any predicate on the key satisfies this.
        """
        commit_ids = self._changes.commits(before)
        snapshot_ids = self._snapshots.commits(before)
        base_table, base_commit_ids = (
            (self._snapshots, snapshot_ids[-1:])
            if snapshot_ids
            else (self._changes, commit_ids[:1])
        )
        df = base_table.read_commits(base_commit_ids).filter(where)
        if later_commit_ids := [
            commit_id for commit_id in commit_ids if commit_id > base_commit_ids[0]
        ]:
            changes_df = latest_per_key(
                self._changes.read_commits(later_commit_ids).filter(where),
                self.key,
                [COMMIT_COLUMN],
            )
            df = df.join(
                changes_df.select(*self.key), self.key, "left_anti"
            ).unionByName(changes_df)
        return self._present(df)

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up rows by key, pruning pages by key range. The first key column must be an integer or a date."""
        range_predicate = (
            build_range_predicate(keys, self.key[0])
            if self._changes.commits(before)
            else "false"
        )
        return self.read(before, range_predicate).join(
            keys.select(*self.key).distinct(), self.key, "left_semi"
        )

    def upsert(
        self,
        rows: DataFrame,
        commit: int | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return them as stored.

        Keys present in `replacing` but absent from `rows` are deleted in the same commit.
        """
        changes_df = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if replacing is not None:
            deleted_df = replacing.join(rows.select(*self.key), self.key, "left_anti")
            changes_df = changes_df.unionByName(
                deleted_df.withColumn(TOMBSTONE_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        commit = self.next_commit() if commit is None else commit
        committed_df = self._changes.append(changes_df, commit)
        if commit and commit % COMMITS_PER_SNAPSHOT == 0:
            self.take_snapshot()
        return self._present(committed_df)

    def take_snapshot(self) -> None:
        """Write a full snapshot of the current state so that readers can skip earlier commits."""
        if commit_ids := self._changes.commits():
            self._snapshots.append(
                self.read().withColumn(TOMBSTONE_COLUMN, F.lit(False)), commit_ids[-1]
            )

    def _present(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.filter(f"NOT {TOMBSTONE_COLUMN}")
            .select(*self._changes.schema.names)
            .drop(TOMBSTONE_COLUMN)
        )
