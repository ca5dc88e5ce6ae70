"""Incremental line-level deduplication across documents, for a corpus that arrives in batches.

Line hashes are stored as sorted runs in levels, as in an LSM tree. Each batch is sort-merge anti-joined with the
runs, and its new hashes are written as a level 0 run. A full level is compacted into one run of the next level, so
the run count stays logarithmic. All runs share the same bucketing, so only the batch is shuffled, never the history.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    nest_with_row_key,
    select_keyed_texts,
    lower_ascii,
    unnest_documents,
    text_or_empty,
)
from bankaudit.operators.frames import union_all
from bankaudit.session import get_shuffle_partitions
from bankaudit.sources import files
from bankaudit.sources.buckets import BucketedTable
from bankaudit.sources.scratch import materialize, scratch_folder

MIN_KEY_LENGTH = 10
WHITE_SPACE = " \t\n\v\f\r"

_RUN_SCHEMA = "hash binary, holder long, batch long"
_HOLDER_ID_EXPR = f"coalesce(doc_id, {2**63 - 1})"


class Run(NamedTuple):
    """Metadata for a sorted run of the hashes added by batches `first` to `last`, inclusive."""

    first: int
    last: int
    level: int
    buckets: int

    def name(self) -> str:
        return f"batches-{self.first}-{self.last}.level-{self.level}.buckets-{self.buckets}"

    def covers(self, batch_id: int) -> bool:
        return self.first <= batch_id <= self.last


class LineHashStore:
    """A directory of sorted runs with columns `hash`, `holder` (the document that keeps the line) and `batch`.

    A run is visible only once Spark has written its `_SUCCESS` marker, so an interrupted job can be rerun safely.
    `buckets` is fixed by the first run, so choose it for the eventual size of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        self._spark = spark
        self._folder = base_dir
        self._runs_per_level = runs_per_level
        self._buckets = next(
            (run.buckets for run in self._stored()),
            buckets or get_shuffle_partitions(spark),
        )

    def runs(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first."""
        stored_runs = self._stored()
        return [
            run
            for run in stored_runs
            if not any(
                other.level > run.level and other.covers(run.first)
                for other in stored_runs
            )
        ]

    def replaced_folders(self) -> list[str]:
        """Return the directories of runs superseded by compaction. They are safe to delete between jobs."""
        return [
            self._path(run) for run in sorted(set(self._stored()) - set(self.runs()))
        ]

    def add(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Record a batch's lines (`hash`, `holder`) and return those not seen in any earlier batch.

        Batch ids must be consecutive from 0. The call is idempotent: repeating an id returns its original result.
        """
        next_batch_id = max((run.last + 1 for run in self._stored()), default=0)
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(
                f"The next batch is number {next_batch_id}, not {batch_id}"
            )
        if batch_id == next_batch_id:
            self.compact()
            self._table(Run(batch_id, batch_id, 0, self._buckets)).write(
                self.unseen(lines_df).withColumn("batch", F.lit(batch_id))
            )
        smallest_run = min(
            (run for run in self._stored() if run.covers(batch_id)),
            key=lambda run: run.level,
        )
        return (
            self._table(smallest_run)
            .read()
            .filter(F.col("batch") == batch_id)
            .drop("batch")
        )

    def unseen(self, lines_df: DataFrame) -> DataFrame:
        """Return each hash that is not yet stored, with its minimum `holder`."""
        new_hashes_df = (
            lines_df.groupBy("hash")
            .agg(F.min("holder").alias("holder"))
            .repartition(self._buckets, "hash")
        )
        for run in self.runs():
            new_hashes_df = new_hashes_df.join(
                self._table(run).read().select("hash").hint("merge"),
                "hash",
                "left_anti",
            )
        return new_hashes_df

    def compact(self) -> None:
        """Merge the runs of each full level into a single run of the next level."""
        level = 0
        while runs := [run for run in self.runs() if run.level >= level]:
            level_runs = [run for run in runs if run.level == level]
            level += 1
            if len(level_runs) >= self._runs_per_level:
                merged_df = union_all(
                    self._table(run).read() for run in level_runs
                ).repartition(self._buckets, "hash")
                self._table(
                    Run(level_runs[0].first, level_runs[-1].last, level, self._buckets)
                ).write(merged_df)

    def _stored(self) -> list[Run]:
        markers = files.glob_paths(self._spark, f"{self._folder}/batches-*/_SUCCESS")
        return sorted(
            Run(*map(int, re.findall(r"\d+", marker.split("/")[-2])))
            for marker in markers
        )

    def _path(self, run: Run) -> str:
        return f"{self._folder}/{run.name()}"

    def _table(self, run: Run) -> BucketedTable:
        return BucketedTable(
            self._spark, self._path(run), _RUN_SCHEMA, ["hash"], run.buckets
        )


def find_duplicate_lines_in_batch(
    docs: DataFrame,
    store: LineHashStore,
    batch_id: int,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Return the `dropped` line numbers per document of a batch, for `build_line_report` or `remove_duplicate_lines`.

    A line is dropped if its key occurs in an earlier batch, or in a document of this batch with a smaller id.
    """
    lines_df = materialize(_hash_lines(docs, min_length), "lines")
    return _find_dropped_lines(lines_df, store.add(batch_id, lines_df))


def find_duplicate_lines_in_corpus(
    docs: DataFrame, num_batches: int = 4, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return the `dropped` line numbers per document of a whole corpus.

    The corpus is processed in `num_batches` ascending id ranges. The number of batches doesn't affect the result.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    `min_length` code points is kept only in the smallest `doc_id` that contains it, including any repeats there.
    Rows with the same id count as one document, and a null id counts as the largest.
    """
    spark = docs.sparkSession
    lines_df = materialize(_hash_lines(docs, min_length), "lines")
    boundaries = lines_df.approxQuantile(
        "holder", [i / num_batches for i in range(num_batches)], 0.01
    )[1:]
    batch_id_col = sum(
        (
            (F.col("holder").cast("double") > boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    store = LineHashStore(spark, scratch_folder(spark, "seen-lines"))
    return _find_dropped_lines(
        lines_df,
        union_all(
            [
                store.add(i, lines_df.filter(batch_id_col == i))
                for i in range(num_batches)
            ]
        ),
    )


def build_line_report(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return each document's `n_lines`, `n_dropped` and remaining `text`. Null or empty text is one empty line."""
    return join_on_row_key(select_keyed_texts(docs), duplicates_df).select(
        "doc_id",
        F.array_size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(_remove_dropped_lines(F.col("text")), "text").alias("text"),
    )


def remove_duplicate_lines(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Remove each document's `dropped` lines. The text becomes empty if all are dropped; null text stays null."""
    return unnest_documents(
        join_on_row_key(nest_with_row_key(docs), duplicates_df),
        _remove_dropped_lines(text_or_empty("doc.text")),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        select_keyed_texts(docs)
        .select(*ROW_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            *ROW_KEY,
            "number",
            F.expr(_HOLDER_ID_EXPR).alias("holder"),
            F.unhex(F.md5(lower_ascii("line"))).alias("hash"),
        )
    )


def _find_dropped_lines(lines_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Collect each document's duplicate line numbers into `dropped`.

    Including `holder` in the join key avoids skew when most documents share a line.
    """
    duplicate_lines_df = lines_df.join(first_seen_df, ["hash", "holder"], "left_anti")
    return duplicate_lines_df.groupBy(*ROW_KEY).agg(
        F.collect_set("number").alias("dropped")
    )


def _remove_dropped_lines(text: Column) -> Column:
    """Return the text without the lines in `dropped`, or null if `dropped` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.when(
        F.isnotnull("dropped"),
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    )
