"""Helpers for selecting document columns and joining computed results back to the source rows."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.llm.arrays import EncodedWords
from bankaudit.llm.tasks import split_batches, map_batches
from bankaudit.operators.graphs import connected_components
from bankaudit.operators.joins import join_parent
from bankaudit.session import settings

ROW_KEY = ["doc_id", "row_hash"]
"""Join key that distinguishes documents even with null or duplicate ids. Rows with equal keys get the same result."""

WORD_BATCH_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(column: str) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> list[Column]:
    return [document_id(), F.xxhash64(document_id(), "text").alias("row_hash")]


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*row_key(), text_or_empty().alias("text"))


def nest_with_row_key(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and nest the original row in a `doc` struct to avoid column name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("doc"))


def unnest_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Flatten the `doc` struct. Where `text` is not null, replace the document text and update `n_chars` to match."""
    doc = F.col("doc")
    if text is not None:
        df = df.select("doc", text.alias("text"))
        doc = doc.withField("text", F.coalesce("text", "doc.text"))
        doc_schema = df.schema["doc"].dataType
        if "n_chars" in doc_schema.names and doc_schema[
            "n_chars"
        ].dataType.typeName() in ("integer", "long"):
            length = F.coalesce(F.length("text"), "doc.n_chars").cast(
                doc_schema["n_chars"].dataType
            )
            doc = doc.withField("n_chars", length)
    return df.select(doc.alias("doc")).select("doc.*")


def join_on_row_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join `results`, which must be unique by `ROW_KEY`, onto `df`. The join partitions by `row_hash` only."""
    renamed = results.withColumnsRenamed({"doc_id": "_doc_id", "row_hash": "_row_hash"})
    join_condition = F.expr("row_hash = _row_hash AND coalesce(doc_id = _doc_id, true)")
    return df.join(renamed, join_condition, how).drop("_doc_id", "_row_hash")


def word_counts(
    texts: DataFrame, split_words: Callable[[pa.Array], EncodedWords]
) -> DataFrame:
    """Return the `count` of each `word` in the `text` column, pre-aggregating within tasks before the shuffle."""

    def count_words(batches):
        for batch in split_batches(batches, WORD_BATCH_BYTES):
            words = split_words(batch["text"])
            yield {"word": words.distinct, "count": words.counts()}

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, using a histogram to avoid a global sort.

    Counts are grouped into log-scale buckets, 16 per doubling, and each bucket is kept or dropped as a whole.
    """
    bucket = F.floor(16 * F.log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(row_count for _, row_count in histogram)
    cutoff_bucket = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return counts.filter(bucket > cutoff_bucket)


def checkpoint_and_drop_shuffles(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Checkpoint `df` to Parquet in a new scratch directory and have Spark delete the upstream shuffle files.

    Otherwise shuffle files remain until the next garbage collection and fill the executors' disks at corpus scale.
    """
    spark = df.sparkSession
    with settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to each `node`: the minimum `first_id` in its connected component over edges (`a`, `b`)."""
    components = connected_components(edges).select("node", "component")
    members = components.join(nodes.select("node", "first_id"), "node")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = join_parent(components, min_ids, "component", "inner").drop("component")
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path to `filename` in the directory set by the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := os.getenv("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
