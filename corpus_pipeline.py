"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the input table directory. All stages
except the last preserve the input schema. The first stage drops null texts and texts with no letters, and drops
every row if no document has a `lang` label to train on. Empty input produces empty output. Duplicate rows and
rows with identical text are deduplicated.

Usage: `spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER`.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bankaudit.llm import languages, lines, packing, privacy, queries, simhash
from bankaudit.llm.rows import checkpoint_and_drop_shuffles
from bankaudit.session import build_session
from bankaudit.sources.parquet import read_as_stored, save, table_path
from bankaudit.sources.scratch import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and keep documents written mainly in a known language."""
    return languages.filter_by_language(docs, queries.language_profiles(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each only in the first document that contains it."""
    return lines.remove_duplicate_lines(
        docs, lines.find_duplicate_lines_in_corpus(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, linked at Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers, and generalise or remove the terms that disclose them."""
    return privacy.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to an offset in a 4,096-token sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitise_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def main() -> None:
    """Write the cleaned documents, and the training sequences with their token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for documents.parquet and sequences.parquet"
    )
    args = parser.parse_args()
    docs = save(
        _apply_stages(STAGES[:-1], build_session(), args.tables),
        table_path(args.output, "documents"),
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs), packing.compute_shard_count(docs)
    )
    save(packing.assemble_sequences(packed_df), table_path(args.output, "sequences"))


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_as_stored(spark, sf_dir, "documents")
    for name, stage in stages:
        checkpoint_dir = scratch_folder(spark, name)
        with scratch_scope():
            docs = checkpoint_and_drop_shuffles(
                stage(spark, docs, sf_dir), checkpoint_dir
            )
    return docs


if __name__ == "__main__":
    main()
