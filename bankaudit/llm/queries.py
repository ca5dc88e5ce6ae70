"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.llm import (
    embeddings,
    identifiers,
    languages,
    lattice,
    lines,
    packing,
    privacy,
    scoring,
    simhash,
    substrings,
)
from bankaudit.llm.piece_table import PieceTable
from bankaudit.llm.rows import resolve_tokenizer_path
from bankaudit.sources.parquet import read_as_stored

LANGUAGE_FOLDS = 4
SCORING_FOLDS = 7
HELD_OUT_FOLD = 2


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return embeddings.find_near_duplicate_vectors(
        read_as_stored(spark, data_dir, "embeddings")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within packed training sequences of 4,096 tokens."""
    return packing_plan(_read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed pieces with their ids replaced by a checksum to avoid shuffling tokens."""
    pieces = (
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, packing.compute_shard_count(docs))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and duplicate group (its connected component at Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, and the spans of identifiers and disclosing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return privacy.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word spans that occur more than once, and return each document's word counts and text digest."""
    deduplicated = substrings.remove_repeated_substrings(
        _read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur under a smaller `doc_id`, and return each document's line counts and text digest."""
    docs = _read_documents(spark, data_dir)
    report = lines.build_line_report(docs, lines.find_duplicate_lines_in_corpus(docs))
    return report.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the labels in three of four folds."""
    docs = _read_documents(spark, data_dir)
    predictions = languages.identify_languages(docs, language_profiles(docs))
    detected_languages = F.array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out(LANGUAGE_FOLDS), "lang_pred", "score", detected_languages
    )


def language_profiles(docs: DataFrame) -> languages.LanguageProfiles:
    return languages.learn_profiles(docs.filter(~held_out(LANGUAGE_FOLDS)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under unigram and neural language models trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    model = scoring.train_model(docs.filter(~held_out(SCORING_FOLDS)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scoring.score_documents(docs, model).select(
        "doc_id",
        held_out(SCORING_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    piece_table = PieceTable.load(resolve_tokenizer_path(lattice.MODEL_FILE))
    encoded = lattice.encode_documents(_read_documents(spark, data_dir), piece_table)
    return encoded.select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        "round_trip",
    )


def held_out(num_folds: int) -> Column:
    """Flag documents in the fold excluded from training. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "documents")
