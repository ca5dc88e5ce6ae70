"""SentencePiece encoding using a relational lattice, and the corresponding decoding.

Texts are split into words at boundaries that no piece can span. Each distinct word is exploded into its substrings,
an equi-join with the piece table turns those into edges, and a fold over the word's edges finds the best path.
Token ids are then mapped back to documents: by a size-limited broadcast for frequent words, and a join for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from bankaudit.llm.arrays import (
    WordIndex,
    EncodedWords,
    lengths_to_bounds,
    array_from_bytes,
    list_array,
    utf8_bytes,
)
from bankaudit.llm.piece_table import SPACE_MARK, PieceTable, encode_byte_pairs
from bankaudit.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    select_most_frequent,
    checkpoint_and_drop_shuffles,
    word_counts,
)
from bankaudit.llm.tasks import batch_udf, split_batches, map_batches, slice_by_size
from bankaudit.operators.frames import create_local_df
from bankaudit.session import settings, get_shuffle_partitions
from bankaudit.sources.scratch import scratch_folder, scratch_scope

MODEL_FILE = "piece_bpe_32k.model"
MAX_WORD_BYTES = 1024
WORDS_PER_TASK = 20_000
UNKNOWN_PENALTY = 10
"""Subtracted from a unigram model's lowest piece score to score an out-of-vocabulary character."""

_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def encode_documents(
    docs: DataFrame, pieces: PieceTable, broadcast_words: int = 1 << 19
) -> DataFrame:
    """Encode each document as token `ids`, without BOS/EOS, and flag whether they decode to its text (`round_trip`).

    Null or empty text produces no ids. The ids match SentencePiece's, except that long words are split every
    `MAX_WORD_BYTES`, which may change the tokens at those boundaries but not the decoded text.
    `broadcast_words` doesn't affect the result.
    """
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)
    joined_bytes = pieces.joined_bytes()
    piece_bytes = pa.array(pieces.spellings(), pa.binary())

    def split_words(batch: pa.Array) -> EncodedWords:
        return _pretokenize(batch, joined_bytes)

    def list_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            is_rare = index_bc.value.find(words.distinct) < 0
            yield {name: batch[name] for name in ROW_KEY} | {
                "words": words.select(is_rare)
            }

    def look_up_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _decompress_batches(batches):
            ids = _assemble_token_ids(
                split_words(batch["text"]),
                index_bc.value,
                frequent_ids_bc.value,
                batch["rare"].flatten(),
            )
            round_trip = pc.equal(
                _decode(ids, piece_bytes), batch["text"].cast(pa.large_binary())
            )
            yield {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}

    rare_words_dir = scratch_folder(spark, "rare-words")
    with scratch_scope():
        counts_df = checkpoint_and_drop_shuffles(
            word_counts(texts_df, split_words), scratch_folder(spark, "words")
        )
        num_partitions = max(
            get_shuffle_partitions(spark), ceil(counts_df.count() / WORDS_PER_TASK)
        )
        with settings(spark, {_AGG_FALLBACK_THRESHOLD_CONF: 2 * WORDS_PER_TASK}):
            lexicon_df = checkpoint_and_drop_shuffles(
                encode_words(counts_df.repartition(num_partitions, "word"), pieces),
                scratch_folder(spark, "lexicon"),
            )
        frequent_words = (
            select_most_frequent(lexicon_df.filter("count > 1"), broadcast_words)
            .drop("count")
            .toArrow()
        )
        index_bc = spark.sparkContext.broadcast(
            WordIndex(frequent_words["word"].combine_chunks())
        )
        frequent_ids_bc = spark.sparkContext.broadcast(
            frequent_words["ids"].combine_chunks()
        )

        rare_words_df = map_batches(
            texts_df, list_rare_words, "doc_id long, row_hash long, words array<string>"
        )
        occurrences_df = rare_words_df.select(
            *ROW_KEY, F.posexplode("words").alias("place", "word")
        ).join(lexicon_df, "word")
        ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
        rare_ids_df = checkpoint_and_drop_shuffles(
            occurrences_df.groupBy(*ROW_KEY).agg(ordered_ids.alias("rare")),
            rare_words_dir,
        )
    compressed_df = map_batches(
        texts_df, _compressed, "doc_id long, row_hash long, size long, packed binary"
    )
    return map_batches(
        join_on_row_key(compressed_df, rare_ids_df),
        look_up_ids,
        "doc_id long, ids array<int>, round_trip boolean",
    )


def decode(ids: Column, pieces: PieceTable) -> Column:
    """Decode token ids to the original text, except that a literal space marker (U+2581) becomes a space.

    Null input returns null. Null, unknown and control ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    piece_bytes = pa.array(pieces.spellings(), pa.binary())

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        return _decode(id_lists, piece_bytes)

    return F.make_valid_utf8(batch_udf(decode_ids, "binary")(ids).cast("string"))


def encode_words(words_df: DataFrame, pieces: PieceTable) -> DataFrame:
    """Add the token `ids` of each distinct, non-empty `word`. Ties go to the path with the longer last piece."""
    edges_df, fold_sql = _build_edges_and_fold(words_df, pieces)
    substrings_df = (
        words_df.selectExpr("*", "explode(sequence(0, length(word) - 1)) AS start")
        .selectExpr("*", f"substring(word, start + 1, {pieces.longest()}) AS rest")
        .selectExpr("*", "explode(sequence(start + 1, start + length(rest))) AS end")
        .select(
            *words_df.columns,
            "start",
            "end",
            F.expr("left(rest, end - start) AS piece"),
        )
    )
    # The piece table is only vocabulary-sized, so broadcast it. Unknown characters become edges with a null id.
    lattice_df = substrings_df.join(F.broadcast(edges_df), "piece", "left").filter(
        "id IS NOT NULL OR end = start + 1"
    )
    edge = F.struct("end", "start", *edges_df.columns[1:])
    word_edges_df = lattice_df.groupBy(*words_df.columns).agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )
    return word_edges_df.select(
        *words_df.columns,
        F.expr(_build_viterbi_expr(fold_sql, pieces.first_byte_id)).alias("ids"),
    )


def _build_edges_and_fold(
    words_df: DataFrame, pieces: PieceTable
) -> tuple[DataFrame, str]:
    """Return the piece table as a DataFrame, and SQL for the forward fold's initial value and merge function.

    The accumulator `best` holds the last edge of the best path to each position.
    """
    if pieces.is_bpe:
        rows = pieces.merge_conditions()
        schema = "piece string, id int, number int, tail int, lowest int, highest int"
        prev_number = "best[edge.end - edge.tail].number"
        is_valid_edge = f"edge.end = edge.start + 1 OR {prev_number} >= edge.lowest AND {prev_number} <= edge.highest"
        step = f"IF(size(best) = edge.end AND ({is_valid_edge}), concat(best, array(edge)), best)"
    else:
        rows = (
            (piece, piece_id, pieces.scores[piece])
            for piece, piece_id in pieces.ids.items()
        )
        schema = "piece string, id int, score double"
        path_score = f"best[edge.start].score + coalesce(edge.score, {min(pieces.scores.values()) - UNKNOWN_PENALTY}D)"
        candidate = f"struct(edge.end AS end, edge.start AS start, edge.id AS id, {path_score} AS score)"
        is_best = f"size(best) = edge.end OR {path_score} > best[edge.end].score"
        step = (
            f"IF({is_best}, concat(slice(best, 1, edge.end), array({candidate})), best)"
        )
    edges_df = create_local_df(words_df.sparkSession, rows, schema)
    initial_fields = ", ".join(
        f"CAST(0 AS {dtype}) AS {name}" for name, dtype in edges_df.dtypes[1:]
    )
    return (
        edges_df,
        f"array(struct(0 AS end, 0 AS start, {initial_fields})), (best, edge) -> {step}",
    )


def _build_viterbi_expr(fold_sql: str, first_byte_id: int) -> str:
    """Build Viterbi as two SQL folds: a forward pass over `edges` by end position, then a backtrace of the best path."""
    byte_ids = f"""transform(
        regexp_extract_all(hex(substring(word, place, 1)), '..', 0), byte -> int(conv(byte, 16, 10)) + {first_byte_id}
    )"""
    return f"""aggregate(
        edges,
        {fold_sql},
        best -> aggregate(
            sequence(size(best) - 1, 1, -1),
            struct(size(best) - 1 AS reached, CAST(array() AS array<int>) AS ids),
            (path, place) -> IF(
                place = path.reached,
                struct(
                    best[place].start AS reached,
                    concat(IF(best[place].id IS NULL, {byte_ids}, array(best[place].id)), path.ids) AS ids
                ),
                path
            ),
            path -> path.ids
        )
    )"""


def _assemble_token_ids(
    words: EncodedWords,
    index: WordIndex,
    frequent_ids: pa.ListArray,
    rare_ids: pa.ListArray,
) -> pa.ListArray:
    """Concatenate the token ids of each text's words.

    `rare_ids` must have one entry per occurrence of a word missing from `index`, in order of occurrence.
    """
    positions = index.find(words.distinct)
    ids = pa.concat_arrays(
        [
            frequent_ids.take(pa.array(positions, mask=positions < 0)),
            rare_ids.cast(frequent_ids.type),
        ]
    )
    codes = words.codes.copy()
    codes[(positions < 0)[words.codes]] = np.arange(len(positions), len(ids))
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    token_ids, bounds = replace(words, codes=codes).spell(
        ids.flatten().to_numpy(), lengths_to_bounds(lengths)
    )
    return list_array(bounds, token_ids)


def _decode(id_lists: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = utf8_bytes(
        piece_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes))))
    )
    decoded = array_from_bytes(
        data,
        offsets[lengths_to_bounds(pc.list_value_length(id_lists).fill_null(0))],
        pa.large_binary(),
    )
    return pc.if_else(
        id_lists.is_valid(),
        pc.replace_substring_regex(decoded, "^ ", "", max_replacements=1),
        None,
    )


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Compress texts for the rare-word join with Zstandard, which uses a third less disk than the shuffle codec."""
    compressor = ZstdCompressor(level=1)
    for batch in split_batches(batches):
        compressed = map(
            compressor.compress, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        yield {name: batch[name] for name in ROW_KEY} | {
            "size": pc.binary_length(batch["text"]),
            "packed": compressed,
        }


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = ZstdDecompressor()
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy()):
            texts = pa.array(
                map(decompressor.decompress, batch["packed"][row_slice].to_pylist()),
                pa.string(),
            )
            yield batch[row_slice].append_column("text", texts)


def _pretokenize(texts: pa.Array, joined_bytes: np.ndarray) -> EncodedWords:
    """Prepend a space to each non-empty text and split it into words. No token spans a word boundary."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    data, bounds = utf8_bytes(
        pc.if_else(pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " "))
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joined_bytes[encode_byte_pairs(data)]
    is_boundary[bounds] = True
    (offsets,) = is_boundary.nonzero()
    for word_idx in np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES):
        char_starts = offsets[word_idx] + np.flatnonzero(
            data[offsets[word_idx] : offsets[word_idx + 1]] & 0xC0 != 0x80
        )
        is_boundary[
            char_starts[
                np.diff((char_starts - offsets[word_idx]) // MAX_WORD_BYTES, prepend=0)
                > 0
            ]
        ] = True
    (offsets,) = is_boundary.nonzero()
    return EncodedWords.encode(
        array_from_bytes(data, offsets), np.searchsorted(offsets, bounds)
    )
