"""Pack tokenised documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g free tokens. Each piece is placed to minimise the sum of all N(g)².
This keeps gaps of every size available, so later pieces tend to find an exact fit. Pieces are hash-partitioned
into shards, and each shard is packed in a single pass in descending order of length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain, islice
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankaudit.llm.arrays import (
    EncodedWords,
    lengths_to_bounds,
    array_from_bytes,
    parent_row_indices,
    concat_ranges,
    utf8_bytes,
)
from bankaudit.llm.rows import select_texts, resolve_tokenizer_path
from bankaudit.llm.tasks import split_batches, map_batches

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
DOCUMENTS_PER_SHARD = 16_384
"""Each shard wastes about one sequence, so this size limits unused capacity to a few hundredths of a percent."""

_SEQUENCES_PER_SHARD = 1 << 32


class WordTokenizer:
    """Caching wrapper for a `tokenizers` model that drops whitespace, so words can be tokenised independently.

    Each distinct word in a batch is tokenised once, and each worker caches the first `CACHED_WORDS` words it sees.
    If the tokenizer is also case-insensitive and splits off punctuation, "Word," and "word" share a cache entry.
    """

    CACHED_WORDS = 1 << 19
    LONGEST_CACHED = 64

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[str, bytes] = {}
        probe = " One\ttwo,\n\nThree.  4 "
        raw_ids, normalized_ids = self._tokenize(
            [probe, _normalize_texts(pa.array([probe]))[0].as_py()]
        )
        if b"".join(self._tokenize(probe.split())) != raw_ids:
            raise ValueError(
                f"{path} gives ids to white space, so its texts can't be tokenised word by word"
            )
        self._may_simplify = normalized_ids == raw_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the boundary offsets of each text."""
        words = EncodedWords.of(
            _normalize_texts(texts) if self._may_simplify else texts
        )
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        encoded = list(map(self._cache.get, distinct))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._tokenize(distinct[cache_misses].tolist())
        ):
            encoded[i] = ids
        cacheable = (
            (distinct[i], encoded[i])
            for i in cache_misses
            if len(distinct[i]) <= self.LONGEST_CACHED
        )
        self._cache.update(islice(cacheable, self.CACHED_WORDS - len(self._cache)))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        return words.spell(
            np.frombuffer(b"".join(encoded), np.uint32).astype("<u4"),
            lengths_to_bounds(lengths),
        )

    def _tokenize(self, words: list[str]) -> Iterator[bytes]:
        batches = (words[start : start + 4096] for start in range(0, len(words), 4096))
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return (
            array("I", encoding.ids).tobytes()
            for encoding in chain.from_iterable(encodings)
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the result into pieces if it exceeds `capacity` tokens.

    Each row has the `piece` index, its `start` offset in the document, its `length`, and its `ids` as little-endian
    unsigned 32-bit integers. A null or empty text produces a single piece containing only `end_id`.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        WordTokenizer(tokenizer_path or resolve_tokenizer_path(TOKENIZER_FILE))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Each task has one core. By default the tokenizer starts a thread per host core, each with its own memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in split_batches(batches):
            ids, bounds = tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // capacity)
            rows = parent_row_indices(lengths_to_bounds(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[rows] - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": array_from_bytes(
                    ids, 4 * lengths_to_bounds(lengths), pa.large_binary()
                ),
            }

    return map_batches(
        select_texts(docs),
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def compute_shard_count(docs: DataFrame) -> int:
    return max(1, ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting any such existing columns.

    Only `length` (1 to `capacity`) is required, but all columns are shuffled: drop `ids` first if you only need the
    packing plan. Pieces are sharded by a hash of all columns, so `doc_id` spreads duplicate texts evenly.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current_shard, packer = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_numpy().tolist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity, shard * _SEQUENCES_PER_SHARD)
                placements.append(packer.place(length))
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield {
                "piece": batch["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    # The partition id depends only on the row's values, so partitioning is deterministic across task retries.
    shard_col = (
        F.pmod(F.xxhash64("piece"), F.lit(num_shards)).cast("int").alias("shard")
    )
    sharded = (
        pieces.select(F.struct("*").alias("piece"), "length")
        .select("*", shard_col)
        .repartitionById(num_shards, "shard")
    )
    schema = f"piece struct<{pieces.schema.toNullable().toDDL()}>, sequence_id long, offset long"
    packed = map_batches(
        sharded.sortWithinPartitions("shard", F.desc("length"), F.hash("piece")),
        assign_sequences,
        schema,
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids` and the start `offsets` of its pieces, for attention masking."""
    pieces = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return pieces.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


class SumOfSquaresPacker:
    """Online bin packer that indexes open sequences by their gap (the number of free tokens).

    A new sequence is opened only if no open one fits the piece. Ties are broken by the smallest remaining gap.
    """

    _NO_SUCH_GAP = 1 << 60
    _NEW_SEQUENCE = 1 << 59

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters a gap bucket, indexed by gap size.
        self._leaving = np.array([self._NO_SUCH_GAP] * capacity + [self._NEW_SEQUENCE])
        self._entering = np.array([0] + [1] * capacity)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and offset."""
        if length is None or not 1 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens can't go into sequences of {self._capacity}"
            )
        remaining_gap = int(
            (self._leaving[length:] + self._entering[:-length]).argmin()
        )
        gap = remaining_gap + length
        if gap == self._capacity:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        else:
            sequence_id = self._with_gap[gap].pop()
            self._recount(gap)
        if remaining_gap:
            self._with_gap[remaining_gap].append(sequence_id)
            self._recount(remaining_gap)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else self._NO_SUCH_GAP
        self._entering[gap] = 1 + 2 * count


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals before a letter; split off word-final "." or "," after one (ASCII only)."""
    data, bounds = utf8_bytes(texts)
    is_letter = (data | 32) - ord("a") < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    not_boundary = np.ones(len(data) + 1, bool)
    not_boundary[bounds] = False
    is_interior = not_boundary[1:-2] & not_boundary[2:-1]
    is_punct = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
    punct_indices = 1 + np.flatnonzero(
        is_interior & is_letter[:-2] & is_punct & is_space[2:]
    )
    lowercased = data.copy()
    lowercased[1:-1] |= (
        is_interior & is_space[:-2] & is_letter[1:-1] & is_letter[2:]
    ) * np.uint8(32)
    return array_from_bytes(
        np.insert(lowercased, punct_indices, ord(" ")),
        bounds + np.searchsorted(punct_indices, bounds),
    )
