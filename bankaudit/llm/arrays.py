"""Flat array utilities for text batches. `bounds` always holds each row's start offset, then the final end offset."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the row that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def list_array(bounds: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the bounds of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def array_from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and arbitrary bounds. This is the inverse of `utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def folded_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased, zero-terminated code points of each text, and their bounds.

    Characters whose Unicode category doesn't start with a letter in `categories` are replaced with zero.
    """
    joined = "\0".join([*texts.to_pylist(), ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return _build_case_folding_table(categories).take(points), lengths_to_bounds(
        pc.utf8_length(texts).to_numpy() + 1
    )


@cache
def _build_case_folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in characters
    )
    return np.fromiter(folded, np.uint32, sys.maxunicode + 1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the bounds of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_bounds(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(bounds, words), pa.scalar(" ", words.type))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. `codes` index into `distinct`, so each distinct word is processed once per batch."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, bounds: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds)

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        return cls.encode(*split_words(texts))

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.distinct))

    def select(self, mask: np.ndarray) -> pa.ListArray:
        """Filter each text's words using a boolean mask over `distinct`."""
        indices = np.flatnonzero(mask[self.codes])
        return list_array(
            np.searchsorted(indices, self.bounds),
            self.distinct.take(self.codes[indices]),
        )

    def spell(
        self, values: np.ndarray, value_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word into its dictionary entry's values; return the values and the bounds of each text."""
        lengths = np.diff(value_bounds)[self.codes]
        return (
            values[concat_ranges(value_bounds[self.codes], lengths)],
            lengths_to_bounds(lengths)[self.bounds],
        )


class WordIndex:
    """An exact-match index over a fixed list of distinct words, stored in flat arrays that are cheap to broadcast."""

    def __init__(self, words: pa.Array):
        self._words = words.cast(pa.large_string())
        hashes = hash_strings(words)
        self._order = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._order]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the list, or -1 if it is not found."""
        if not len(self._words):
            return np.full(len(words), -1)
        hashes = hash_strings(words)
        indices = np.empty(len(words), np.int32)
        sort_order = np.argsort(hashes)
        indices[sort_order] = self._order.take(
            np.searchsorted(self._hashes, hashes[sort_order]), mode="clip"
        )
        is_match = pc.equal(self._words.take(indices), words.cast(pa.large_string()))
        return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)
