"""Document fingerprinting with content-defined chunking (based on FastCDC: Xia et al., 2016).

A rolling gear hash of the last 32 bytes selects chunk boundaries, so boundaries move with the content and an
insertion changes only nearby chunks. A strict hash threshold applies to short chunks and a lenient one to long
chunks, which concentrates chunk lengths around the normal size. A fingerprint is the set of a text's chunk hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from bankaudit.llm.arrays import utf8_bytes
from bankaudit.llm.rows import document_id, text_or_empty
from bankaudit.llm.tasks import batch_udf

GEAR = np.array([xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32)
GEAR_WINDOW = 32
LENGTH_MASK = 0xFFFF
"""Each chunk is packed into a long: its byte length in the low 16 bits and its digest in the high 48."""


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk sizes in bytes. `normalisation` is each threshold's bit shift from a cut probability of 1 / `normal`."""

    least: int = GEAR_WINDOW
    normal: int = 64
    most: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if not GEAR_WINDOW <= self.least <= self.normal <= self.most <= LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must rise from at least {GEAR_WINDOW} to at most {LENGTH_MASK} bytes"
            )

    def limits(self) -> tuple[int, int]:
        """Return the strict and lenient thresholds below which a hash ends a chunk.

        The strict threshold applies to chunks shorter than `normal`, and the lenient one to all others.
        """
        base_threshold = (1 << 32) // self.normal
        return (
            base_threshold >> self.normalisation,
            base_threshold << self.normalisation,
        )


DEFAULT_SIZES = ChunkSizes()


def fingerprint_documents(
    docs: DataFrame, sizes: ChunkSizes = DEFAULT_SIZES
) -> DataFrame:
    """Compute each document's `fingerprint`, which is equal for identical texts and empty for null or empty text."""
    return docs.select(
        document_id(),
        compute_chunk_fingerprint(text_or_empty(), sizes).alias("fingerprint"),
    )


def compute_chunk_fingerprint(
    text: Column, sizes: ChunkSizes = DEFAULT_SIZES
) -> Column:
    """Return the sorted, distinct chunk hashes of a text."""

    def hash_chunks(chunks: list[bytes]) -> np.ndarray:
        digests = [
            xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk) for chunk in chunks
        ]
        return np.unique(np.array(digests, np.uint64).view(np.int64))

    def fingerprint_texts(texts: pa.Array) -> list[np.ndarray]:
        return [
            hash_chunks(chunks)
            for chunks in split_into_chunks(texts.fill_null(""), sizes)
        ]

    return batch_udf(fingerprint_texts, "array<long>", size=1 << 17)(text)


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of the `query` fingerprint's bytes that are in chunks shared with `reference`.

    An empty fingerprint is contained only in another empty fingerprint.
    """

    def count_bytes(chunks: Column) -> Column:
        return F.aggregate(
            chunks,
            F.lit(0).cast("long"),
            lambda total, chunk: total + chunk.bitwiseAND(LENGTH_MASK),
        )

    shared_fraction = F.try_divide(
        count_bytes(F.array_intersect(query, reference)), count_bytes(query)
    )
    return F.coalesce(shared_fraction, (F.array_size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def split_into_chunks(
    texts: pa.Array, sizes: ChunkSizes = DEFAULT_SIZES
) -> Iterator[list[bytes]]:
    """Yield each text's chunks. The minimum chunk size covers the hash window, so all texts can be hashed together."""
    data, bounds = utf8_bytes(texts)
    hashes = _compute_gear_hashes(data)
    strict_cuts, lenient_cuts = (
        b"\0" + (hashes < threshold).tobytes() for threshold in sizes.limits()
    )
    content = data.tobytes()
    min_size = sizes.least
    normal_size = sizes.normal
    max_size = sizes.most
    for start, end in pairwise(bounds.tolist()):
        chunks = []
        while start < end:
            cut_point = strict_cuts.find(1, start + min_size, start + normal_size)
            if cut_point < 0:
                cut_point = lenient_cuts.find(1, start + normal_size, start + max_size)
            if cut_point < 0:
                cut_point = start + max_size
            chunks.append(content[start : min(cut_point, end)])
            start = cut_point
        yield chunks


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash h = (h << 1) + GEAR[byte] at every byte. Each iteration doubles the window size."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
