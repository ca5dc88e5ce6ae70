"""Near-duplicate detection with SimHash, generating candidates by the pigeonring principle (Qin and Xiao, 2018).

A fingerprint's bits are split into a ring of m segments. If two fingerprints differ in at most k bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * k / m bits. Only a few sets
of segments can contain such a chain's differences, and the remaining segments are equal, so they serve as a join key.
Pairs that share a key must meet all of its chain's thresholds before their full Hamming distance is checked.

Buckets skewed by many near duplicates are never compared pairwise. Instead they are split recursively: the bits
outside the key form a smaller ring, to which the same principle applies. No matching pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bankaudit.llm.arrays import (
    lengths_to_bounds,
    join_words,
    parent_row_indices,
    concat_ranges,
    split_words,
)
from bankaudit.llm.rows import (
    ROW_KEY,
    nest_with_row_key,
    row_key,
    unnest_documents,
    text_or_empty,
    with_component_ids,
)
from bankaudit.llm.tasks import batch_udf
from bankaudit.operators.frames import create_local_df, union_all
from bankaudit.operators.joins import join_parent
from bankaudit.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
EQUAL_SEGMENTS = 3
"""Number of ring segments in excess of the maximum Hamming distance. A distance of 2 gives ten keys of about 38 bits."""

_ALL_BITS = (1 << 64) - 1
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of a non-null text as the bitwise majority vote of its shingle hashes.

    A-Z is lowercased, and a shingle is `shingle_words` words joined by spaces, or all words if there are fewer.
    Ties resolve to 0, and a text with no words has fingerprint 0.
    """

    def fingerprint_texts(texts: pa.Array) -> np.ndarray:
        hashes, counts = _hash_shingles(texts, shingle_words)
        bin_offsets = parent_row_indices(lengths_to_bounds(counts)) * 256
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in hashes.view("8u1").T
        )
        votes = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        return np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")

    return batch_udf(fingerprint_texts, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest ID in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other text. Null IDs sort last.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_bits
    )
    labels = groups.selectExpr(
        "node AS fingerprint", "component_id.doc_id AS component_id"
    )
    return join_parent(fingerprints.drop("row_hash"), labels, "fingerprint", "inner")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, exactly once even if that row is duplicated."""
    _, groups = _compute_fingerprints_and_groups(docs, shingle_words, max_bits)
    canonical_keys = groups.filter("first_id = component_id").select(
        "first_id.doc_id", "first_id.row_hash"
    )
    # Filling null keys allows a plain equi-join, which reuses the shuffle from dropDuplicates.
    deduplicated = nest_with_row_key(docs).fillna(0, "doc_id").dropDuplicates(ROW_KEY)
    return unnest_documents(
        deduplicated.join(canonical_keys.fillna(0, "doc_id"), ROW_KEY, "left_semi")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = 128,
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_bits`.

    Buckets larger than `bucket_size` are split again. This limits the work per task and doesn't affect the result.
    """
    if not 0 <= max_bits <= 64 - EQUAL_SEGMENTS:
        raise ValueError(
            f"Fingerprints of 64 bits can't be searched at a distance of {max_bits}"
        )
    is_oversized = F.col("count") > max(bucket_size, 2**max_bits)
    members, fixed_masks, pair_dfs = (
        fingerprints.selectExpr("fingerprint", "0L AS fixed"),
        [0],
        [],
    )
    while fixed_masks:
        chain_specs = [
            (mask, *chain)
            for mask in fixed_masks
            for chain in generate_ring_chains(mask, max_bits)
        ]
        chain_rows = [(chain_id, *chain) for chain_id, chain in enumerate(chain_specs)]
        chains = create_local_df(
            members.sparkSession,
            chain_rows,
            "chain int, fixed long, equal long, prefixes array<long>",
        )
        bucketed = members.join(chains, "fixed").selectExpr(
            "fingerprint", "fingerprint & equal AS key", "chain"
        )
        buckets = materialize(
            bucketed.groupBy("key", "chain").count().filter("count > 1"), "buckets"
        )
        small_bucket_rows = join_parent(
            bucketed, buckets.filter(~is_oversized), ["key", "chain"], "left_semi"
        )
        pair_dfs.append(
            _find_pairs_within_thresholds(small_bucket_rows, chains, max_bits)
        )

        oversized = (
            buckets.filter(is_oversized)
            .join(chains, "chain")
            .selectExpr("key", "chain", "equal AS fixed")
        )
        fixed_masks = [
            row.fixed for row in oversized.select("fixed").distinct().collect()
        ]
        if fixed_masks:
            members = join_parent(
                bucketed, oversized, ["key", "chain"], "inner"
            ).select("fingerprint", "fixed")
            members = materialize(members.distinct(), "crowded")
    return union_all(pair_dfs).distinct()


def generate_ring_chains(
    fixed_mask: int, max_bits: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield every way two fingerprints that match on the `fixed_mask` bits can meet a chain's thresholds.

    Each item holds the mask of the bits that must be equal and the prefix masks of the chain's first 1, 2, ... segments.
    """
    num_segments = max_bits + EQUAL_SEGMENTS
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    ring = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // num_segments : len(free_bits)
                * (i + 1)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    thresholds = compute_chain_thresholds(max_bits)
    for differing in combinations(range(num_segments), max_bits):
        if all(distance <= thresholds[i] for distance, i in enumerate(differing, 1)):
            for start in range(num_segments):
                chain = ring[start:] + ring[:start]
                equal_mask = _ALL_BITS - sum(chain[i] for i in differing)
                yield _to_signed_int64(equal_mask), [
                    _to_signed_int64(prefix) for prefix in accumulate(chain)
                ]


def compute_chain_thresholds(max_bits: int) -> list[int]:
    """Return the maximum Hamming distance allowed in a chain's first 1, 2, ... segments."""
    num_segments = max_bits + EQUAL_SEGMENTS
    return [length * max_bits // num_segments for length in range(1, num_segments + 1)]


def _find_pairs_within_thresholds(
    bucketed: DataFrame, chains: DataFrame, max_bits: int
) -> DataFrame:
    *thresholds, _ = compute_chain_thresholds(max_bits)
    checks = [
        f"bit_count((a ^ b) & prefixes[{i}]) <= {threshold}"
        for i, threshold in enumerate(thresholds)
        if threshold
    ]
    predicate = " AND ".join(["a < b", *checks, f"bit_count(a ^ b) <= {max_bits}"])
    return (
        bucketed.groupBy("key", "chain")
        .agg(F.collect_list("fingerprint").alias("members"))
        .join(chains, "chain")
        .selectExpr("explode(members) AS a", "members", "prefixes")
        .selectExpr("a", f"explode(filter(members, b -> {predicate})) AS b")
    )


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprints and their connected components. Documents with equal fingerprints share one graph node."""
    fingerprints = materialize(
        docs.select(
            *row_key(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
        ),
        "prints",
    )
    first_id = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)).alias(
        "first_id"
    )
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(first_id), "nodes"
    )
    return fingerprints, with_component_ids(
        nodes,
        find_near_duplicate_pairs(nodes.selectExpr("node AS fingerprint"), max_bits),
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words, bounds = split_words(pc.ascii_lower(texts))
    joined = join_words(words, np.array([0, len(words)]))[0].as_buffer().to_pybytes()
    word_offsets = lengths_to_bounds(pc.binary_length(words).to_numpy() + 1)
    text_lengths = np.diff(bounds)
    widths = np.minimum(text_lengths, shingle_words)
    counts = np.where(text_lengths > 0, text_lengths - widths + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    spans = map(
        slice,
        word_offsets[starts].data,
        (word_offsets[starts + np.repeat(widths, counts)] - 1).data,
    )
    hashes = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
