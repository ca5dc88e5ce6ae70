import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from bankaudit.llm import simhash
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_row_counts,
    components,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    get_min_id,
    split_words,
)
from tests.support import get_final_plan

UINT64_MASK = 2**64 - 1


def compute_reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows_and_groups():
    rows = make_edge_case_documents() + [
        (
            doc_id,
            f"{generate_text(700, doc_id % 3)} {generate_text(doc_id // 4, doc_id)}",
        )
        for doc_id in range(90)
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        components(
            len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ),
    )


def test_near_duplicate_groups_match_brute_force(spark, spread_out, rows_and_groups):
    rows, fingerprints, groups = rows_and_groups
    component_ids = [get_min_id(rows[index][0] for index in group) for group in groups]
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert any(len({fingerprints[index] for index in group}) > 3 for group in groups)
    assert Counter(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in actual
    ) == Counter(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, spread_out, rows_and_groups
):
    rows, _, groups = rows_and_groups
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = Counter(
        (get_min_id(rows[index][0] for index in group),)
        for group in set(map(frozenset, groups))
    )
    assert Counter((row.doc_id,) for row in deduplicated_df.collect()) == expected
    assert (
        get_final_plan(deduplicated_df).split("LocalTableScan")[0].count("Exchange")
        == 1
    )


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_every_difference_at_max_hamming_distance_passes_some_chain(max_bits):
    chains = list(simhash.generate_ring_chains(0, max_bits))
    thresholds = simhash.compute_chain_thresholds(max_bits)
    for bits in combinations(range(64), max_bits):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & mask).bit_count() <= threshold
                for mask, threshold in zip(prefix_masks, thresholds)
            )
            for exact_match_mask, prefix_masks in chains
            if not diff_mask & exact_match_mask
        )


@pytest.mark.parametrize("max_bits", [2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, max_bits):
    rng = random.Random(max_bits)
    flip_masks = [1 << bit for bit in [*range(10), 30, 31, 45, 62]]
    fingerprints = sorted(
        {
            -0x1234_5678_9ABC_DEF0 ^ sum(rng.sample(flip_masks, rng.randint(0, 6)))
            for _ in range(500)
        }
    )
    pairs_df = simhash.find_near_duplicate_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        max_bits,
        bucket_size=8,
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_bits
    ]
    assert collect_row_counts(pairs_df, "a", "b") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
