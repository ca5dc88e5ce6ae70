import random
from collections import Counter

import numpy as np
import pytest

from bankaudit.llm.arrays import lengths_to_bounds
from bankaudit.llm.fm_index import FMIndex, WaveletTree
from bankaudit.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import get_final_plan


def assert_equals_brute_force(result_df, rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = frozenset(
            pos for start in starts for pos in range(start, start + window)
        )
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            removed_positions,
            remaining_text,
        ] += 1
    assert expected == Counter(
        (
            doc_id,
            n_words,
            n_removed,
            frozenset(pos for span in removed_spans for pos in range(*span)),
            text,
        )
        for doc_id, n_words, n_removed, removed_spans, text in result_df.collect()
    )


def test_wavelet_tree_ranks_all_symbols_with_size_near_entropy():
    counts = np.maximum(20_000 // np.arange(1, 301) ** 2, 1)
    sequence = np.random.default_rng(0).permutation(np.repeat(np.arange(300), counts))
    tree = WaveletTree(sequence)
    symbols = np.arange(900) % 300
    positions = np.linspace(0, len(sequence), 900).astype(int)
    expected = [
        (sequence < symbol).sum() + (sequence[:end] == symbol).sum()
        for symbol, end in zip(symbols, positions)
    ]
    assert tree.sorted_positions(symbols, positions).tolist() == expected
    assert (
        8 * tree.bit_vector_bytes()
        < 1.55 * (counts * (np.log2(len(sequence) / counts) + 1)).sum()
    )


@pytest.mark.parametrize("seed", range(8))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    alphabet = "abcde"[: 1 + seed % 5]
    passages = [
        alphabet,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(25)),
    ]
    duplicate_mask = np.array([rng.random() < 0.2 for _ in passages])
    query_texts = [*passages, "".join(rng.choices(alphabet, k=60))]
    substring_counts = Counter()
    for passage, is_duplicate in zip(passages, duplicate_mask):
        substring_counts.update(
            [
                passage[start:end]
                for end in range(len(passage) + 1)
                for start in range(end)
            ]
            * (1 + is_duplicate)
        )

    def encode_texts(texts):
        return np.array(
            [alphabet.index(letter) for letter in "".join(texts)]
        ), lengths_to_bounds([len(text) for text in texts])

    index = FMIndex(*encode_texts(passages), duplicate_mask)
    for min_count in (1, 2):
        assert index.matching_statistics(
            *encode_texts(query_texts), min_count
        ).tolist() == [
            sum(
                substring_counts[text[start : end + 1]] >= min_count
                for end in range(start, len(text))
            )
            for text in query_texts
            for start in range(len(text))
        ]


@pytest.mark.parametrize("crowd", [1000, 2])
def test_substring_removal_matches_brute_force(spark, spread_out, crowd):
    rows = [
        *make_edge_case_documents(),
        *(
            (
                n,
                f"{generate_text(n % 40, n)}\n{generate_text(30 + n // 4, n // 4 * 1000)}\t{generate_text(n % 7, -n)}",
            )
            for n in range(1, 80)
        ),
        *(
            (
                100 + n,
                f"{generate_text(40, n + 100)} {generate_text(70, 'popular')} {generate_text(40, n + 200)}",
            )
            for n in range(30)
        ),
        *((200 + n, f"again{n} " * n) for n in (34, 35, 36, 500)),
        (800, "tick tock " * 18 + "tick"),
        (
            801,
            f"{generate_text(35, 'inner')} between {generate_text(35, 'inner')} {generate_text(35, 'inner').upper()}",
        ),
    ]
    assert_equals_brute_force(
        remove_repeated_substrings(documents(spark, rows), crowd=crowd), rows, 35
    )


@pytest.mark.parametrize("window", [1, 12])
def test_handles_two_word_vocabulary_where_every_anchor_is_a_hot_key(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 80))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(
        remove_repeated_substrings(documents(spark, rows), window, crowd=4),
        rows,
        window,
    )


def test_handles_multiple_shards_per_task_and_shuffles_text_once(spark):
    rows = [
        (doc_id, generate_text(150_000, "shared") + generate_text(50, doc_id))
        for doc_id in range(2)
    ]
    result_df = remove_repeated_substrings(documents(spark, rows))
    assert_equals_brute_force(result_df, rows, 35)
    assert "ReusedExchange" in get_final_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
