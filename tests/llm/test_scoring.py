import random
from collections import Counter
from dataclasses import replace
from math import log10
from zlib import crc32

import numpy as np
import pytest

from bankaudit.llm import scoring
from bankaudit.llm.log_bilinear import LogBilinearModel
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
)

SMALL_MODEL_SETTINGS = scoring.ModelSettings(
    own_symbols=20, classes=7, broadcast_words=200
)


@pytest.fixture
def network():
    untrained = LogBilinearModel.untrained(
        np.arange(1, 7) / 21, context=2, width=3, seed=0
    )
    return replace(
        untrained, state=np.random.default_rng(1).normal(0, 0.5, untrained.state.shape)
    )


def test_nce_gradient_matches_finite_differences(network):
    symbols = np.array([3, 1, 4, 1, 5, 0])
    noise = np.array([[2, 1, 1], [0, 5, 3]])
    contexts = network.contexts(symbols, np.array([0, 4, 6]))
    assert contexts.tolist() == [[6, 6], [3, 6], [1, 3], [4, 1], [6, 6], [5, 6]]

    def nce_objective(delta):
        logits = replace(network, state=network.state + delta).scores(
            contexts
        ) - np.log(3 * network.frequencies)
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 3, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[np.arange(6), symbols]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    numeric_gradient = [
        (nce_objective(step) - nce_objective(-step)) / 2e-6
        for step in 1e-6 * np.eye(network.state.shape[1])
    ]
    assert network.gradient(contexts, symbols, noise) == pytest.approx(
        numeric_gradient, abs=1e-5
    )


def test_probabilities_sum_to_one(network):
    assert np.exp(
        network.log_probabilities(np.tile([2, 6], (6, 1)), np.arange(6))
    ).sum() == pytest.approx(1)


def test_base_and_model_scores_match_per_token_sums(spark, spread_out):
    training_rows = make_edge_case_documents()
    rows = [*training_rows, (1, f"never seen {generate_text(30, 1).upper()}")]
    model = scoring.train_model(documents(spark, training_rows), SMALL_MODEL_SETTINGS)
    word_counts = Counter(
        word for _, text in training_rows for word in split_words(lower_ascii(text))
    )
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:20]

    def encode_word(word):
        return (
            8 + top_words.index(word)
            if word in top_words
            else 1 + crc32(word[-3:].encode()) % 7
        )

    symbol_counts = Counter(range(1, 8))
    for word, count in word_counts.items():
        symbol_counts[encode_word(word)] += count + 1
    total_tokens = word_counts.total() + len(training_rows)
    expected = []
    for _, text in rows:
        words = split_words(lower_ascii(text))
        token_counts = [*(word_counts[word] for word in words), len(training_rows)]
        symbols = np.array([*map(encode_word, words), scoring.END])
        log_probs = model.network.log_probabilities(
            model.network.contexts(symbols, np.array([0, len(symbols)])), symbols
        )
        score = log_probs.sum() / np.log(10) + sum(
            log10((word_counts[word] + 1) / symbol_counts[encode_word(word)])
            for word in words
        )
        base_score = sum(
            log10((count + 1) / (total_tokens + len(word_counts) + 2))
            for count in token_counts
        )
        expected.append(
            (len(token_counts), sum(map(bool, token_counts)), base_score, score)
        )
    actual = scoring.score_documents(documents(spark, rows), model).collect()
    assert model.tokens == total_tokens
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected_single_precision = pytest.approx(
        np.array(sorted(expected)), rel=1e-6, abs=1e-6
    )
    assert np.array(sorted(row[1:] for row in actual)) == expected_single_precision


def test_learned_word_order_generalizes_to_held_out_documents(spark):
    def generate_random_walk(seed):
        steps = random.Random(seed).choices([1, 2], k=400)
        return [f"w{(seed + offset) % 18}" for offset in np.cumsum(steps)]

    model = scoring.train_model(
        documents(spark, [(n, " ".join(generate_random_walk(n))) for n in range(600)]),
        SMALL_MODEL_SETTINGS,
    )
    held_out_words = generate_random_walk(1000)
    rows = [
        (1, " ".join(held_out_words)),
        (2, " ".join(random.Random(0).sample(held_out_words, 400))),
    ]
    ordered, shuffled = sorted(
        scoring.score_documents(documents(spark, rows), model).collect()
    )
    assert 10 ** (-ordered.score / ordered.n_tokens) < 2.5
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)


def test_training_and_scoring_handle_empty_input(spark):
    model = scoring.train_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    (actual,) = scoring.score_documents(
        documents(spark, [(1, "two words")]), model
    ).collect()
    assert tuple(actual) == (1, 3, 0, 0, pytest.approx(3 * log10(1 / 8)))
    assert scoring.score_documents(documents(spark, []), model).collect() == []
