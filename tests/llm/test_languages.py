import random

import numpy as np
import pytest

from bankaudit.llm import languages
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_documents

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi nu ter an",
    "bb": "sch ung ei ber ter ö",
    "cc": "eau oi ment que an é",
}


def generate_language_text(lang, num_words, seed=0):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def train_language_profiles(spark, rows):
    return languages.learn_profiles(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_language_text(lang, 200, n))
        for lang, count in zip(SYLLABLES, (30, 5, 2))
        for n in range(1, count)
    ]
    return train_language_profiles(
        spark, [*rows, (None, "unlabelled"), ("aa", None), ("dd", "123")]
    )


def test_detects_only_the_correct_language_for_unseen_texts(spark, profiles):
    labels = list(SYLLABLES) * 20
    rows = [
        (n, f"{generate_language_text(lang, 6 + 9 * n, -n).upper()} 42 xyzzy")
        for n, lang in enumerate(labels)
    ]
    predictions = sorted(
        languages.identify_languages(documents(spark, rows), profiles).collect()
    )
    assert profiles.languages == tuple(SYLLABLES)
    assert [(row.lang_pred, len(row.languages)) for row in predictions] == [
        (lang, 1) for lang in labels
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_estimates_language_proportions_for_mixed_text(spark, profiles):
    text_by_lang = {
        "bb": generate_language_text("bb", 150),
        "cc": generate_language_text("cc", 450),
    }
    (prediction,) = languages.identify_languages(
        documents(spark, [(1, " ".join(text_by_lang.values()))]), profiles
    ).collect()
    expected = {
        lang: len(text) / sum(map(len, text_by_lang.values()))
        for lang, text in text_by_lang.items()
    }
    assert dict(prediction.languages) == pytest.approx(expected, abs=0.02)
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(expected["cc"], abs=0.02),
    )


def test_mixture_weights_maximise_penalised_likelihood():
    likelihoods = np.array(
        [[1.0] * 70 + [0.05] * 30, [0.1] * 70 + [1.0] * 30], np.float32
    )
    grid = np.linspace(0, 1, 1001)
    best_weight = grid[
        np.log(np.stack([grid, 1 - grid], 1) @ likelihoods).sum(axis=1).argmax()
    ]
    weights = languages.select_mixture(likelihoods, np.array([0, 100]), 5)
    assert weights[:, 0] == pytest.approx([best_weight, 1 - best_weight], abs=2e-3)
    assert languages.select_mixture(likelihoods, np.array([0, 100]), 100)[
        :, 0
    ].tolist() == [1, 0]


def test_edge_cases_are_undetermined_only_when_text_has_no_letters(spark, profiles):
    rows = [*make_edge_case_documents(), (1, "12 + 3 = 15 ² 😀")]
    predictions = languages.identify_languages(
        documents(spark, rows), profiles
    ).collect()
    for (_, text), row in zip(rows, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0, [])


def test_ties_are_broken_alphabetically(spark):
    identical_profiles = train_language_profiles(
        spark, [("zz", "same words"), ("yy", "same words")]
    )
    (prediction,) = languages.identify_languages(
        documents(spark, [(1, "words")]), identical_profiles
    ).collect()
    assert (prediction.lang_pred, prediction.score) == ("yy", 0.5)


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, profiles):
    docs = documents(
        spark,
        [
            (1, generate_language_text("aa", 20)),
            (2, generate_language_text("bb", 20)),
            (3, None),
            (4, "404"),
            (5, "漢字"),
        ],
    )
    assert (
        languages.filter_by_language(docs, profiles).collect()
        == docs.filter("doc_id <= 2").collect()
    )
    assert list(
        collect_row_counts(
            languages.filter_by_language(docs, profiles, languages=["bb"]), "doc_id"
        )
    ) == [(2,)]


def test_empty_training_set_and_empty_input(spark, profiles):
    predictions_df = languages.identify_languages(
        documents(spark, [(1, "words")]), train_language_profiles(spark, [])
    )
    assert predictions_df.collect() == [(1, "und", 0, [])]
    assert languages.identify_languages(documents(spark, []), profiles).collect() == []
