"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed character n-grams. A document is modelled as a mixture: it is split into
short segments, each drawn from one language, and expectation-maximisation estimates the proportions. Languages are
then selected greedily by descending proportion, each only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.llm.arrays import (
    lengths_to_bounds,
    folded_code_points,
    list_array,
    parent_row_indices,
    concat_ranges,
)
from bankaudit.llm.rows import document_id, text_or_empty
from bankaudit.llm.tasks import batch_udf, split_batches, map_batches

UNDETERMINED = "und"
NGRAM_ORDERS = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 256
"""Together with `BUCKET_BITS`, this caps the model at 128 MB regardless of corpus size."""

SEGMENT_CHARACTERS = 24
SEGMENT_EVIDENCE = 10.0
"""Cap on a segment's log-likelihood ratio, in nats, so that an isolated name or code can't add a language."""

EM_STEPS = 12
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

_NUM_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """`log_probs[language, bucket]` is the log probability of the n-grams that hash to the bucket."""

    languages: tuple[str, ...]
    log_probs: np.ndarray


def learn_profiles(docs: DataFrame, smoothing: float = 0.02) -> LanguageProfiles:
    """Fit n-gram profiles on all documents with a non-null `lang` and at least one letter.

    `smoothing` is the probability mass spread uniformly over all n-grams. It is the same for every language, so that
    unseen n-grams don't favour low-resource languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals: dict[str, np.ndarray] = {}
        for batch in split_batches(batches):
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(labels):
                letters, _ = _extract_letter_runs(batch["text"].filter(labels == lang))
                batch_counts = np.bincount(
                    np.concatenate(list(_ngram_buckets(letters))),
                    minlength=_NUM_BUCKETS,
                )
                totals[lang] = totals.get(lang, 0) + batch_counts
                _validate_language_count(len(totals))
        for lang, total in totals.items():
            (buckets,) = total.nonzero()
            yield {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": total[buckets],
            }

    labelled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    counts_by_lang = (
        map_batches(labelled_df, count_ngrams, "lang string, bucket int, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("ngrams"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    _validate_language_count(len(counts_by_lang))
    probs = np.zeros((len(counts_by_lang), _NUM_BUCKETS), np.float32)
    for lang_probs, ngrams in zip(probs, counts_by_lang["ngrams"]):
        buckets, counts = (column.to_numpy() for column in ngrams.values.flatten())
        lang_probs[buckets] = counts / counts.sum(dtype=np.float64)
    return LanguageProfiles(
        tuple(counts_by_lang["lang"].to_pylist()),
        np.log((1 - smoothing) * probs + smoothing / _NUM_BUCKETS),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = SEGMENT_EVIDENCE
) -> DataFrame:
    """Predict each document's main language (`lang_pred`), its `score`, and all its `languages` with their shares.

    The score is the main language's share times its posterior probability. Predictions use only the text, and ties
    go to the language that sorts first. Null text and text without letters get `und`, a score of 0 and no
    languages, as does all text if the profiles are empty. Each additional language must improve the log-likelihood
    by `penalty` nats plus the Bayesian information criterion (BIC) penalty for its proportion.
    """
    return docs.select(
        document_id(), _build_prediction_column(docs, profiles, penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.4,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep documents whose main language is identified with at least `min_score` and is in `languages`, if given."""
    allowed_langs = [
        lang for lang in languages or profiles.languages if lang != UNDETERMINED
    ]
    scored_df = docs.select(
        F.struct("*").alias("doc"),
        _build_prediction_column(docs, profiles, SEGMENT_EVIDENCE).alias("found"),
    )
    return scored_df.filter(
        F.col("found.lang_pred").isin(allowed_langs)
        & (F.col("found.score") >= min_score)
    ).select("doc.*")


def select_mixture(
    likelihoods: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate `shares[language, document]` from `likelihoods[language, segment]`. Unselected languages get zero."""
    sizes = np.diff(bounds)
    doc_indices = np.arange(len(sizes))
    initial_shares, _ = _fit_mixture(
        likelihoods, bounds, np.ones((len(likelihoods), len(sizes)), bool)
    )
    total_penalty = penalty + 0.5 * np.log(sizes)
    shares = np.zeros_like(initial_shares)
    best_loglik = np.full(len(sizes), -np.inf)
    for candidate in np.argsort(-initial_shares, axis=0, kind="stable"):
        (active,) = (
            np.isinf(best_loglik)
            | (initial_shares[candidate, doc_indices] * sizes >= 0.5)
        ).nonzero()
        if not len(active):
            break
        allowed = shares > 0
        allowed[candidate, doc_indices] = True
        active_likelihoods = likelihoods.take(
            concat_ranges(bounds[active], sizes[active]), axis=1
        )
        trial_shares, loglik = _fit_mixture(
            active_likelihoods, lengths_to_bounds(sizes[active]), allowed[:, active]
        )
        improved = loglik - total_penalty[active] > best_loglik[active]
        shares[:, active[improved]], best_loglik[active[improved]] = (
            trial_shares[:, improved],
            loglik[improved],
        )
    return shares


def _fit_mixture(
    likelihoods: np.ndarray, bounds: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the shares of each document's allowed languages by EM and return them with their log-likelihood."""
    sizes = np.diff(bounds)
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(EM_STEPS if allowed.sum() > len(sizes) else 0):
        responsibilities = likelihoods * np.repeat(shares, sizes, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
        shares = np.add.reduceat(responsibilities, bounds[:-1], axis=1) / sizes.astype(
            np.float32
        )
        shares[shares < 1e-12] = 0
    mixture_likelihoods = (likelihoods * np.repeat(shares, sizes, axis=1)).sum(
        axis=0, dtype=np.float64
    )
    return shares, np.add.reduceat(np.log(mixture_likelihoods), bounds[:-1])


def _build_prediction_column(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float
) -> Column:
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_language(texts: pa.Array) -> pa.Array:
        return _predict(texts, profiles_bc.value, penalty)

    return batch_udf(predict_language, PREDICTION_SCHEMA, size=1 << 18)(text_or_empty())


def _predict(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(profiles.languages)))
    main_lang = np.full(len(texts), len(profiles.languages))
    score = np.zeros(len(texts))
    letters, letter_bounds = _extract_letter_runs(texts)
    if profiles.languages and len(letters):
        (nonempty_rows,) = np.diff(letter_bounds).nonzero()
        logliks, bounds = _segment_log_likelihoods(
            letters, np.unique(letter_bounds), profiles
        )
        mixture = select_mixture(np.exp(logliks), bounds, penalty)
        shares[nonempty_rows], main_lang[nonempty_rows] = mixture.T, mixture.argmax(
            axis=0
        )
        score[nonempty_rows] = mixture.max(axis=0) * _main_language_posterior(
            logliks, bounds, mixture
        )
    rows, languages = shares.nonzero()
    lang_structs = pa.StructArray.from_arrays(
        [labels.take(languages), shares[rows, languages]], ["lang", "share"]
    )
    lang_lists = list_array(
        lengths_to_bounds(np.count_nonzero(shares, axis=1)), lang_structs
    )
    return pa.StructArray.from_arrays(
        [labels.take(main_lang), score.clip(0, 1), lang_lists],
        ["lang_pred", "score", "languages"],
    )


def _main_language_posterior(
    logliks: np.ndarray, bounds: np.ndarray, mixture: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each document's main language, given the segments attributed to it."""
    main_lang = mixture.argmax(axis=0)
    doc_indices = parent_row_indices(bounds)
    joint = np.exp(logliks) * mixture[:, doc_indices]
    responsibilities = joint[
        main_lang[doc_indices], np.arange(len(doc_indices))
    ] / joint.sum(axis=0)
    totals = np.add.reduceat(
        logliks * responsibilities, bounds[:-1], axis=1, dtype=np.float64
    )
    odds = np.exp(totals - totals.max(axis=0))
    return odds[main_lang, np.arange(len(main_lang))] / odds.sum(axis=0)


def _segment_log_likelihoods(
    letters: np.ndarray, bounds: np.ndarray, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's clipped log-likelihoods relative to its best language, and segment bounds per text."""
    lengths = np.diff(bounds)
    counts = np.maximum(lengths // SEGMENT_CHARACTERS, 1)
    doc_indices = parent_row_indices(lengths_to_bounds(counts))
    starts = (
        bounds[doc_indices]
        + concat_ranges(np.zeros_like(counts), counts)
        * lengths[doc_indices]
        // counts[doc_indices]
    )
    logliks = np.zeros((len(profiles.languages), len(starts)), np.float32)
    for buckets in _ngram_buckets(letters):
        for total, log_probs in zip(logliks, profiles.log_probs):
            total += np.add.reduceat(log_probs.take(buckets), starts)
    # All n-gram orders cover the same characters, so average them instead of treating them as independent.
    logliks /= NGRAM_ORDERS
    return np.maximum(
        logliks - logliks.max(axis=0), -SEGMENT_EVIDENCE
    ), lengths_to_bounds(counts)


def _extract_letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of letters as zero-terminated code point sequences, and their bounds per text."""
    code_points, bounds = folded_code_points(texts, "L")
    (keep_indices,) = ((code_points != 0) | (np.roll(code_points, 1) != 0)).nonzero()
    return code_points[keep_indices], np.searchsorted(keep_indices, bounds)


def _ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each position, truncated at the word start."""
    inside_word = np.roll(letters, 1) != 0
    hashes = np.zeros_like(letters)
    for order in range(1, NGRAM_ORDERS + 1):
        hashes = (
            np.roll(hashes, 1) * inside_word + letters + np.uint32(order << 24)
        ) * _HASH_MULTIPLIER
        yield (hashes >> (32 - BUCKET_BITS)).astype(np.intp)


def _validate_language_count(languages: int) -> None:
    if languages > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, too many to be language labels"
        )
