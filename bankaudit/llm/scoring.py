"""Score documents with a neural language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each document. The network
predicts symbols: one for the end token, one for each of the most frequent words, and one for each suffix class that
the remaining words hash into. Within a class, a word's probability is proportional to its count plus one, so every
word in the corpus, however rare, has its own probability. Each class reserves one extra count for unseen words.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each pass, every task trains a copy of the
shared model on a new subset of its documents, and Spark averages the results. Together the passes cover every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.llm.arrays import WordIndex, EncodedWords, parent_row_indices
from bankaudit.llm.log_bilinear import LogBilinearModel
from bankaudit.llm.rows import (
    WORD_BATCH_BYTES,
    select_most_frequent,
    checkpoint_and_drop_shuffles,
    select_texts,
    word_counts,
)
from bankaudit.llm.tasks import split_batches, map_batches
from bankaudit.sources.scratch import materialize, scratch_folder

END = 0
SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    Scoring computes `own_symbols` + `classes` exponentials for each distinct context in a batch. Counts for at most
    `broadcast_words` words are broadcast to the executors; the rest are looked up with a join.
    """

    own_symbols: int = 639
    classes: int = 384
    context: int = 2
    width: int = 16
    passes: int = 3
    broadcast_words: int = 1 << 19
    seed: int = 0


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, sorted by descending count.

    Symbol IDs are assigned to the end token, then the suffix classes, then the first `own_symbols` words.
    """

    index: WordIndex
    counts: np.ndarray
    own_symbols: int
    class_masses: np.ndarray

    def symbols(
        self, words: EncodedWords, vocab_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol IDs of all texts, with `END` appended to each text, and the text bounds."""
        num_classes = len(self.class_masses)
        suffixes = pc.utf8_slice_codeunits(
            words.distinct, -SUFFIX_LENGTH
        ).dictionary_encode()
        class_ids = np.array(
            [
                crc32(suffix.encode()) % num_classes
                for suffix in suffixes.dictionary.to_pylist()
            ],
            np.int32,
        )
        symbols = 1 + np.where(
            self.has_symbol(vocab_ids),
            num_classes + vocab_ids,
            class_ids[suffixes.indices.to_numpy()],
        )
        return np.insert(
            symbols[words.codes], words.bounds[1:], END
        ), words.bounds + np.arange(len(words.bounds))

    def has_symbol(self, vocab_ids: np.ndarray) -> np.ndarray:
        return (vocab_ids >= 0) & (vocab_ids < self.own_symbols)


@dataclass(frozen=True)
class CorpusModel:
    """A trained model and its corpus statistics. `counts` has a row for every `word` and stays distributed."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    vocabulary: Broadcast
    network: LogBilinearModel


def train_model(
    docs: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> CorpusModel:
    """Train a model on every token in `docs`. An empty corpus gives a uniform distribution over the symbols.

    Word counts are exact. The network weights also depend on how the documents are partitioned.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    counts = checkpoint_and_drop_shuffles(
        word_counts(texts, _tokenize), scratch_folder(spark, "word-counts")
    )
    frequent = select_most_frequent(counts, settings.broadcast_words).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words = frequent["word"].combine_chunks()
    frequent_counts = frequent["count"].to_numpy()

    word_class = F.crc32(F.right("word", F.lit(SUFFIX_LENGTH))) % settings.classes
    class_stats = counts.groupBy(word_class).agg(F.sum("count"), F.count("*")).collect()
    class_masses = np.ones(settings.classes, np.int64)
    for class_id, total, distinct in class_stats:
        class_masses[class_id] += total + distinct
    word_masses = frequent_counts[: settings.own_symbols] + 1
    for word, mass in zip(words[: settings.own_symbols].to_pylist(), word_masses):
        class_masses[crc32(word[-SUFFIX_LENGTH:].encode()) % settings.classes] -= mass

    num_docs = docs.count()
    vocabulary = Vocabulary(
        WordIndex(words), frequent_counts, len(word_masses), class_masses
    )
    vocabulary = spark.sparkContext.broadcast(vocabulary)
    masses = np.concatenate([[num_docs + 1], class_masses, word_masses])
    network = LogBilinearModel.untrained(
        masses / masses.sum(), settings.context, settings.width, settings.seed
    )
    for pass_index in range(settings.passes):
        subset = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(settings.passes)) == pass_index
        )
        network = _train_and_average(
            subset, vocabulary, network, [settings.seed, pass_index]
        )
    num_tokens = num_docs + sum(total for _, total, _ in class_stats)
    num_distinct_tokens = min(num_docs, 1) + sum(
        distinct for *_, distinct in class_stats
    )
    return CorpusModel(
        counts, num_docs, num_tokens, num_distinct_tokens, vocabulary, network
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each document's `n_tokens`, the number seen in training (`n_known`), and two log10 probabilities.

    `score` comes from the neural model. `base_score` is the baseline, from a unigram model with add-one
    smoothing. A null or empty text is scored as just the end token.
    """
    vocabulary = model.vocabulary
    network = model.network
    num_docs = model.documents

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches, WORD_BATCH_BYTES):
            yield {"doc_id": batch["doc_id"]} | _compute_partial_scores(
                _tokenize(batch["text"]), vocabulary.value, network
            )

    schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    partial_scores = map_batches(select_texts(docs), score_texts, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = materialize(partial_scores, "scores")
    rare_word_stats = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .hint("merge")
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    end_log_count = float(np.log10(num_docs + 1))
    log_denominator = float(np.log10(model.tokens + model.distinct_tokens + 1))
    return (
        partial_scores.join(rare_word_stats, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
        .select(
            "doc_id",
            "n_tokens",
            (F.expr("n_known + rare_known") + min(num_docs, 1)).alias("n_known"),
            (
                F.expr("log_counts + rare_logs")
                + end_log_count
                - F.col("n_tokens") * log_denominator
            ).alias("base_score"),
            F.expr("score + rare_logs").alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    return EncodedWords.of(pc.ascii_lower(texts))


def _train_and_average(
    texts: DataFrame, vocabulary: Broadcast, network: LogBilinearModel, seed: list[int]
) -> LogBilinearModel:
    """Train one model per partition and average the parameters, weighted by each partition's token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # A plain copy would keep the unpickled dtype, which makes NumPy's indexed addition many times slower.
        local_model = replace(network, state=network.state.astype(np.float32))
        num_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in split_batches(batches, WORD_BATCH_BYTES):
            words = _tokenize(batch["text"])
            symbols, bounds = vocabulary.value.symbols(
                words, vocabulary.value.index.find(words.distinct)
            )
            local_model.train(local_model.contexts(symbols, bounds), symbols, rng)
            num_tokens += len(symbols)
        if num_tokens:
            params = local_model.state.ravel()
            yield {
                "place": np.arange(len(params)),
                "value": params,
                "seen": np.full(len(params), num_tokens),
            }

    partition_params = map_batches(
        texts.select("text"), train_partition, "place int, value double, seen double"
    )
    averages = (
        partition_params.groupBy("place")
        .agg(F.expr("sum(value * seen) / sum(seen)"))
        .toArrow()
    )
    state = network.state.copy()
    state.ravel()[averages[0].to_numpy()] = averages[1].to_numpy()
    return replace(network, state=state)


def _compute_partial_scores(
    words: EncodedWords, vocabulary: Vocabulary, network: LogBilinearModel
) -> dict:
    """Return per-text sums, excluding the log10(count + 1) terms of `rare` words, whose counts aren't broadcast."""
    vocab_ids = vocabulary.index.find(words.distinct)
    symbols, bounds = vocabulary.symbols(words, vocab_ids)
    log_masses = np.log10(
        np.concatenate([[1], vocabulary.class_masses, np.ones(vocabulary.own_symbols)])
    )
    token_scores = (
        network.log_probabilities(network.contexts(symbols, bounds), symbols)
        / np.log(10)
        - log_masses[symbols]
    )

    log_counts = np.zeros(len(vocab_ids))
    log_counts[vocab_ids >= 0] = np.log10(
        vocabulary.counts[vocab_ids[vocab_ids >= 0]] + 1
    )
    row_indices = parent_row_indices(words.bounds)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, word_values[words.codes], len(bounds) - 1)

    return {
        "n_tokens": np.diff(bounds),
        "n_known": sum_per_text(vocab_ids >= 0).astype(np.int64),
        "log_counts": sum_per_text(log_counts),
        "score": np.add.reduceat(token_scores, bounds[:-1])
        + sum_per_text(log_counts * ~vocabulary.has_symbol(vocab_ids)),
        "rare": words.select(vocab_ids < 0),
    }
