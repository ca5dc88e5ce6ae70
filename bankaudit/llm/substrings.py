"""Exact substring deduplication: remove every long repeated word sequence from a corpus, using an FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so shards are partitioned by content. A
window's anchor is its minimizer (smallest n-gram hash), and adjacent windows with the same anchor form a passage.
Equal windows have equal anchors, so a passage is only sent to its anchor's shard, and is skipped if the anchor is
unique. Each shard indexes its passages, queries the index with them, and reports the intervals whose matching
statistics reach the window length.

Skewed anchors are salted across several shards. Each of these forwards its distinct windows to a second search,
partitioned by the full window text, so shard size doesn't grow with the frequency of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.llm.arrays import (
    GOLDEN_RATIO_64,
    EncodedWords,
    lengths_to_bounds,
    hash_strings,
    join_words,
    list_array,
    mix64,
    parent_row_indices,
    concat_ranges,
    find_run_starts,
    split_words,
)
from bankaudit.llm.fm_index import FMIndex
from bankaudit.llm.rows import (
    ROW_KEY,
    WORD_BATCH_BYTES,
    join_on_row_key,
    select_keyed_texts,
    checkpoint_and_drop_shuffles,
)
from bankaudit.llm.tasks import batch_udf, split_batches, map_batches
from bankaudit.sources.scratch import materialize, scratch_folder, scratch_scope

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
MAX_WINDOWS_PER_PASSAGE = 64
SHARD_BYTES = 2 << 20

_PASSAGE_SCHEMA = "doc_id long, row_hash long, start int, end int, route long, forward boolean, text string"
"""Words `start` to `end` of a document. A null `text` marks the interval as a confirmed duplicate."""

_REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = 1000
) -> DataFrame:
    """Return each document's `n_words`, `n_removed`, `removed` word intervals, and remaining `text`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of `window` consecutive
    words that also occur at any other position in the input, even in the same document or a duplicate row. All
    occurrences are removed, and the remaining words are joined by spaces. Nothing is removed from a text that is
    null, empty or shorter than a window. `crowd` is the target number of passages per anchor in a shard, above which
    the anchor is salted; it doesn't affect the result.
    """
    if window < 1 or crowd < 1:
        raise ValueError(
            "A window needs at least one word, and a shard at least one passage"
        )
    folder = scratch_folder(docs.sparkSession, "passages")
    with scratch_scope():
        candidates = checkpoint_and_drop_shuffles(
            _find_candidate_passages(select_keyed_texts(docs), window, crowd), folder
        )

    # Repartition once so that both joins reuse the same shuffle.
    texts = select_keyed_texts(docs).repartition("row_hash")
    passages = map_batches(
        join_on_row_key(texts, candidates, "inner"), _cut_out_passages, _PASSAGE_SCHEMA
    )
    intervals = _find_repeated_intervals(
        _find_repeated_intervals(passages, window), window
    )
    intervals_by_doc = intervals.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("intervals")
    )
    remainder = batch_udf(_remove_intervals, _REMOVAL_RESULT_SCHEMA)(
        "text", "intervals"
    ).alias("remainder")
    return (
        join_on_row_key(texts, intervals_by_doc)
        .select("doc_id", remainder)
        .select("doc_id", "remainder.*")
    )


def _find_candidate_passages(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the positions of each document's potentially repeated `passages`, each with its shard key (`route`)."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches, WORD_BATCH_BYTES):
            words = EncodedWords.of(batch["text"])
            if np.diff(words.bounds).max() >= window:
                rows, columns = _find_anchored_passages(words, window)
                yield {name: batch[name].take(rows) for name in ROW_KEY} | columns

    schema = "doc_id long, row_hash long, start int, end int, anchor long, sites int"
    anchored = materialize(map_batches(texts, find_anchors, schema), "anchors")
    shared_anchors = (
        anchored.groupBy("anchor")
        .agg(F.sum("sites").alias("total"))
        .filter("total > 1")
    )
    shared_anchors = checkpoint_and_drop_shuffles(
        shared_anchors, scratch_folder(texts.sparkSession, "shared-anchors")
    )
    salt = F.pmod(F.hash("row_hash", "start"), F.ceil(F.col("total") / crowd))
    passage = F.struct(
        "start",
        "end",
        F.xxhash64("anchor", salt).alias("route"),
        F.expr(f"total > {crowd} AS forward"),
    )
    return (
        anchored.join(shared_anchors, "anchor")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(passage).alias("passages"))
    )


def _find_anchored_passages(
    words: EncodedWords, window: int
) -> tuple[np.ndarray, dict]:
    """Return the row indices and columns of a batch's passages. `sites` is 2 if the anchor repeats within a passage."""
    ngram_size = min(ANCHOR_WORDS, window)
    word_hashes = hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + len(hashes)]
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = _sliding_minimum(
        mix64(hashes) & ~position_mask | np.arange(len(hashes), dtype="u8"),
        window - ngram_size + 1,
    )

    window_counts = (np.diff(words.bounds) - window + 1).clip(0)
    rows = parent_row_indices(lengths_to_bounds(window_counts))
    starts = concat_ranges(words.bounds[:-1], window_counts)
    anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
    run_starts = find_run_starts(rows, hashes[anchor_positions])
    passage_counts = -(
        -np.diff(run_starts, append=len(starts)) // MAX_WINDOWS_PER_PASSAGE
    )
    first = (
        np.repeat(run_starts, passage_counts)
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * MAX_WINDOWS_PER_PASSAGE
    )
    last = np.append(first[1:], len(starts)) - 1
    doc_offsets = words.bounds[rows[first]]
    return rows[first], {
        "start": starts[first] - doc_offsets,
        "end": starts[last] + window - doc_offsets,
        "anchor": hashes[anchor_positions[first]].view(np.int64),
        "sites": 1 + (anchor_positions[first] != anchor_positions[last]),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _cut_out_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches):
        words, bounds = split_words(batch["text"])
        rows = pc.list_parent_indices(batch["passages"]).to_numpy()
        passages = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
        starts = passages["start"].to_numpy()
        ends = passages["end"].to_numpy()
        yield {
            **{name: batch[name].take(rows) for name in ROW_KEY},
            **dict(zip(passages.schema.names, passages.columns)),
            "text": join_words(
                words.take(concat_ranges(bounds[rows] + starts, ends - starts)),
                lengths_to_bounds(ends - starts),
            ),
        }


def _find_repeated_intervals(passages: DataFrame, window: int) -> DataFrame:
    """Return newly and previously found repeated intervals, plus the windows forwarded for skewed anchors."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in _iter_shards(batches):
            previous_matches = shard.filter(shard["text"].is_null())
            yield dict(zip(previous_matches.schema.names, previous_matches.columns))
            if len(previous_matches) < len(shard):
                yield from _search_shard(shard.filter(shard["text"].is_valid()), window)

    # A total ordering ensures that a retried task builds the same shards and forwards the same windows.
    partitioned = passages.repartition("route").sortWithinPartitions(
        "route", "row_hash", "start", "end"
    )
    return map_batches(partitioned, search_shards, _PASSAGE_SCHEMA)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows sorted by `route` into shards of about `SHARD_BYTES`, never splitting a route across shards."""
    buffer: list[pa.RecordBatch] = []
    for batch in split_batches(batches, SHARD_BYTES // 4):
        if sum(chunk.nbytes for chunk in buffer) >= SHARD_BYTES:
            split_index = np.searchsorted(
                batch["route"].to_numpy(), buffer[-1]["route"][-1].as_py(), "right"
            )
            if split_index < len(batch):
                yield pa.concat_batches([*buffer, batch[:split_index]])
                buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[dict]:
    encoded_texts = shard["text"].dictionary_encode()
    row_to_passage = encoded_texts.indices.to_numpy()
    words = EncodedWords.of(encoded_texts.dictionary)
    index = FMIndex(words.codes, words.bounds, np.bincount(row_to_passage) > 1)
    is_repeated = (
        index.matching_statistics(words.codes, words.bounds, occurrences=2) >= window
    )

    def to_doc_intervals(rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> dict:
        offsets = shard["start"].to_numpy()[rows] - words.bounds[row_to_passage[rows]]
        keys = {name: shard[name].take(rows) for name in ROW_KEY}
        return keys | {
            "start": first + offsets,
            "end": last + window + offsets,
            "forward": np.zeros(len(rows), bool),
        }

    (starts,) = is_repeated.nonzero()
    if len(starts):
        run_starts = find_run_starts(
            starts - np.arange(len(starts)), parent_row_indices(words.bounds)[starts]
        )
        first = starts[run_starts]
        last = starts[np.append(run_starts[1:], len(starts)) - 1]
        passage_run_bounds = np.searchsorted(first, words.bounds)
        counts = np.diff(passage_run_bounds)[row_to_passage]
        run_indices = concat_ranges(passage_run_bounds[row_to_passage], counts)
        matches = to_doc_intervals(
            parent_row_indices(lengths_to_bounds(counts)),
            first[run_indices],
            last[run_indices],
        )
        yield matches | {
            "route": matches["row_hash"],
            "text": pa.nulls(len(run_indices)),
        }

    (skewed_rows,) = shard["forward"].to_numpy(zero_copy_only=False).nonzero()
    if len(skewed_rows):
        passage_ids, first_rows = np.unique(
            row_to_passage[skewed_rows], return_index=True
        )
        counts = np.diff(words.bounds)[passage_ids] - window + 1
        rows = np.repeat(skewed_rows[first_rows], counts)
        starts = concat_ranges(words.bounds[passage_ids], counts)
        widths = np.full(len(starts), window)
        windows = join_words(
            words.distinct.take(words.codes[concat_ranges(starts, widths)]),
            lengths_to_bounds(widths),
        )
        windows = windows.dictionary_encode()
        _, unique_indices = np.unique(windows.indices.to_numpy(), return_index=True)
        routes = hash_strings(windows.dictionary).view(np.int64)
        yield to_doc_intervals(
            rows[unique_indices], starts[unique_indices], starts[unique_indices]
        ) | {"route": routes, "text": windows.dictionary}


def _remove_intervals(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
    words, bounds = split_words(texts)
    doc_offsets = bounds[pc.list_parent_indices(intervals).to_numpy()]
    start_counts, end_counts = (
        np.bincount(doc_offsets + positions.to_numpy(), minlength=len(words) + 1)
        for positions in intervals.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    remaining_bounds = lengths_to_bounds(~is_removed)[bounds]

    rows = parent_row_indices(bounds)
    run_bounds = np.append(find_run_starts(rows, is_removed), len(words))
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    merged = pa.StructArray.from_arrays(
        [starts - bounds[rows[starts]], ends - bounds[rows[starts]]], ["start", "end"]
    )
    columns = {
        "n_words": np.diff(bounds),
        "n_removed": np.diff(bounds - remaining_bounds),
        "removed": list_array(np.searchsorted(starts, bounds), merged),
        "text": join_words(words.filter(~is_removed), remaining_bounds),
    }
    return pa.record_batch(columns).to_struct_array()
