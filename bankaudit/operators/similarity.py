"""Similarity self-join: find all string pairs within edit distance two, without a cross join.

Split the shorter string of a pair into segments. Two edits affect at most two segments, so the others appear
unchanged in the longer string, offset by the length changes of the edited segments. Each string is therefore
indexed by signatures that omit any two of its segments, and probes the index with its own signatures at every
possible offset. Only strings that share most of their characters at aligned positions become candidates, and
the number of signatures per string is independent of its length. This extends the partition scheme of Pass-Join
(Li, Deng, Wang and Feng, 2011) from one matching segment to all but two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.operators.joins import join_in_tiles
from bankaudit.session import get_shuffle_partitions
from bankaudit.sources.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6

EditPattern = tuple[int, int, int, int]
"""The indices of two segments to omit, followed by the length change of each."""


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Return `id`, the higher `other_id` and `edit_distance` for similar rows (`id`, `block`, `text`) in each block.

    Texts are deduplicated before matching, then joined back to their rows. The joins are tiled so that a
    skewed text or signature doesn't generate all its pairs in a single task.
    """
    texts = materialize(
        df.groupBy("block", "text").agg(F.count("*").alias("holders")), "texts"
    )
    exact_matches = texts.filter("holders > 1").selectExpr(
        "block", "text", "text AS other_text", "0 AS edit_distance"
    )
    matches = _match_similar_texts(texts).unionByName(exact_matches)
    other_df = df.selectExpr("id AS other_id", "block", "text AS other_text")
    matched_df = materialize(
        df.join(matches, ["block", "text"]).drop("text"), "matched"
    )
    return (
        join_in_tiles(matched_df, other_df, ["block", "other_text"])
        .filter("edit_distance > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "edit_distance",
        )
    )


def _match_similar_texts(texts: DataFrame) -> DataFrame:
    candidate_blocks = texts.groupBy("block").count().filter("count > 1")
    # Repartition explicitly: Spark estimates signature size from the input texts and would use too few tasks.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    texts = texts.join(candidate_blocks, "block", "left_semi").repartition(
        num_partitions, "block", "text"
    )
    patterns = list(_generate_edit_patterns())
    index_df = _build_signatures(
        texts, [pattern for pattern in patterns if pattern[2:] == (0, 0)]
    )
    probe_df = _build_signatures(texts, patterns).withColumnRenamed(
        "text", "other_text"
    )
    return (
        join_in_tiles(index_df, probe_df, ["signature", "block"])
        .filter(
            "length(text) < length(other_text) OR length(text) = length(other_text) AND text < other_text"
        )
        .select(
            "block",
            "text",
            "other_text",
            F.levenshtein("text", "other_text", MAX_EDITS).alias("edit_distance"),
        )
        .filter("edit_distance > 0")
        .distinct()
    )


def _generate_edit_patterns() -> Iterator[EditPattern]:
    """Yield every pattern by which two edits can turn a string into one of equal or greater length."""
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            # Adjacent segments form a single gap, which also covers two edits in one segment.
            length_deltas = [(0, 0), (0, 1), (0, 2)]
        else:
            length_deltas = [(0, 0), (0, 1), (1, 0), (1, 1), (1, -1), (-1, 1)]
        yield from ((first, second, *deltas) for deltas in length_deltas)


def _build_signatures(texts: DataFrame, patterns: Sequence[EditPattern]) -> DataFrame:
    def build_substring_expr(start: str, end: str, offset: str) -> str:
        start_pos, end_pos = (
            f"({segment}) * size div {NUM_SEGMENTS}" for segment in (start, end)
        )
        return f"substring(text, int({start_pos} + {offset} + 1), int({end_pos} - {start_pos}))"

    substring_exprs = [
        build_substring_expr("0", "first", "0"),
        build_substring_expr("first + 1", "second", "first_gain"),
        build_substring_expr(
            "second + 1", f"{NUM_SEGMENTS}", "first_gain + second_gain"
        ),
    ]
    patterns_expr = f"inline(array({', '.join(f'struct{pattern}' for pattern in patterns)})) AS (first, second, first_gain, second_gain)"
    return (
        texts.withColumn("length", F.length("text"))
        .selectExpr("*", patterns_expr)
        .selectExpr("*", "length - first_gain - second_gain AS size")
        .selectExpr(
            f"xxhash64(size, first, second, {', '.join(substring_exprs)}) AS signature",
            "block",
            "text",
        )
    )
