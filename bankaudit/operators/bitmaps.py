"""Bitmap-based set operations on integer IDs.

Each task packs its IDs into 64-bit words before the shuffle, which also deduplicates them. Sequential IDs need up
to 64 times fewer rows, and sparse IDs need no extra rows. Unlike a Bloom filter, the bitmaps are exact and do not
have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.operators.joins import join_parent


def flag_membership(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column `flag_col` indicating whether the row's key exists in `members`."""
    words = (
        _with_bitmap_position(members, key)
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_members"))
    )
    return (
        _join_bitmap_words(df, words, key)
        .selectExpr("*", f"{_bitmap_contains_sql('_members', key)} AS {flag_col}")
        .drop("_members")
    )


def look_up_labels(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Left join to `parent_df`, which has low-cardinality non-key columns and may contain duplicate rows.

    Parent keys are encoded as one bitmap per combination of label values, so a word has at most 64 bitmaps.
    """
    label_cols = [name for name in parent_df.columns if name != key]
    bitmaps = (
        _with_bitmap_position(parent_df, key)
        .groupBy("_word", *label_cols)
        .agg(F.bit_or("_bit").alias("_members"))
    )
    words = bitmaps.groupBy("_word").agg(
        F.collect_list(F.struct("_members", *label_cols)).alias("_bitmaps")
    )
    match_sql = f"get(filter(_bitmaps, bitmap -> {_bitmap_contains_sql('bitmap._members', key)}), 0) AS _own"
    return (
        _join_bitmap_words(df, words, key)
        .selectExpr("*", match_sql)
        .select(*df.columns, "_own.*")
        .drop("_members")
    )


def find_missing_ids(
    referenced_ids: DataFrame, existing_ids: DataFrame, key: str, group_col: str
) -> DataFrame:
    """Return the distinct non-null keys in `referenced_ids` that are missing from `existing_ids`, per `group_col`."""
    ids = referenced_ids.selectExpr(key, group_col, "false AS stored").unionByName(
        existing_ids.selectExpr(key, group_col, "true AS stored")
    )
    return (
        _with_bitmap_position(ids, key)
        .groupBy(group_col, "_word")
        .agg(F.expr("bit_or(_bit) & ~bit_or(if(stored, _bit, 0L)) AS missing"))
        .filter("missing <> 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(missing, place) = 1")
        .selectExpr(f"(_word << 6) + place AS {key}", group_col)
    )


def _with_bitmap_position(ids: DataFrame, key: str) -> DataFrame:
    return ids.filter(f"{key} IS NOT NULL").selectExpr(
        "*", f"{key} >> 6 AS _word", f"1L << int({key} & 63) AS _bit"
    )


def _join_bitmap_words(df: DataFrame, words: DataFrame, key: str) -> DataFrame:
    return join_parent(df.selectExpr("*", f"{key} >> 6 AS _word"), words, "_word").drop(
        "_word"
    )


def _bitmap_contains_sql(word: str, key: str) -> str:
    return f"bit_get({word}, int({key} & 63)) <=> 1"
