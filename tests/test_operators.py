from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from bankaudit.operators.bitmaps import flag_membership, look_up_labels
from bankaudit.operators.frames import create_local_df, with_defaults
from bankaudit.operators.graphs import breadth_first_search, connected_components
from bankaudit.operators.joins import join_parent, update_by_key
from bankaudit.operators.ordered import (
    SLICE_ID,
    assign_range_slices,
    is_among_highest,
    aggregate_as_of,
    with_offsets,
)
from bankaudit.operators.ranking import sample_per_group, top_per_group
from bankaudit.operators.similarity import find_similar_pairs
from bankaudit.schema import ACCOUNT
from bankaudit.session import settings
from tests.support import get_final_plan, values

pytestmark = pytest.mark.usefixtures("spread_out")


def compute_max_partition_share(df, partition_col):
    sizes = values(df.groupBy(partition_col).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_parent_matches_builtin_join(spark, how):
    df = create_local_df(
        spark,
        enumerate([1, 1, None, 9, -1, 0, -(2**63), 2**63 - 1]),
        "id long, key long",
    )
    salted_null_key = df.filter("key IS NULL").select(F.xxhash64("id")).first()[0]
    keys = [1, None, -1, 2**63 - 1, salted_null_key]
    parent_df = create_local_df(
        spark, [(key, str(key)) for key in keys], "key long, name string"
    )
    joined_df = join_parent(df, parent_df, "key", how)
    assert values(joined_df) == values(
        df.join(parent_df, "key", how), *joined_df.columns
    )


def test_join_parent_salts_null_keys(spark):
    df = spark.range(8000).selectExpr("id", "if(id < 4000, NULL, id) AS key")
    joined_df = join_parent(
        df, spark.range(8000).selectExpr("id AS key", "1 AS found"), "key"
    )
    assert (
        compute_max_partition_share(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.2
    )


def test_join_parent_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 7, id) AS key"
    )
    parent_df = spark.range(1000).selectExpr("id div 2 AS key").distinct()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            join_parent(df, parent_df, "key", "inner").groupBy("key").max("id")
        )
        assert "skew=true" not in get_final_plan(
            df.join(parent_df, "key").groupBy("key").max("id")
        )


def test_flag_membership_is_exact_across_int64_range(spark):
    members = [-(2**63), -64, -1, 0, 63, 2**63 - 1]
    non_members = [None, -65, -2, 1, 64, 2**63 - 2]
    df = create_local_df(spark, enumerate(members + non_members), "id long, key long")
    flags_df = flag_membership(
        df,
        create_local_df(spark, zip([*members, *members, None]), "key long"),
        "key",
        "member",
    )
    assert values(flags_df) == [
        (row_id, key, key in members)
        for row_id, key in enumerate(members + non_members)
    ]


def test_bitmap_label_lookup_matches_join_to_deduplicated_parents(spark):
    df = spark.range(-200, 200).selectExpr("id", "nullif(id, 7) AS key")
    dim_df = spark.range(-150, 150, 2).selectExpr(
        "id AS key", "string(id % 3) AS kind", "nullif(id % 5, 0) AS grade"
    )
    result_df = look_up_labels(df, dim_df.union(dim_df), "key")
    assert values(result_df) == values(
        df.join(dim_df, "key", "left"), *result_df.columns
    )


def test_update_by_key_can_set_null_and_does_not_insert(spark):
    df = create_local_df(
        spark,
        [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")],
        "id long, link long, note string",
    )
    updates_df = create_local_df(
        spark, [(1, None), (2, 20), (9, 90)], "id long, link long"
    )
    assert values(update_by_key(df, updates_df, "id", "link")) == [
        (1, None, "a", 10, True),
        (2, 20, "b", 20, True),
        (3, 30, "c", 30, False),
    ]


def test_with_defaults_fills_missing_columns_and_preserves_nulls(spark):
    assert values(with_defaults(spark.range(1), ACCOUNT), "balance") == [0]
    assert values(
        with_defaults(spark.range(1).selectExpr("NULL AS balance"), ACCOUNT), "balance"
    ) == [None]


def test_range_slices_are_balanced_with_skewed_key_and_timestamp(spark):
    df = spark.range(8000).selectExpr("id", "if(id < 6000, 0, id) AS key", "0 AS at")
    assert (
        compute_max_partition_share(
            assign_range_slices(df, ["key", "at", "id"]), SLICE_ID
        )
        < 0.2
    )


def test_aggregate_as_of_matches_brute_force(spark):
    rng = Random(1)
    probes = [
        (probe_id, rng.choice([1, 1, 1, 2, 3]), rng.randrange(12))
        for probe_id in range(200)
    ]
    events = [
        (event_id, rng.choice([1, 1, 2]), rng.randrange(2, 12), rng.randrange(-9, 9))
        for event_id in range(200)
    ]
    result_df = aggregate_as_of(
        create_local_df(spark, probes, "id long, key long, at int"),
        create_local_df(
            spark, events, "event long, key long, at int, total int"
        ).selectExpr("*", "event AS latest"),
        "key",
        {"total": F.sum, "latest": F.max},
    )
    expected = []
    for probe_id, key, as_of in probes:
        prior = [event for event in events if event[1] == key and event[2] <= as_of]
        expected.append(
            (probe_id, sum(e[3] for e in prior), max(prior)[0])
            if prior
            else (probe_id, None, None)
        )
    assert values(result_df, "id", "total", "latest") == expected


def test_offsets_are_contiguous_and_follow_sort_order(spark):
    df = spark.range(-300, 300).repartition(5)
    result_df = with_offsets(df, ["id"], {"number": F.lit(1), "block": F.pmod("id", 4)})
    block_offsets = accumulate((key % 4 for key in range(-300, 300)), initial=0)
    assert values(result_df) == list(zip(range(-300, 300), range(600), block_offsets))


@pytest.mark.parametrize("count", [0, 1, 37, 5000])
def test_is_among_highest_selects_exactly_top_n_despite_ties(spark, count):
    df = spark.range(5000).selectExpr(
        "id", "double(least(pmod(hash(id), 100), 70)) AS score"
    )
    expected = [key for key, _ in sorted(values(df), key=lambda row: -row[1])[:count]]
    assert values(
        df.filter(is_among_highest(df, "score", "id", count, 5000)), "id"
    ) == sorted(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).selectExpr("id", "id div 900 AS team"),
        ["team"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert values(top_df) == [(898, 0, 2), (899, 0, 1), (998, 1, 2), (999, 1, 1)]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_sample_per_group_is_uniform(spark):
    df = spark.range(40_000).selectExpr("id", "id div 20 AS batch")
    sample_counts = Counter(
        key % 20
        for key in values(sample_per_group(df, ["batch"], "id", 10, seed=42), "id")
    )
    assert sum(sample_counts.values()) == 20_000
    assert all(900 < sample_counts[position] < 1100 for position in range(20))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [(node, node + 1) for node in range(1000)] + [
        (2000, node) for node in range(2001, 2500)
    ]
    edges += [tuple(rng.sample(range(-400, 0), 2)) for _ in range(180)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    expected, unvisited = [], set(adjacency)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {neighbor for node in frontier for neighbor in adjacency[node]}
            - component
        ):
            component = component | frontier
        unvisited -= component
        expected += [(node, min(component), len(component)) for node in component]
    assert values(
        connected_components(create_local_df(spark, edges, "a long, b long"))
    ) == sorted(expected)


def test_breadth_first_search_finds_shortest_paths_and_terminates_on_cycles(spark):
    edges_df = create_local_df(
        spark,
        [(1, 2), (2, 3), (3, 4), (1, 4), (4, 1), (4, 5), (8, 9)],
        "node long, next long",
    )
    result_df = breadth_first_search(
        create_local_df(spark, [(1,)], "node long"),
        ["node"],
        lambda frontier_df: edges_df.join(frontier_df, "node")
        .selectExpr("next AS node")
        .distinct(),
    )
    assert values(result_df) == [(1, 0), (2, 1), (3, 2), (4, 1), (5, 2)]


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current = [i]
        for j, target_char in enumerate(target, start=1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


def test_find_similar_pairs_matches_brute_force(spark):
    rng = Random(3)
    alphabet = "abịỉ😀 "
    rows = []
    for block, length in enumerate([*range(16), 23, 40, 61] * 3):
        original = rng.choices(alphabet, k=length)
        for _ in range(12):
            chars = list(original)
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(chars) + 1)
                chars[position : position + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            rows.append((len(rows), block, "".join(chars)))
    pairs = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    result_df = find_similar_pairs(
        create_local_df(spark, rows, "id long, block int, text string")
    )
    assert values(result_df) == [pair for pair in pairs if pair[2] <= 2]


def test_find_similar_pairs_does_not_truncate_long_strings(spark):
    text = "".join(Random(4).choices("abcdef", k=20_000))
    rows = [(1, 0, text), (2, 0, "x" + text + "y"), (3, 0, text + "zzz")]
    assert values(
        find_similar_pairs(
            create_local_df(spark, rows, "id long, block int, text string")
        )
    ) == [(1, 2, 2)]
