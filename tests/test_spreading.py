"""Test that skewed keys are distributed across tasks and loop-invariant work is not repeated."""

from pyspark.sql import functions as F

from bankaudit.operators import graphs
from bankaudit.operators.frames import create_local_df
from bankaudit.operators.joins import join_in_tiles
from bankaudit.operators.pruning import MAX_RANGES, build_range_predicate
from bankaudit.operators.similarity import find_similar_pairs
from tests.support import get_final_plan, values


def test_tiled_join_matches_regular_join(spark):
    left_df = spark.range(60).selectExpr(
        "nullif(if(id < 40, 0, id % 7), 3) AS key", "id div 2 AS a"
    )
    right_df = spark.range(50).selectExpr(
        "nullif(if(id < 25, 0, id % 9), 3) AS key", "id AS b"
    )
    assert values(join_in_tiles(left_df, right_df, ["key"], side=4)) == values(
        left_df.join(right_df, "key")
    )


def test_similar_pairs_for_skewed_name_are_distributed_across_tasks(spark, spread_out):
    people_df = spark.range(3000).selectExpr(
        "id", "1 AS block", "'unknown unknown' AS text"
    )
    pairs_per_task = values(
        find_similar_pairs(people_df).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(pairs_per_task) == 4_498_500
        and max(pairs_per_task) <= sum(pairs_per_task) / 4
    )


def test_adjacency_lookup_shuffles_only_nodes_and_splits_high_degree_node(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_PART", 50)
    edges_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS source", "id AS target"
    )
    nodes_df = create_local_df(
        spark, [(0, "hub"), (7, "other"), (500, "alone")], "source long, label string"
    )
    outgoing_edges_df = graphs.AdjacencyTable(edges_df, ["source"]).edges_of(nodes_df)

    assert values(outgoing_edges_df) == values(edges_df.join(nodes_df, "source"))
    assert (
        "Exchange" not in get_final_plan(outgoing_edges_df).split("Bucketed: true")[0]
    )
    assert (
        max(values(outgoing_edges_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 400
    )


def test_range_predicate_covers_all_values_and_is_selective(spark):
    def get_matching_ids(ids):
        predicate = build_range_predicate(
            create_local_df(spark, zip(ids), "id long"), "id"
        )
        assert predicate.count("AND") <= 2 * MAX_RANGES
        return values(spark.range(-10, 20_000).filter(predicate), "id")

    assert get_matching_ids([None]) == []
    assert get_matching_ids([-(2**63), -3, 5, None, 2**63 - 1]) == [-3, 5]
    assert get_matching_ids([7, *range(10_000, 15_000)]) == [7, *range(10_000, 15_000)]
