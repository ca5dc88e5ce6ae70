"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is materialized to shared storage, so query plans stay short and losing an executor
recomputes only one step. A node's neighbours are aggregated rather than collected, so high-degree
nodes (hubs) do not overload a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from bankaudit.operators.joins import join_parent
from bankaudit.session import get_shuffle_partitions
from bankaudit.sources.buckets import BucketedTable
from bankaudit.sources.scratch import materialize, scratch_folder

EDGES_PER_PART = 1_000_000


class AdjacencyTable:
    """An edge table bucketed once by one endpoint, so each traversal step shuffles only the nodes.

    A hub's edges are salted into groups of about `EDGES_PER_PART`, and the hub is replicated for each salt value.
    """

    def __init__(self, edges: DataFrame, node_cols: Sequence[str]):
        spark = edges.sparkSession
        self._node = list(node_cols)
        bucket_cols = [*node_cols, "_part"]
        salt_counts = edges.groupBy(*node_cols).agg(
            F.expr(f"int(ceil(count(*) / {EDGES_PER_PART})) AS _parts")
        )
        self._hubs = materialize(salt_counts.filter("_parts > 1"), "hubs")
        salt = F.pmod(F.hash(*edges.columns), F.coalesce("_parts", F.lit(1))).alias(
            "_part"
        )
        salted_edges = edges.join(self._hubs, self._node, "left").select(
            *edges.columns, salt
        )
        schema = salted_edges.schema.toNullable().toDDL()
        table = BucketedTable(
            spark,
            f"{scratch_folder(spark, 'edges')}/rows",
            schema,
            bucket_cols,
            get_shuffle_partitions(spark),
        )
        table.write(salted_edges.repartition(table.buckets, *bucket_cols))
        self._edges = table.read()

    def edges_of(self, nodes: DataFrame) -> DataFrame:
        """Join `nodes`, which must be distinct, to their edges, keeping the nodes' other columns."""
        salt = F.expr("explode(sequence(0, coalesce(_parts, 1) - 1)) AS _part")
        replicated_nodes = nodes.join(self._hubs, self._node, "left").select(
            *nodes.columns, salt
        )
        return self._edges.join(replicated_nodes, [*self._node, "_part"]).drop("_part")


def build_star_edges(
    members: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) from each group's lowest node to its other members, rather than between all pairs."""
    hubs = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("last"))
        .filter("a < last")
    )
    return (
        join_parent(members, hubs, group_cols, "inner")
        .select("a", F.col(node_col).alias("b"))
        .filter("a <> b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component` (the lowest node ID) and the component's `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour that ranks first in a new random order. This shrinks any graph by a constant factor, so even a
    long chain takes a logarithmic number of iterations, each cheaper than the last.
    """
    edges = materialize(edges, "edges")
    root_mappings = []
    for iteration in count():
        root_mappings.append(materialize(_assign_roots(edges, iteration), "merges"))
        edges = materialize(_contract_edges(edges, root_mappings[-1]), "edges")
        if edges.isEmpty():
            break

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined_df = join_parent(mapping, roots.toDF("root", "later_root"), "root")
        roots = joined_df.select("node", F.coalesce("later_root", "root").alias("root"))
    roots = materialize(roots, "roots")
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_parent(roots, components, "root", "inner").drop("root")


def breadth_first_search(
    start: DataFrame,
    node_cols: Sequence[str],
    get_neighbours: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all nodes reachable from `start`, with the shortest distance in hops as `depth`.

    `get_neighbours` maps a set of nodes to their distinct neighbours, with the same columns. It receives
    only the current frontier, and the search ends when it finds no unvisited nodes.
    """
    spark = start.sparkSession
    scratch_dir = scratch_folder(spark, "search")
    schema = StructType([*start.schema, StructField("depth", IntegerType())])
    next_frontier = start
    for depth in count():
        next_frontier.write.parquet(f"{scratch_dir}/depth={depth}")
        frontier = spark.read.schema(start.schema).parquet(
            f"{scratch_dir}/depth={depth}"
        )
        visited = spark.read.schema(schema).parquet(scratch_dir)
        if frontier.isEmpty():
            return visited
        next_frontier = get_neighbours(frontier).join(
            visited.select(*node_cols), list(node_cols), "left_anti"
        )


def _assign_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a `root`: the first among itself and its neighbours in this iteration's order.

    The first iteration orders by node ID, which contracts every star into its hub in one step.
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col) if iteration else F.col(node_col)

    candidate_root = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select(
        candidate_root.alias("first"), F.explode(F.array("a", "b")).alias("node")
    )
    return endpoints.groupBy("node").agg(F.min_by("first", rank("first")).alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_parent(
            edges, roots.toDF(endpoint, f"root_{endpoint}"), endpoint, "inner"
        )
    cross_edges = edges.filter("root_a <> root_b")
    return cross_edges.selectExpr(
        "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
    ).distinct()
