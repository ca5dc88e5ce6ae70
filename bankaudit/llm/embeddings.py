"""Find near-duplicate embeddings: list-decode each vector to its spherical caps, join on cap, and verify candidates.

Duplicates are never expanded into row pairs. Identical vectors are deduplicated into one node. Vectors with the same
nearest filter form a cell, and dense cells are split into bundles that match the filters of all their members. Each
candidate bundle pair is verified with one matrix product, which yields link counts and a spanning forest. The largest
cells are treated as cliques around a centroid, whose internal links need no verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.llm.arrays import lengths_to_bounds, parent_row_indices, find_run_starts
from bankaudit.llm.product_code import (
    ProductCode,
    compute_sign_sketches,
    sketch_tolerance,
    normalize_rows,
)
from bankaudit.llm.rows import with_component_ids
from bankaudit.llm.tasks import batch_udf, split_batches, map_batches
from bankaudit.operators.joins import join_in_tiles, join_parent
from bankaudit.operators.ranking import top_per_group
from bankaudit.sources.scratch import materialize

BUNDLE_SIZE = 256
MIN_DENSE_CELL_SIZE = 8
FILTERS_PER_VECTOR = 8
MIN_FILTERS = 4096

# Limit the data collected and broadcast. Remaining dense cells are verified bundle by bundle, with the same result.
MAX_CLIQUES = 256
VECTORS_PER_CENTRE = 16

_COMPONENTS_PER_BATCH = 1 << 15
_VALID_VECTOR_CONDITION = "exists(vector, x -> x <> 0) AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
_ROUNDING_TOLERANCE = 1e-12


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each (`vec_id`, `embedding`) row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. `recall` is the
    probability of finding a pair exactly at that threshold; more similar pairs are more likely to be found, and exact
    duplicates always are. `component_id` is the smallest id in the connected component, and the row with that id is
    kept. Vectors that are null, zero or empty, or contain a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Duplicate rows link to each other, and a row with a null id is never kept.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1")
    sc = embeddings.sparkSession.sparkContext
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    hashed_rows = embeddings.select(F.col("vec_id").cast("long"), vector).selectExpr(
        "*",
        f"IF({_VALID_VECTOR_CONDITION}, xxhash64(vector), NULL) AS hash",
        "hash(vector) AS second_hash",
    )
    nodes = materialize(
        hashed_rows.filter("hash IS NOT NULL")
        .groupBy("hash", "second_hash")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    num_nodes, dimension = nodes.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    num_filters = max(FILTERS_PER_VECTOR * num_nodes, MIN_FILTERS)
    code = sc.broadcast(
        ProductCode.design(dimension or 0, num_filters, min_cosine, recall, seed)
    )

    node_cells = _with_cells(nodes.select("node", "copies", "vector"), code)
    cliques = sc.broadcast(
        _Cliques.of_largest_crowds(node_cells, code.value, min_cosine)
    )
    bundles = materialize(_build_bundles(node_cells, code, cliques), "bundles")
    pairs = _find_candidate_bundle_pairs(bundles, code, cliques, min_cosine)
    links = materialize(
        _verify(pairs, bundles, min_cosine).unionByName(
            _count_intra_clique_links(bundles)
        ),
        "links",
    )

    forest = links.filter("node <> root").selectExpr("root AS a", "node AS b")
    labelled_nodes = with_component_ids(nodes.drop("vector"), forest)
    node_stats = labelled_nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return (
        join_parent(hashed_rows.drop("vector"), node_stats, ["hash", "second_hash"])
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


@dataclass(frozen=True)
class _Cliques:
    """Rotated clique centroids (`centres`), their vector `lengths`, and the maximum `angle` between linked vectors.

    By the triangle inequality, all vectors within half that angle of a centroid are linked to each other, and any
    vector linked to one of them is within 1.5 times that angle of the centroid.
    """

    centres: np.ndarray
    lengths: np.ndarray
    angle: float

    @classmethod
    def of_largest_crowds(
        cls, node_cells: DataFrame, code: ProductCode, min_cosine: float
    ) -> _Cliques:
        large_cells = (
            node_cells.groupBy("cell").count().filter(F.col("count") > BUNDLE_SIZE)
        )
        members = node_cells.join(
            F.broadcast(
                large_cells.orderBy(F.desc("count"), "cell").limit(MAX_CLIQUES)
            ),
            "cell",
        )
        sample = top_per_group(
            members, ["cell"], [F.hash("vector")], VECTORS_PER_CENTRE, "rank"
        ).toArrow()
        sample = sample.sort_by([("count", "descending"), ("cell", "ascending")])
        vectors = sample["vector"].combine_chunks()
        starts = find_run_starts(sample["cell"].to_numpy())
        lengths = pc.list_value_length(vectors).to_numpy()
        centroids = normalize_rows(
            np.add.reduceat(
                _normalize_and_rotate(vectors.flatten(), lengths, code), starts
            )
        )
        return cls(centroids, lengths[starts], float(np.arccos(min_cosine)))

    def memberships(self, rotated: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the index of the first clique that contains each vector, or null if there is none."""
        is_member = np.pad(
            self._cosines(rotated, lengths)
            > np.cos(self.angle / 2) + _ROUNDING_TOLERANCE,
            [(0, 0), (0, 1)],
        )
        return pa.array(is_member.argmax(axis=1), mask=~is_member.any(axis=1))

    def within_reach(self, rotated: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether each vector could link to a member of each clique."""
        return (
            self._cosines(rotated, lengths)
            > np.cos(1.5 * self.angle) - _ROUNDING_TOLERANCE
        )

    def _cosines(self, rotated: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.where(lengths[:, None] == self.lengths, rotated @ self.centres.T, -1)


def _with_cells(nodes: DataFrame, code: Broadcast) -> DataFrame:
    """Add a `cell` key shared by vectors with the same length and nearest filter."""

    def find_nearest_filter(vectors: pa.Array) -> np.ndarray:
        return code.value.nearest(
            _normalize_and_rotate(
                vectors.flatten(), pc.list_value_length(vectors).to_numpy(), code.value
            )
        )

    nearest_filter = batch_udf(find_nearest_filter, "long", _COMPONENTS_PER_BATCH)(
        "vector"
    )
    return materialize(
        nodes.withColumn("cell", F.xxhash64(nearest_filter, F.array_size("vector"))),
        "cells",
    )


def _build_bundles(
    node_cells: DataFrame, code: Broadcast, cliques: Broadcast
) -> DataFrame:
    """Split each dense cell by clique into bundles of about `BUNDLE_SIZE`. Every other node is its own bundle.

    A few unrelated nodes may share a cell by chance, and the sketch of such a bundle would not be selective.
    """

    def find_clique(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        return cliques.value.memberships(
            _normalize_and_rotate(vectors.flatten(), lengths, code.value), lengths
        )

    dense_cells = (
        node_cells.groupBy("cell").count().filter(F.col("count") >= MIN_DENSE_CELL_SIZE)
    )
    salt = F.expr(f"coalesce(pmod(xxhash64(node), ceil(count / {BUNDLE_SIZE})), node)")
    clique = batch_udf(find_clique, "int", _COMPONENTS_PER_BATCH)("vector")
    return (
        join_parent(node_cells.withColumn("clique", clique), dense_cells, "cell")
        .groupBy("cell", salt, "clique", F.array_size("vector").alias("length"))
        .agg(
            F.min("node").alias("bundle"),
            F.collect_list(F.struct("node", "copies", "vector")).alias("members"),
        )
        .withColumn("components", F.flatten("members.vector"))
        .select(
            "bundle", "clique", "length", "members.node", "members.copies", "components"
        )
    )


def _find_candidate_bundle_pairs(
    bundles: DataFrame, code: Broadcast, cliques: Broadcast, min_cosine: float
) -> DataFrame:
    """Return the distinct bundle pairs (`a`, `b`) that may contain a link, excluding pairs within a clique.

    Two bundles outside any clique must share a filter and have similar sign sketches. Each clique's neighbourhood is
    treated as an extra cap with a negative id, which joins any bundle in it to all of that clique's bundles.
    """

    def assign_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches, _COMPONENTS_PER_BATCH, "components"):
            for row_indices, columns in _compute_bundle_caps(
                batch, code.value, cliques.value
            ):
                yield {
                    name: batch[name].take(row_indices) for name in ("bundle", "length")
                } | columns

    schema = "cap long, length int, bundle long, low long, high long, radius int"
    bundle_caps = materialize(map_batches(bundles, assign_caps, schema), "caps")
    clique_caps = bundles.filter("clique IS NOT NULL").selectExpr(
        "-1L - clique AS cap", "length", "bundle"
    )
    left, right = (
        caps.toDF(
            "cap", "length", side, f"low_{side}", f"high_{side}", f"radius_{side}"
        )
        for side, caps in (
            ("a", bundle_caps),
            ("b", bundle_caps.filter("cap >= 0").unionByName(clique_caps, True)),
        )
    )
    distance = (
        "bit_count(low_a ^ low_b) + bit_count(high_a ^ high_b) - radius_a - radius_b"
    )
    is_candidate = f"cap < 0 OR a < b AND {distance} <= {sketch_tolerance(min_cosine)}"
    candidates = (
        join_in_tiles(left, right, ["cap", "length"])
        .filter(is_candidate)
        .select("a", "b")
        .distinct()
    )
    return candidates.union(
        bundles.filter("size(node) > 1 AND clique IS NULL").select("bundle", "bundle")
    )


def _compute_bundle_caps(
    batch: pa.RecordBatch, code: ProductCode, cliques: _Cliques
) -> Iterator[tuple[np.ndarray, dict]]:
    bounds = lengths_to_bounds(pc.list_value_length(batch["node"]).to_numpy())
    bundle_indices = parent_row_indices(bounds)
    lengths = batch["length"].to_numpy()[bundle_indices]
    rotated = _normalize_and_rotate(batch["components"].flatten(), lengths, code)

    # Match a clique only against those with lower ids, so each pair is generated once.
    own_clique_ids = batch["clique"].fill_null(MAX_CLIQUES).to_numpy()
    in_range = np.logical_or.reduceat(
        cliques.within_reach(rotated, lengths), bounds[:-1]
    )
    row_indices, clique_ids = (
        in_range & (np.arange(in_range.shape[1]) < own_clique_ids[:, None])
    ).nonzero()
    yield row_indices, {"cap": -1 - clique_ids} | dict.fromkeys(
        ("low", "high", "radius"), pa.nulls(len(row_indices))
    )

    has_no_clique = own_clique_ids[bundle_indices] == MAX_CLIQUES
    bundle_indices = bundle_indices[has_no_clique]
    rotated = rotated[has_no_clique]
    members, filters = code.decode(rotated)
    order = np.lexsort([filters, bundle_indices[members]])
    members, filters = members[order], filters[order]
    starts = find_run_starts(bundle_indices[members], filters)
    # Per bundle and filter, keep one matching member's sketch and a Hamming radius that covers the other matches.
    sketches = compute_sign_sketches(rotated)[members]
    representatives = np.repeat(
        sketches[starts], np.diff(starts, append=len(members)), axis=0
    )
    radii = np.maximum.reduceat(
        np.bitwise_count(sketches ^ representatives).sum(axis=1), starts
    )
    low, high = sketches[starts].view(np.int64).T
    yield bundle_indices[members[starts]], {
        "cap": filters[starts],
        "low": low,
        "high": high,
        "radius": radii,
    }


def _count_intra_clique_links(bundles: DataFrame) -> DataFrame:
    members = bundles.filter("clique IS NOT NULL").select(
        "clique", F.inline(F.arrays_zip("node", "copies"))
    )
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(totals), "clique").selectExpr(
        "node", "total - copies AS links", "root"
    )


def _verify(pairs: DataFrame, bundles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify each bundle pair, returning every linked `node` with its `links` count and a `root` it is connected to."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            links = [
                _find_links(*pair, min_cosine)
                for pair in zip(_members(batch["in_a"]), _members(batch["in_b"]))
            ]
            yield dict(zip(("node", "links", "root"), np.hstack(links)))

    for side in ("a", "b"):
        members = F.struct("node", "copies", "components").alias(f"in_{side}")
        pairs = join_parent(
            pairs, bundles.select(F.col("bundle").alias(side), members), side, "inner"
        )
    return map_batches(
        pairs.select("in_a", "in_b"), verify_pairs, "node long, links long, root long"
    )


def _members(
    bundles: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    split_columns = [
        np.split(
            column.flatten().to_numpy(),
            np.cumsum(pc.list_value_length(column).to_numpy())[:-1],
        )
        for column in bundles.flatten()
    ]
    for nodes, copies, components in zip(*split_columns):
        yield nodes, copies, _rescale_vectors(components.reshape(len(nodes), -1))


def _find_links(first: tuple, second: tuple, min_cosine: float) -> np.ndarray:
    (nodes_a, copies_a, vectors_a), (nodes_b, copies_b, vectors_b) = first, second
    norms = np.outer(
        np.linalg.norm(vectors_a, axis=1), np.linalg.norm(vectors_b, axis=1)
    )
    adjacency = vectors_a @ vectors_b.T / norms >= min_cosine
    if nodes_a[0] == nodes_b[0]:
        adjacency = np.triu(adjacency, 1)
    if not adjacency.any():
        return np.empty((3, 0), np.int64)
    roots_a = nodes_a
    roots_b = nodes_b
    sentinel = np.iinfo(np.int64).max
    while True:
        roots_b = np.minimum(
            roots_b, np.where(adjacency, roots_a[:, None], sentinel).min(axis=0)
        )
        new_roots_a = np.minimum(
            roots_a, np.where(adjacency, roots_b, sentinel).min(axis=1)
        )
        if (new_roots_a == roots_a).all():
            break
        roots_a = new_roots_a
    node_stats = np.hstack(
        [
            [nodes_a, adjacency @ copies_b, roots_a],
            [nodes_b, copies_a @ adjacency, roots_b],
        ]
    )
    return node_stats[:, node_stats[1] > 0]


def _normalize_and_rotate(
    components: pa.Array, lengths: np.ndarray, code: ProductCode
) -> np.ndarray:
    vectors = np.zeros((len(lengths), lengths.max(initial=1)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components.to_numpy()
    return code.rotate(normalize_rows(_rescale_vectors(vectors)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow or underflow when squaring. Cosine similarity is unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
