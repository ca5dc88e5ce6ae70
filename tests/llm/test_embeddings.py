from collections import Counter
from functools import reduce

import numpy as np
import pytest

from bankaudit.llm import embeddings
from bankaudit.llm.embeddings import find_near_duplicate_vectors
from bankaudit.llm.product_code import ProductCode, normalize_rows
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import collect_row_counts, components, get_min_id

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>, node int, vector int, n_links int"
    return create_local_df(spark, [(*row, 1, None, 3) for row in rows], schema)


def generate_vectors_at_similarity(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


@pytest.mark.parametrize("blocks", [2, 3])
def test_list_decoding_returns_exactly_the_filters_above_threshold(blocks):
    rng = np.random.default_rng(0)
    codewords = normalize_rows(rng.normal(size=(blocks, 20, 64))).astype("f4") * 8
    code = ProductCode(np.ones((1, blocks * 64)), codewords, level=2.2, margin=0.3)
    vectors = normalize_rows(rng.normal(size=(50, blocks * 64)))
    expected = set()
    for row_index, vector in enumerate(vectors):
        dot_products = reduce(
            np.add.outer,
            [
                codebook @ subvector
                for codebook, subvector in zip(codewords, vector.reshape(blocks, -1))
            ],
        ).ravel()
        expected |= {
            (row_index, filter_id)
            for filter_id in np.flatnonzero(
                dot_products >= min(2.2, dot_products.max() - 0.3)
            )
        }
    assert set(zip(*code.decode(vectors))) == expected


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, spread_out):
    rng = np.random.default_rng(1)
    vectors = list(normalize_rows(rng.normal(size=(300, 48))))
    vectors += list(
        generate_vectors_at_similarity(np.tile(vectors[0], (700, 1)), 0.9995, rng)
    )
    # Add a second dense cluster that links to only part of the first, plus outliers on the first cluster's boundary.
    vectors += list(
        generate_vectors_at_similarity(
            np.tile(generate_vectors_at_similarity(vectors[0], 0.9, rng), (400, 1)),
            0.99999,
            rng,
        )
    )
    vectors += list(
        generate_vectors_at_similarity(np.tile(vectors[0], (5, 1)), 0.901, rng)
    )
    vectors += (
        list(generate_vectors_at_similarity(np.tile(vectors[1], (60, 1)), 0.985, rng))
        + [vectors[2]] * 30
    )
    for _ in range(25):
        vectors.append(generate_vectors_at_similarity(vectors[-1], 0.945, rng))
    vectors = np.array(vectors, np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    component_ids = [
        get_min_id(ids[node] for node in component)
        for component in components(len(ids), lambda a, b: adjacency[a][b])
    ]
    expected = Counter(
        (vec_id, sum(links) - 1, component_id, vec_id == component_id)
        for vec_id, links, component_id in zip(ids, adjacency, component_ids)
    )
    assert (
        collect_row_counts(
            find_near_duplicate_vectors(table(spark, zip(ids, vectors.tolist()))),
            *COLUMNS,
        )
        == expected
    )


def test_dominant_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def verify_with_pair_limit(pairs_df, *args, original_verify=embeddings._verify):
        assert pairs_df.count() < 100
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(embeddings, "_verify", verify_with_pair_limit)
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(100, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_similarity(
                np.tile(base_vectors[7], (9999, 1)), 0.99, rng
            ),
        ]
    )
    linked_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()))
    ).filter("n_links > 0")
    assert collect_row_counts(linked_df, "n_links", "component_id") == {
        (9999, 7): 10_000
    }


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.normal(size=(2000, 64)))
    neighbours = np.vstack(
        [
            generate_vectors_at_similarity(vectors[:1000], 0.9 + 1e-9, rng),
            generate_vectors_at_similarity(vectors[1000:], 0.9 - 1e-9, rng),
        ]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(np.vstack([vectors, neighbours]).tolist()), "double")
    )
    linked_ids = [
        row.vec_id
        for row in result_df.filter("n_links > 0 AND vec_id < 2000").collect()
    ]
    assert max(linked_ids) < 1000 and len(linked_ids) >= 975


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    edge_case_rows = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
        (None, None),
    ]
    duplicate_rows = [(23, [-1.0, 0.0])] * 2
    result_df = find_near_duplicate_vectors(
        table(
            spark,
            [*enumerate(invalid_vectors), *edge_case_rows, *duplicate_rows],
            "double",
        )
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (None, 0, None, False),
        ]
        + [(23, 1, 23, True)] * 2
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
