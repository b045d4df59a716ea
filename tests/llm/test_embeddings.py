import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.made_up import brute_force_components, table
from vitalake.llm.embeddings import link_embeddings, compute_link_recall
from vitalake.llm.pivots import IndexSettings, PivotIndex

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_pivot_index_counts_shared_pivots():
    index = PivotIndex(np.array([[3, 1, 2], [2, 5, -1], [7, 8, 9]]))
    assert index.shared_counts(np.array([[2, 3, 5], [-1, 9, 4]])).tolist() == [
        [2, 2, 0],
        [0, 0, 1],
    ]


def test_links_have_no_false_positives_and_high_recall(spark, as_if_large):
    rng = np.random.default_rng(3)

    def add_noise(centers: np.ndarray, scale: float) -> np.ndarray:
        return centers + scale * rng.normal(size=centers.shape)

    # Unrelated vectors, pairs on both sides of the threshold, a tight cluster, a loose cluster and exact duplicates.
    base_vectors = rng.normal(size=(3000, 64))
    clusters = [
        add_noise(base_vectors[[0] * 700], 0.05),
        add_noise(base_vectors[[1] * 300], 0.35),
        base_vectors[[2] * 500],
    ]
    matrix = rng.permutation(
        np.vstack([base_vectors, add_noise(base_vectors[3:1503], 0.46), *clusters])
    ).astype(np.float32)
    unit_vectors = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    expected_n_links = is_similar.sum(axis=1) - 1

    vectors_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    linked_df = link_embeddings(vectors_df, settings=IndexSettings(block_rows=200))
    _, n_links, component_ids = np.array(sorted(linked_df.collect())).T
    assert (n_links <= expected_n_links).all()
    for mask in (
        expected_n_links == 1,
        (expected_n_links > 1) & (expected_n_links < 400),
        expected_n_links >= 400,
    ):
        assert n_links[mask].sum() > 0.95 * expected_n_links[mask].sum() > 0
    expected_components = brute_force_components(
        len(matrix), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    assert all(
        component_id in members
        for component_id, members in zip(component_ids, expected_components)
    )
    assert (
        np.mean(component_ids == [min(members) for members in expected_components])
        > 0.99
    )
    recall = compute_link_recall(
        vectors_df, linked_df, F.col("vec_id") % 50 == 0, block_rows=100
    )
    assert recall == n_links[::50].sum() / expected_n_links[::50].sum()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    # Adjacent vectors in this chain have cosine similarities of exactly 0.8 and 0.96; the endpoints have 0.6.
    chain_rows = [(20, [1e30, 0.0]), (21, [4.0, 3.0]), (22, [3e-30, 4e-30])]
    other_rows = [
        (30, [1.0, 0.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (None, [2.0, 0.0, 0.0]),
        (40, [1.0] * 50_000),
    ]
    actual = link_embeddings(
        table(
            spark,
            [*enumerate(invalid_vectors), *chain_rows, *other_rows],
            VECTORS_SCHEMA,
        ),
        threshold=0.8,
    ).collect()
    expected_singletons = [
        (vec_id, 0, vec_id) for vec_id in [*range(len(invalid_vectors)), 40]
    ]
    expected_linked = [
        (20, 1, 20),
        (21, 2, 20),
        (22, 1, 20),
        (30, 2, 30),
        (30, 2, 30),
        (None, 2, 30),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected_singletons + expected_linked)
    assert link_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []
