"""Tests for the machine learning models against NumPy references and held-out outcomes."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import run_sql
from tests.sessions import count_shuffled_rows
from vitalake.operators import neighbours
from vitalake.operators.frames import MaterializationScope
from vitalake.operators.kmeans import kmeans
from vitalake.operators.neighbours import nearest_neighbours
from vitalake.plain_sql import plain_sql


def numbers(data_dir: str, sql: str) -> np.ndarray:
    return run_sql(data_dir, sql).to_pandas().to_numpy(float)


def standardized_features(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    rows = numbers(
        data_dir,
        f"""
        SELECT customer_id, bmi, systolic_pressure, glucose_level, ldl_cholesterol, hdl_cholesterol, triglycerides
        FROM ({plain_sql("latest_measurements")})
        WHERE bmi BETWEEN 10 AND 80 AND systolic_pressure BETWEEN 60 AND 300 AND glucose_level BETWEEN 20 AND 600
          AND ldl_cholesterol BETWEEN 10 AND 400 AND hdl_cholesterol BETWEEN 10 AND 150
          AND triglycerides BETWEEN 30 AND 2000
        ORDER BY customer_id
        """,
    )
    features = rows[:, 1:]
    return rows[:, 0].astype(int), (features - features.mean(axis=0)) / features.std(
        axis=0
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def make_points_df(spark, vectors):
    return spark.createDataFrame(
        pa.table(
            {"id": range(len(vectors)), "vector": np.array(vectors, float).tolist()}
        )
    )


def test_knn_refinement_recovers_from_poor_initialization_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(30, size=30_000)
    points = (
        2 * rng.normal(size=(30, 6))[labels]
        + rng.normal(size=(30_000, 6)) * 0.8 ** labels[:, None]
    )
    knn_pdf = (
        nearest_neighbours(make_points_df(spark, points), 6, 5, curves=2, stretch=32)
        .where("id < 300")
        .toPandas()
    )
    kth_distances = np.array(
        [
            np.partition(pairwise_distances(point[None], points)[0], 5)[5]
            for point in points[:300]
        ]
    )
    assert (knn_pdf.distance <= kth_distances[knn_pdf.id] + 1e-9).mean() >= 0.97


def test_knn_is_independent_of_region_size_and_bounds_shuffled_rows(spark, monkeypatch):
    points_df = make_points_df(spark, np.random.default_rng(4).normal(size=(1000, 6)))
    single_region_rows = sorted(
        nearest_neighbours(points_df, 6, 5, stretch=128).collect()
    )
    shuffled_row_counts = []
    original_save = MaterializationScope.save

    def instrumented_save(scope, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_save(scope, df)

    monkeypatch.setattr(MaterializationScope, "save", instrumented_save)
    monkeypatch.setattr(neighbours, "REGION", 50)
    assert (
        sorted(nearest_neighbours(points_df, 6, 5, stretch=128).collect())
        == single_region_rows
    )
    assert 0 < max(shuffled_row_counts) < 40 * 1000


def test_knn_matches_duplicate_points_at_zero_distance(spark, as_if_large):
    vectors = [*[(0, 0)] * 400, *np.random.default_rng(0).normal(size=(400, 2))]
    knn_pdf = nearest_neighbours(
        make_points_df(spark, vectors), 2, 5, stretch=60
    ).toPandas()
    assert len(knn_pdf) == 5 * len(vectors)
    assert knn_pdf.query("id < 400").distance.max() == 0


@pytest.mark.parametrize("size", [1, 3])
def test_knn_returns_all_pairs_with_fewer_than_k_points(spark, size):
    assert nearest_neighbours(
        make_points_df(spark, np.eye(3)[:size]), 3, 5
    ).count() == size * (size - 1)


def test_kmeans_finds_small_distant_clusters(spark):
    rng = np.random.default_rng(3)
    clusters = [
        rng.normal(size=(40_000, 3)),
        *(rng.normal(size=(4, 3)) + 150 * axis for axis in np.eye(3)),
    ]
    best_cost = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    points = np.vstack(clusters)
    _, centroids = kmeans(make_points_df(spark, points), "id", "vector", 4, seed=0)
    assert (
        pairwise_distances(points, centroids).min(axis=1) ** 2
    ).sum() <= 1.15 * best_cost


def test_kmeans_with_fixed_seed_is_independent_of_partitioning(spark):
    points_df = make_points_df(spark, np.random.default_rng(1).normal(size=(3000, 3)))
    expected, actual = (
        kmeans(df, "id", "vector", 4, seed=5)[1]
        for df in (points_df, points_df.repartition(5))
    )
    np.testing.assert_allclose(expected, actual, atol=1e-9)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_kmeans_returns_one_centroid_per_distinct_point_despite_duplicates(
    spark, distinct
):
    vectors = [*[(0, 0)] * 20_000, *((x, 1) for x in range(1, distinct))]
    _, centroids = kmeans(make_points_df(spark, vectors), "id", "vector", 4, seed=0)
    assert sorted(map(tuple, centroids)) == sorted(set(vectors))
