"""Customer clustering and similarity search using the latest values of six measurements as features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.learning import registry
from vitalake.operators.frames import materialize
from vitalake.operators.kmeans import distance_to_centroid, kmeans, nearest_centroid
from vitalake.operators.moments import Moments
from vitalake.operators.neighbours import CURVES, STRETCH, nearest_neighbours
from vitalake.plans.latest import with_latest_values
from vitalake.quality.suites import VALID_RANGES
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import CUSTOMERS, Tables

FEATURES = (
    "bmi",
    "systolic_pressure",
    "glucose_level",
    "ldl_cholesterol",
    "hdl_cholesterol",
    "triglycerides",
)
SCALING = "phenotype_scaling"
GROUP_MEANS = "phenotype_means"


def get_plausible_features(raw: Tables) -> DataFrame:
    """Return the customers whose latest ``FEATURES`` are all non-null and within their valid ranges."""
    latest = with_latest_values(
        raw, raw[CUSTOMERS.name].select("customer_id"), *FEATURES
    )
    return latest.where(
        " AND ".join(
            f"{name} BETWEEN {VALID_RANGES[name][0]} AND {VALID_RANGES[name][1]}"
            for name in FEATURES
        )
    )


def _to_feature_vectors(features: DataFrame, scaling: Moments) -> DataFrame:
    return features.select("customer_id", F.array(*scaling.standardized())).toDF(
        "id", "vector"
    )


def find_similar_patients(
    raw: Tables, k: int = 5, seed: int = 0, curves: int = CURVES, stretch: int = STRETCH
) -> DataFrame:
    """Find each customer's ``k`` nearest neighbours by standardized features."""
    features = materialize(get_plausible_features(raw))
    vectors = _to_feature_vectors(features, Moments.of(features, FEATURES))
    neighbours = nearest_neighbours(vectors, len(FEATURES), k, seed, curves, stretch)
    return neighbours.toDF("customer_id", "neighbour_id", "neighbour_rank", "distance")


def fit_phenotypes(
    raw: Tables, warehouse: Warehouse, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means and save the scaling and cluster means for ``assign_phenotypes``."""
    features = materialize(get_plausible_features(raw))
    scaling = Moments.of(features, FEATURES)
    if scaling.count == 0:
        return features.selectExpr("customer_id", "0 AS phenotype", "0D AS distance")
    vectors = _to_feature_vectors(features, scaling)
    centroids, means = kmeans(vectors, "id", "vector", num_clusters, seed)
    registry.save_moments(warehouse, SCALING, scaling)
    registry.save_centres(warehouse, GROUP_MEANS, means)
    return _assign_clusters(vectors, centroids, means)


def assign_phenotypes(raw: Tables, warehouse: Warehouse) -> DataFrame:
    """Assign customers, including new ones, to the nearest saved cluster."""
    means = registry.load_centres(warehouse, GROUP_MEANS)
    return _assign_clusters(
        _to_feature_vectors(
            get_plausible_features(raw), registry.load_moments(warehouse, SCALING)
        ),
        means,
        means,
    )


def _assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    return (
        vectors.withColumn("phenotype", nearest_centroid("vector", centroids))
        .select("id", "phenotype", distance_to_centroid("vector", means, "phenotype"))
        .toDF("customer_id", "phenotype", "distance")
    )
