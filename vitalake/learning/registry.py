"""Fitted model parameters, stored as small warehouse tables that can also be queried with SQL."""

import numpy as np

from vitalake.operators.frames import create_small_df
from vitalake.sources.warehouse import MODELS, Warehouse

INTERCEPT = "(intercept)"


def _save(warehouse: Warehouse, name: str, rows: list[tuple], schema: str) -> None:
    warehouse.table(MODELS, name).replace(
        create_small_df(warehouse.spark, rows, schema)
    )


def _load(warehouse: Warehouse, name: str) -> list[tuple]:
    return sorted(warehouse.table(MODELS, name).read().collect())


def save_centres(warehouse: Warehouse, name: str, centroids: np.ndarray) -> None:
    """Save the centroids, one row per cluster."""
    _save(
        warehouse,
        name,
        list(enumerate(centroids.tolist())),
        "group_no int, centre array<double>",
    )


def load_centres(warehouse: Warehouse, name: str) -> np.ndarray:
    return np.array([centroid for _, centroid in _load(warehouse, name)])
