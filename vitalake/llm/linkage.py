"""Cluster linked duplicates into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.operators.components import connected_components
from vitalake.operators.frames import MaterializationScope

LINKS_PER_TASK = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest of stars, linking each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(ids))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    is_non_root = ids != ids[roots]
    return ids[is_non_root], ids[roots[is_non_root]]


def find_components(edges: DataFrame, scope: MaterializationScope) -> DataFrame:
    """Run ``connected_components`` on a materialized edge list with two long columns.

    Each partition's edges are first reduced to stars locally, so fewer join iterations are needed.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            yield pa.record_batch(list(to_star_edges(*endpoints)), ["node", "root"])

    num_partitions = math.ceil(max(edges.count(), 1) / LINKS_PER_TASK)
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(
            reduce_partition, "node long, root long"
        ),
        scope,
    )
