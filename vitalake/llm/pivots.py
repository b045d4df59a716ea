"""Build vector signatures from the nearest reference points (pivots), ordered by distance.

Similar vectors rank the pivots in a similar order. See Chávez, Figueroa and Navarro, "Effective Proximity Retrieval
by Ordering Permutations" (2008), and Tellez, Chávez and Navarro, "Succinct Nearest Neighbor Search" (2013).
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.words import positions_within_groups
from vitalake.operators.sampling import deterministic_sample

_COSINES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters that control the trade-off between cost and recall."""

    signature_length: int = 16
    """Number of nearest pivots in a vector's signature."""

    lists_per_vector: int = 7
    """Number of signature pivots, nearest first, under which a vector is indexed."""

    min_shared: int = 3
    """Minimum number of signature pivots two vectors in a list must share for their similarity to be computed."""

    pivots_per_root: float = 8.0
    """Size of the pivot sample, as a multiple of the square root of the vector count."""

    max_pivot_values: int = 4_000_000
    """Maximum number of vector components in the pivot sample, which also bounds the broadcast size."""

    spacing: float = 1.5
    """Minimum angle between two pivots, as a multiple of the angle at the similarity threshold."""

    block_rows: int = 2048
    """Approximate number of vectors per block when splitting long lists; a task compares two blocks at a time."""

    waves: int = 4
    """Number of sequential waves in which the lists are shuffled. More waves use less disk and find the same links."""


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors into the rows of a float64 matrix. They must be finite, nonzero and of equal dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(
    points: DataFrame, threshold: float, settings: IndexSettings
) -> dict[int, np.ndarray]:
    """Select pivots for each dimensionality from a bounded sample of distinct ``embedding`` values.

    Sampled vectors that are too close to a selected pivot are skipped. Otherwise a cluster of near-duplicates would
    contain many pivots, and its members would get different signatures.
    """
    count, dimensions = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_size = min(
        math.ceil(settings.pivots_per_root * math.sqrt(count)),
        settings.max_pivot_values // (dimensions or 1),
    )
    sample = deterministic_sample(
        points.select("embedding"), "embedding", sample_size, count
    ).toArrow()["embedding"]
    max_similarity = math.cos(min(settings.spacing * math.acos(threshold), math.pi))
    return {
        dim: _select_diverse_candidates(
            normalize_vectors(sample.take(rows)), max_similarity
        )
        for dim, rows in _group_by_dimension(sample).items()
    }


def signature(
    spark: SparkSession,
    embedding: Column | str,
    pivots: Mapping[int, np.ndarray],
    length: int,
) -> Column:
    """Return the indices of a vector's nearest pivots, nearest first, or ``[0]`` if no pivots match its dimension."""
    broadcast_pivots = spark.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        signatures = defaultdict(lambda: [0])
        for dimensions, rows in _group_by_dimension(vectors).items():
            if (pivot_matrix := broadcast_pivots.value.get(dimensions)) is None:
                continue
            count = min(length, len(pivot_matrix))
            for batch in np.array_split(
                rows,
                min(
                    len(rows),
                    math.ceil(len(rows) * len(pivot_matrix) / _COSINES_PER_BATCH),
                ),
            ):
                distances = -(
                    normalize_vectors(vectors.take(batch)).astype(np.float32)
                    @ pivot_matrix.T
                )
                nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
                order = np.argsort(
                    np.take_along_axis(distances, nearest, axis=1), axis=1
                )
                signatures.update(
                    zip(
                        batch.tolist(),
                        np.take_along_axis(nearest, order, axis=1).tolist(),
                        strict=True,
                    )
                )
        return pa.array(
            [signatures[row] for row in range(len(vectors))], pa.list_(pa.int32())
        )

    return nearest_pivots(embedding)


class PivotIndex:
    """Inverted index from each pivot to the signature matrix rows that contain it. Negative entries are ignored."""

    def __init__(self, signatures: np.ndarray):
        self._count = len(signatures)
        rows, columns = np.nonzero(signatures >= 0)
        order = np.argsort(signatures[rows, columns])
        self._pivots = signatures[rows, columns][order]
        self._rows = rows[order]

    def shared_counts(self, queries: np.ndarray) -> np.ndarray:
        """Count the pivots each query shares with each indexed row by scanning the inverted lists of its pivots."""
        starts, ends = (
            np.searchsorted(self._pivots, queries.ravel(), side)
            for side in ("left", "right")
        )
        sizes = ends - starts
        matched_rows = self._rows[
            np.repeat(starts, sizes) + positions_within_groups(sizes)
        ]
        flat_indices = (
            np.repeat(np.arange(queries.size) // queries.shape[1] * self._count, sizes)
            + matched_rows
        )
        return np.bincount(flat_indices, minlength=len(queries) * self._count).reshape(
            len(queries), self._count
        )


def _group_by_dimension(vectors: pa.Array | pa.ChunkedArray) -> dict[int, np.ndarray]:
    lengths = pc.list_value_length(vectors).to_numpy()
    return {
        length: np.flatnonzero(lengths == length)
        for length in np.unique(lengths).tolist()
    }


def _select_diverse_candidates(
    candidates: np.ndarray, max_similarity: float
) -> np.ndarray:
    selected = np.empty(candidates.shape, np.float32)
    count = 0
    for candidate in candidates.astype(np.float32):
        if (selected[:count] @ candidate < max_similarity).all():
            selected[count] = candidate
            count += 1
    return selected[:count]
