"""Approximate k-nearest neighbours for low-dimensional points, without an all-pairs comparison.

Points are sorted along several randomly rotated Z-order curves, which tend to preserve locality. Each curve is
split into equal-sized segments (the ``stretch`` column), and neighbours are searched for within each segment.
A neighbour missed on one curve is usually found on another. The neighbour lists are then refined with two-hop
neighbours until convergence, as in Dong et al., "Efficient K-Nearest Neighbor Graph Construction" (2011). Compute and
shuffle volume grow linearly, and segments stay balanced even when points are clustered or duplicated.

Candidate pairs are generated, scored and mostly pruned within tasks; each neighbour list is shuffled as one row.

Functions that run on executors are nested so that they are pickled by value and need only NumPy and Arrow there.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import MaterializationScope
from vitalake.operators.lookup import lookup_join
from vitalake.operators.ordered import running_totals

CURVES, STRETCH = 6, 512

CONVERGENCE_THRESHOLD = 0.01
"""The search has converged once an iteration replaces at most this fraction of the requested neighbours."""

REGION = 4096
"""Number of consecutive points on the first curve whose neighbour lists one task expands. Never affects the result."""

_EXTRA_NEIGHBOURS = 5
_BITS_PER_AXIS = 20
_GRID_RADIUS = 64


def nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    k: int,
    seed: int = 0,
    curves: int = CURVES,
    stretch: int = STRETCH,
) -> DataFrame:
    """Return ``k`` neighbours per ``id``, with columns ``neighbour``, ``rank`` and exact Euclidean ``distance``.

    ``points`` must have a unique integer ``id`` and a standardized ``vector``, and is read more than once. More
    ``curves`` or a larger segment size (``stretch``) give a better initial graph, and so fewer iterations.
    """
    num_points = points.count()
    width = k + _EXTRA_NEIGHBOURS
    curve_points = points.withColumn("curve", F.explode(F.lit(list(range(curves)))))
    curve_points = curve_points.withColumn(
        "spot", _z_order_key(dimensions, curves, seed)
    )
    indexed = running_totals(
        curve_points, ["curve"], ["spot", "id"], {"position": F.lit(1)}
    )
    segments_per_point = math.ceil(num_points / stretch) / max(num_points, 1)
    indexed = indexed.withColumn(
        "stretch", F.floor((F.col("position") - 1) * segments_per_point)
    )
    first_curve = indexed.where("curve = 0").groupBy("id", "vector")
    with MaterializationScope() as scope:
        home_regions = scope.save(
            first_curve.agg(F.expr(f"min(position) div {REGION} AS home"))
        )
        graph, num_updates = (
            scope.save(
                _select_nearest_candidates(
                    _search_curve_segments(indexed, dimensions, width), width
                )
            ),
            math.inf,
        )
        while num_updates > CONVERGENCE_THRESHOLD * k * num_points:
            existing = graph.selectExpr(
                "id", "nearest.neighbour", "nearest.distance", "false AS is_new"
            )
            candidates = _find_two_hop_candidates(
                _replicate_to_regions(graph, home_regions, width), dimensions, width
            )
            previous_graph, graph = graph, scope.save(
                _select_nearest_candidates(existing.union(candidates), width)
            )
            scope.discard(previous_graph)
            num_updates = (
                graph.select(F.inline(F.slice("nearest", 1, k))).where("is_new").count()
            )
        top_k = F.expr(
            f"sort_array(transform(slice(nearest, 1, {k}), one -> (one.distance, one.neighbour)))"
        )
        ranked = scope.keep(graph).select(
            "id", F.posexplode(top_k).alias("place", "found")
        )
    return ranked.selectExpr(
        "id", "found.neighbour", "place + 1 AS rank", "found.distance"
    )


def _select_nearest_candidates(candidates: DataFrame, width: int) -> DataFrame:
    """Collect the ``width`` closest distinct candidates per ``id`` as ``nearest``. Ties favour existing neighbours.

    Each input row packs several candidates into the ``neighbour`` and ``distance`` arrays, exploded after the shuffle.
    """
    pairs = candidates.repartition("id").select(
        "id", "is_new", F.inline(F.arrays_zip("neighbour", "distance"))
    )
    # Break remaining ties by a hash of the pair; otherwise all duplicates of a point would pick the same few neighbours.
    sort_key = "struct(distance, is_new, hash(id, neighbour) AS lot, neighbour)"
    distinct = pairs.groupBy("id", "neighbour").agg(
        *(F.min(name).alias(name) for name in ("distance", "is_new"))
    )
    return distinct.groupBy("id").agg(
        F.expr(f"slice(sort_array(collect_list({sort_key})), 1, {width}) AS nearest")
    )


def _replicate_to_regions(
    graph: DataFrame, home_regions: DataFrame, width: int
) -> DataFrame:
    """Replicate each point and its neighbour list to its home ``region`` and every region with an adjacent point.

    Adjacent points are its forward and reverse neighbours. ``reach`` is the distance threshold for new candidates.
    """
    edges = graph.join(home_regions, "id").selectExpr(
        "id", "home", "explode(nearest.neighbour) AS neighbour"
    )
    region_lookup = home_regions.selectExpr("id AS neighbour", "home AS other_home")
    edges = lookup_join(
        edges, region_lookup, ["neighbour"], probe=graph.select(F.inline("nearest"))
    ).where("home != other_home")
    replicas = edges.selectExpr(
        "stack(2, id, other_home, neighbour, home) AS (id, region)"
    )
    remote_regions = replicas.groupBy("id").agg(
        F.collect_set("region").alias("regions")
    )
    radius = (
        f"coalesce(get(nearest.distance, {width - 1}), double('Infinity')) AS reach"
    )
    points = (
        graph.selectExpr("id", "nearest.neighbour AS listed", radius)
        .join(home_regions, "id")
        .join(remote_regions, "id", "left")
    )
    region = "explode(array_append(coalesce(regions, array()), home)) AS region"
    return points.selectExpr("id", "vector", "listed", "reach", "home", region)


def _find_two_hop_candidates(
    replicated: DataFrame, dimensions: int, width: int
) -> DataFrame:
    """Return each point's two-hop neighbours that are closer than its ``reach`` and not yet in its neighbour list."""

    def search_region(points: pa.Table) -> pa.Table:
        points, size = points.sort_by("id"), len(points)
        ids, radius, home, region = (
            points[name].to_numpy() for name in ("id", "reach", "home", "region")
        )
        vectors = (
            points["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(size, dimensions)
        )
        lists = points["listed"].combine_chunks()
        row_indices = np.arange(size)
        is_home = home == region

        # Map neighbour ids to row indices. A point's own index pads its list and replaces neighbours absent from this group.
        neighbour_ids = ids[:, None].repeat(width + 1, axis=1)
        neighbour_ids[
            np.arange(width + 1) < lists.value_lengths().to_numpy()[:, None]
        ] = lists.flatten().to_numpy()
        positions = ids.searchsorted(neighbour_ids).clip(max=size - 1)
        adjacency = np.where(
            ids[positions] == neighbour_ids, positions, row_indices[:, None]
        )

        # Encode each edge as one integer. Expand a point's list only in its home region, where all its neighbours are present.
        src = row_indices.repeat(width + 1)
        dst = adjacency.ravel()
        edges = src * size + dst
        reverse_edges = dst * size + src
        query_idx, first_hop = np.divmod(
            np.union1d(edges[is_home[dst]], reverse_edges[is_home[src]]), size
        )
        second_hop = adjacency[first_hop]
        query_vectors = vectors[query_idx]
        distances = np.column_stack(
            [
                np.linalg.norm(query_vectors - vectors[idx], axis=1)
                for idx in second_hop.T
            ]
        )
        is_nearer = distances < radius[query_idx, None]
        pairs, first_idx = np.unique(
            (query_idx[:, None] * size + second_hop)[is_nearer], return_index=True
        )
        is_new = ~np.isin(pairs, edges)
        point, neighbour = np.divmod(pairs[is_new], size)
        return pa.table(
            {
                "id": ids[point],
                "other": ids[neighbour],
                "distance": distances[is_nearer][first_idx[is_new]],
            }
        )

    candidates = replicated.groupBy("region").applyInArrow(
        search_region, "id bigint, other bigint, distance double"
    )
    return candidates.selectExpr(
        "id",
        "array(other) AS neighbour",
        "array(distance) AS distance",
        "true AS is_new",
    )


def _search_curve_segments(indexed: DataFrame, dimensions: int, k: int) -> DataFrame:
    def search_segment(points: pa.Table) -> pa.Table:
        points = points.sort_by("id")
        ids = points["id"].to_numpy()
        vectors = (
            points["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), dimensions)
        )
        # Squared distances minus the query point's squared norm, which does not affect the ranking.
        scores = (vectors**2).sum(axis=1) - 2 * vectors @ vectors.T
        np.fill_diagonal(scores, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        nearest = np.argpartition(scores, num_neighbours, axis=1)[:, :num_neighbours]
        distances = np.linalg.norm(vectors[:, None] - vectors[nearest], axis=2)
        offsets = pa.array(np.arange(len(ids) + 1) * num_neighbours, pa.int32())
        lists = (
            pa.ListArray.from_arrays(offsets, values.ravel())
            for values in (ids[nearest], distances)
        )
        return pa.table([ids, *lists], ["id", "neighbour", "distance"])

    schema = "id bigint, neighbour array<bigint>, distance array<double>"
    return (
        indexed.groupBy("curve", "stretch")
        .applyInArrow(search_segment, schema)
        .withColumn("is_new", F.lit(True))
    )


def _z_order_key(dimensions: int, curves: int, seed: int) -> Column:
    """Return a binary sort key for the ``vector`` column along the Z-order curve selected by the ``curve`` column."""
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(rng.normal(size=(curves, dimensions, dimensions))).Q
    shifts = rng.normal(size=(curves, dimensions))

    @F.arrow_udf("binary")
    def interleave_bits(curve: pa.Array, vector: pa.Array) -> pa.Array:
        curve_ids = curve.to_numpy()
        vectors = vector.flatten().to_numpy().reshape(-1, dimensions)
        rotated = (
            np.einsum("pa,pab->pb", vectors, rotations[curve_ids]) + shifts[curve_ids]
        )
        cells = np.clip(
            (rotated / _GRID_RADIUS + 1) * 2 ** (_BITS_PER_AXIS - 1),
            0,
            2**_BITS_PER_AXIS - 1,
        )
        bits = (
            cells.astype(np.int64)[:, None] >> np.arange(_BITS_PER_AXIS)[::-1, None]
        ) & 1
        packed = np.packbits(bits.reshape(len(vectors), -1), axis=1)
        return pa.array([row.tobytes() for row in packed], pa.binary())

    return interleave_bits("curve", "vector")
