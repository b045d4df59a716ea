"""Link near-duplicate embeddings by cosine similarity, using a pivot permutation index (see ``pivots``).

Identical vectors are first deduplicated into one point. Each point is added to the inverted lists of its nearest
pivots, and two points in a list are a candidate pair if their signatures share enough pivots. Candidates are verified
in double precision, so there can be false negatives but no false positives; ``compute_link_recall`` measures recall.
Long lists are split into blocks, and each task returns only link counts and a spanning forest, so a large cluster of
near-duplicates is never loaded into one task or written out as pairs. The lists are searched in sequential waves, so
the shuffle files hold only part of the index at a time.

Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and neither are vectors
of different dimensions. The threshold is inclusive. Ids are only labels: every row counts as a vector, even if its
``vec_id`` is null or duplicated. Other columns are not read, and empty input produces an empty result.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.linkage import find_components, to_star_edges
from vitalake.llm.pivots import (
    IndexSettings,
    PivotIndex,
    choose_pivots,
    signature,
    normalize_vectors,
)
from vitalake.operators.frames import MaterializationScope, materialize, union_all
from vitalake.operators.lookup import lookup_join

THRESHOLD = 0.9

_CHUNK_ROWS = 64


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other rows and ``component_id`` (its component's smallest id)."""
    hashed = vectors.select(
        "vec_id",
        "embedding",
        F.when(_is_valid_embedding(), _embedding_hash()).alias("digest"),
    )
    with MaterializationScope() as scope:
        distinct = scope.save(_deduplicate_vectors(hashed))
        pivots = choose_pivots(distinct, threshold, settings)
        signature_col = signature(
            hashed.sparkSession, "embedding", pivots, settings.signature_length
        )
        points = scope.save(distinct.withColumn("signature", signature_col))
        scope.discard(distinct)
        matches = _search_inverted_lists(
            points.select("point", "copies", "embedding", "signature"),
            threshold,
            settings,
            scope,
        )

        components = find_components(
            matches.where("root != point").select("point", "root"), scope
        ).toDF("point", "component")
        linked = scope.save(
            points.join(
                matches.groupBy("point").agg(F.sum("n_links").alias("n_links")),
                "point",
                "left",
            )
            .join(components, "point", "left")
            .withColumn("n_links", F.expr("coalesce(n_links, 0) + copies - 1"))
            .selectExpr(
                "digest",
                "least_id",
                "n_links",
                "coalesce(component, point) AS component",
            )
        )
        component_ids = linked.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        results = materialize(
            lookup_join(linked, component_ids, ["component"]).select(
                "digest", "n_links", "component_id"
            )
        )
    return lookup_join(
        hashed.drop("embedding"), results, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "bigint(coalesce(component_id, vec_id)) AS component_id",
    )


def compute_link_recall(
    vectors: DataFrame,
    linked: DataFrame,
    is_query: Column,
    threshold: float = THRESHOLD,
    block_rows: int = 2048,
) -> float:
    """Return the fraction of the query rows' true links found in ``linked``, the output of ``link_embeddings``.

    ``is_query`` is a predicate on ``vec_id``. The ground truth is computed by comparing the queries with all rows,
    one pair of blocks at a time. Recall is 1 if there are no true links.
    """
    valid = vectors.where(_is_valid_embedding()).select(
        "vec_id", "embedding", F.size("embedding").alias("dimensions")
    )
    queries = valid.where(is_query)
    query_count = queries.count()
    block_counts = {
        "asked": query_count // block_rows + 1,
        "held": valid.count() // block_rows + 1,
    }

    def assign_block_pairs(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        bucketed = df.withColumn(
            block_col,
            F.pmod(F.hash("vec_id", "embedding"), F.lit(block_counts[block_col])),
        )
        return bucketed.withColumn(
            other_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_col] - 1))),
        )

    def count_links(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(corpus_block)):
            return pa.table({"links": [0]})
        cosines = (
            normalize_vectors(query_block["embedding"])
            @ normalize_vectors(corpus_block["embedding"]).T
        )
        return pa.table({"links": [np.count_nonzero(cosines >= threshold)]})

    keys = ("dimensions", "asked", "held")
    pairs = (
        assign_block_pairs(queries, "asked", "held")
        .groupBy(*keys)
        .cogroup(assign_block_pairs(valid, "held", "asked").groupBy(*keys))
    )
    true_links = (
        pairs.applyInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
        or 0
    ) - query_count
    return (
        linked.where(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links > 0
        else 1.0
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists("embedding", lambda value: value != 0)


def _embedding_hash() -> Column:
    """Return a 128-bit hash of the embedding, used as the deduplication key."""
    return F.array(*(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    aggregations = map(
        F.expr,
        (
            "first(embedding) AS embedding",
            "count(*) AS copies",
            "min(vec_id) AS least_id",
        ),
    )
    points = df.where("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    return points.withColumn("point", F.monotonically_increasing_id())


def _search_inverted_lists(
    points: DataFrame,
    threshold: float,
    settings: IndexSettings,
    scope: MaterializationScope,
) -> DataFrame:
    """Search all tiles in waves, materializing each wave to free its shuffle files before the next one starts."""
    tiles = _build_tiles(points, settings, scope)
    keys = ("dimensions", "pivot", "low", "high")
    wave = F.pmod(F.xxhash64(*keys), F.lit(settings.waves))
    link_tile = _make_tile_linker(threshold, settings)
    schema = "point long, n_links long, root long"
    return union_all(
        scope.save(
            tiles.where(wave == wave_id).groupBy(*keys).applyInArrow(link_tile, schema)
        )
        for wave_id in range(settings.waves)
    )


def _build_tiles(
    points: DataFrame, settings: IndexSettings, scope: MaterializationScope
) -> DataFrame:
    """Replicate each posting to every tile, a pair of blocks (``low``, ``high``), that includes its ``block``."""
    pivot_col = F.explode(F.slice("signature", 1, settings.lists_per_vector))
    postings = points.select(
        "*", F.size("embedding").alias("dimensions"), pivot_col.alias("pivot")
    )
    block_counts = postings.groupBy("dimensions", "pivot").agg(
        F.ceil(F.count("*") / settings.block_rows).alias("blocks")
    )
    return (
        lookup_join(
            postings,
            scope.save(block_counts.where("blocks > 1")),
            ["dimensions", "pivot"],
            "left",
        )
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .selectExpr(
            "*",
            "pmod(xxhash64(point), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (blocks, other)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _make_tile_linker(
    threshold: float, settings: IndexSettings
) -> Callable[[tuple, pa.Table], pa.Table]:
    def link_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        """Return each linked point's number of linked rows and its component root within the tile."""
        _, pivot, low, high = (part.as_py() for part in key)
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("point", "copies", "block")
        )
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        query_rows = np.flatnonzero(blocks == low)
        indexed_rows = np.flatnonzero(blocks == high)
        for src, dst in _iter_verified_pairs(
            tile, query_rows, indexed_rows, pivot, threshold, settings
        ):
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            roots_differ = roots[src] != roots[dst]
            merged_roots = np.arange(len(tile))
            np.put(
                merged_roots,
                *to_star_edges(roots[src[roots_differ]], roots[dst[roots_differ]])
            )
            roots = merged_roots[roots]
        return pa.table({"point": ids, "n_links": n_links, "root": ids[roots]}).filter(
            n_links > 0
        )

    return link_tile


def _iter_verified_pairs(
    tile: pa.Table,
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
    pivot: int,
    threshold: float,
    settings: IndexSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's linked row pairs in chunks. A pair in several lists is emitted only for the lowest pivot."""
    unit_vectors = normalize_vectors(tile["embedding"])
    signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
    list_pivots = signatures[:, : settings.lists_per_vector]
    lower_pivots = np.where(list_pivots < pivot, list_pivots, -1)
    signature_index = PivotIndex(signatures[indexed_rows])
    lower_pivot_index = PivotIndex(lower_pivots[indexed_rows])
    min_shared = min(settings.min_shared, signatures.shape[1])
    is_same_block = np.array_equal(query_rows, indexed_rows)
    for start in range(0, len(query_rows), _CHUNK_ROWS):
        chunk = query_rows[start : start + _CHUNK_ROWS]
        candidates = signature_index.shared_counts(signatures[chunk]) >= min_shared
        candidates &= lower_pivot_index.shared_counts(lower_pivots[chunk]) == 0
        if is_same_block:
            candidates &= chunk[:, None] < indexed_rows
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        is_similar = (
            unit_vectors[chunk[rows]] @ unit_vectors[indexed_rows[columns]].T
            >= threshold
        )
        row, column = np.nonzero(candidates[np.ix_(rows, columns)] & is_similar)
        if len(row):
            yield chunk[rows[row]], indexed_rows[columns[column]]
