"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Each document is represented by its set of distinct five-word shingles, with ASCII letters lowercased; a shorter text
forms a single shingle. The join is a T-occurrence search (see ``divide_skip``) over an inverted index that is
partitioned into shards of bounded size:

1. A frequency pass prunes documents that share too few shingles with the rest of the corpus to have a match.
   The remaining shingle sets are deduplicated, so exact duplicates are processed only once.
2. Prefix filtering: similar sets must share one of their rarest shingles. These shingles are used to co-locate related
   sets, and to route each set as a query to the few shards that may contain a match.
3. Each shard builds its inverted lists and runs its queries, one bounded batch per task.

A null or empty text has no shingles and is never linked. Texts are not truncated, and the threshold is inclusive. Ids
are only labels: every row is compared by its own text, even if its ``doc_id`` is null or duplicated. Other columns are
not read, and empty input produces an empty result. Shingles are compared as 64-bit hashes.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.census import find_repeated_windows
from vitalake.llm.divide_skip import InvertedIndex, OverlapSearch
from vitalake.llm.linkage import find_components
from vitalake.llm.words import WordWindows, Words, run_starts, slice_batches
from vitalake.operators.frames import MaterializationScope, materialize
from vitalake.operators.keyed import top_per_key
from vitalake.operators.lookup import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

SHARD_LOAD = 250_000
"""Approximate number of shingles indexed per shard, and of query shingles per task."""

_SET_OVERHEAD = 500
"""Fixed load added per set on top of its shingle count, to limit the number of sets in a shard of short texts."""


class SimilarSets(NamedTuple):
    """``members`` maps ``doc_id`` to ``set_id``. ``links`` has ``set_id``, ``other_id`` and ``similarity``."""

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    shard_load: int = SHARD_LOAD,
) -> SimilarSets:
    """Return the document-to-set mapping and one link per similar pair of distinct shingle sets.

    A cluster of n near-duplicates has up to n^2 / 2 links. If only clusters matter, use ``cluster_near_duplicates``.
    """
    with MaterializationScope() as scope:
        index = _Index(docs, Fraction(str(threshold)), width, shard_load, scope)
        links = index.search(
            index.rare_shingles.withColumn("rank", _rank(F.lit(1), F.col("set_id")))
        )
        return SimilarSets(materialize(index.members), scope.keep(links))


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    shard_load: int = SHARD_LOAD,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, with the smallest id and the size of its connected component.

    Produces the same clusters as ``find_similar_sets`` without its quadratic cost. A first pass compares each set only
    with the leaders (representative sets) of its rare shingles, which connects most of each near-duplicate cluster.
    The full search then skips pairs that are already connected.
    """
    with MaterializationScope() as scope:
        index = _Index(docs, Fraction(str(threshold)), width, shard_load, scope)
        leader_links = index.search_leaders().drop("similarity")
        initial_components = find_components(leader_links, scope)
        sizes = initial_components.groupBy("component").agg(
            (F.count("*") + 1).alias("class_size")
        )
        clustered = lookup_join(
            _with_component(index.shards.select("set_id"), initial_components),
            sizes,
            ["component"],
            "left",
        )
        ranks = clustered.select(
            "set_id",
            _rank(F.coalesce("class_size", F.lit(1)), F.col("component")).alias("rank"),
        )
        remaining_links = index.search(
            scope.save(index.rare_shingles.join(ranks, "set_id"))
        ).drop("similarity")

        members = scope.save(
            _with_component(
                index.members,
                find_components(leader_links.union(remaining_links), scope),
            )
        )
        component_stats = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
        return materialize(
            lookup_join(members, component_stats, ["component"]).drop(
                "component", "set_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Here ``doc_id`` is treated as a key: rows with a null id are dropped, and duplicate ids keep the longest text.
    """
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("doc")
    )
    if not keyed_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        longest_first = [F.octet_length("doc.text").desc(), F.col("doc.text").desc()]
        keyed_docs = top_per_key(keyed_docs, ["doc_id"], longest_first, 1, "position")
    duplicates = cluster_near_duplicates(
        keyed_docs.select("doc_id", "doc.text"), threshold, width
    ).where("doc_id != component_id")
    return keyed_docs.join(
        duplicates.hint("shuffle_hash"), "doc_id", "left_anti"
    ).select("doc.*")


def distinct_shingles(texts: pa.Array, width: int) -> WordWindows:
    """Return the distinct shingles of each text, sorted by fingerprint. Positions are not preserved."""
    rows, _, fingerprints = Words.of(pc.ascii_lower(texts)).windows(
        width, short_too=True
    )
    for start, end in pairwise([*np.flatnonzero(run_starts(rows)).tolist(), len(rows)]):
        fingerprints[start:end].sort()
    distinct = run_starts(rows, fingerprints)
    return WordWindows(
        rows[distinct], np.zeros(distinct.sum(), np.int32), fingerprints[distinct]
    )


class _Index:
    """Sharded index of the distinct candidate sets, with the rare shingles used to route queries to shards."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: Fraction,
        width: int,
        shard_load: int,
        scope: MaterializationScope,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )
        self.threshold = threshold.limit_denominator(10_000)
        self.shard_load = shard_load
        self.steps = scope
        shingled = scope.save(
            self._shingled(docs, width).withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        )
        self.sets = scope.save(
            shingled.where("digest IS NOT NULL")
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min("row_id").alias("set_id"), F.first("shingles").alias("shingles"))
        )
        members = lookup_join(
            shingled.drop("shingles"),
            self.sets.select("digest", "set_id"),
            ["digest"],
            "left",
        )
        self.members = members.selectExpr(
            "doc_id", "n_shingles", "coalesce(set_id, row_id) AS set_id"
        )
        self.rare_shingles = scope.save(self._rare_shingles())
        self.leaders = scope.save(self._leaders())
        self.shards = scope.save(self._shards())

    def search_leaders(self) -> DataFrame:
        """Match sets against the leaders of their rare shingles. Only leaders are indexed, so the cost is linear."""
        queries = self.leaders.where("set_id != leader")
        routes = lookup_join(
            queries, self.shards.withColumnRenamed("set_id", "leader"), ["leader"]
        )
        indexed = routes.selectExpr("leader AS set_id", "shard").withColumn(
            "rank", _rank(F.lit(1), F.col("set_id"))
        )
        return self._answer(
            routes.withColumn("rank", _rank(F.lit(0), F.lit(0))), indexed.distinct()
        )

    def search(self, ranked: DataFrame) -> DataFrame:
        """Return one link from each set to every higher-ranked cluster that contains a match.

        ``ranked`` is ``rare_shingles`` with a ``rank`` that is constant within a cluster. The highest-ranked cluster
        containing a shingle issues no queries for it, so large clusters should rank high.
        """
        postings = ranked.join(self.shards, "set_id")
        shard_stats = postings.groupBy("shingle", "shard").agg(
            F.max("rank").alias("top_rank"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        shard_stats = self.steps.save(shard_stats)
        shingle_stats = shard_stats.groupBy("shingle").agg(
            F.max("top_rank").alias("highest"), F.min("smallest").alias("least")
        )
        queries = self.steps.save(
            lookup_join(ranked, shingle_stats, ["shingle"]).where(
                "rank < highest AND least <= reach"
            )
        )
        routes = lookup_join(queries, shard_stats, ["shingle"]).where(
            "rank < top_rank AND smallest <= reach AND size <= farthest"
        )
        return self._answer(
            routes, postings.select("set_id", "shard", "rank").distinct()
        )

    def _shingled(self, docs: DataFrame, width: int) -> DataFrame:
        """Return each row's shingle count, plus its shingle set and digest if enough shingles occur in other rows."""
        threshold = self.threshold

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                rows, _, fingerprints = distinct_shingles(batch["text"], width)
                sizes = np.bincount(rows, minlength=len(batch))
                n_shared = batch["count"].fill_null(0).to_numpy()
                candidate_mask = (sizes > 0) & (
                    n_shared * threshold.denominator >= sizes * threshold.numerator
                )
                sets = np.split(fingerprints.view(np.int64), np.cumsum(sizes)[:-1])
                sets = [
                    shingles if is_candidate else None
                    for shingles, is_candidate in zip(sets, candidate_mask, strict=True)
                ]
                digests = [
                    None if shingles is None else xxhash.xxh3_128_digest(shingles)
                    for shingles in sets
                ]
                columns = [
                    batch["label"],
                    sizes,
                    pa.array(digests, pa.binary()),
                    pa.array(sets, pa.list_(pa.int64())),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_shingles", "digest", "shingles"]
                )

        # Rows with a duplicate or null id are counted together, which can only make the filter more permissive.
        texts = docs.selectExpr(
            "bigint(doc_id) AS label", "coalesce(bigint(doc_id), 0) AS doc_id", "text"
        )
        shared_counts = (
            find_repeated_windows(
                texts, lambda column: distinct_shingles(column, width)
            )
            .groupBy("doc_id")
            .count()
        )
        with_counts = texts.join(
            self.steps.save(shared_counts).hint("shuffle_hash"), "doc_id", "left"
        )
        return with_counts.mapInArrow(
            shingle_batches,
            "doc_id long, n_shingles long, digest binary, shingles array<long>",
        )

    def _rare_shingles(self) -> DataFrame:
        """Return each set's prefix: the shingles that could be the rarest one it shares with a match.

        The overlap is limited to that shingle and the more frequent ones, which bounds the match's size by ``reach``.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = self.sets.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = self.steps.save(
            postings.groupBy("shingle").count().where("count > 1")
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("count"), "shingle"
        )
        return (
            lookup_join(postings, shared_shingles, ["shingle"])
            .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
            .where(f"overlap * {denominator} >= size * {numerator}")
            .selectExpr(
                "set_id",
                "size",
                "shingle",
                f"overlap * {numerator + denominator} DIV {numerator} - size AS reach",
            )
        )

    def _leaders(self) -> DataFrame:
        """Map each set to the leaders of its rare shingles: the sets with the smallest fraction of rarer shingles."""
        leader_score = F.struct(
            (F.col("reach") / F.col("size")).alias("share"), "set_id", "size"
        )
        leaders = self.rare_shingles.groupBy("shingle").agg(
            F.max(leader_score).alias("best"), F.count("*").alias("holders")
        )
        return (
            lookup_join(self.rare_shingles, leaders.where("holders > 1"), ["shingle"])
            .groupBy(
                "set_id",
                "size",
                F.col("best.set_id").alias("leader"),
                F.col("best.size").alias("smallest"),
            )
            .agg(F.sum("holders").alias("following"))
        )

    def _shards(self) -> DataFrame:
        """Assign sets to shards by primary leader. Small groups share a shard; large ones are salted across several."""
        primary_leaders = self.leaders.groupBy("set_id", "size").agg(
            F.expr("max(struct(following, leader)).leader AS home")
        )
        group_loads = self.steps.save(
            primary_leaders.groupBy("home").agg(self._loads().alias("loads"))
        )
        shard_count = math.ceil(group_loads.agg(F.sum("loads")).first()[0] or 1)
        salt = F.pmod(F.xxhash64("set_id"), F.ceil("loads"))
        shard = (F.pmod(F.xxhash64("home"), F.lit(shard_count)) + salt) % shard_count
        return lookup_join(primary_leaders, group_loads, ["home"]).select(
            "set_id", shard.alias("shard")
        )

    def _loads(self) -> Column:
        return F.sum(F.col("size") + _SET_OVERHEAD) / self.shard_load

    def _answer(self, routes: DataFrame, indexed: DataFrame) -> DataFrame:
        """Split each shard's queries into batches, replicate the shard to every batch and run the search."""
        threshold = self.threshold
        queries = routes.groupBy("set_id", "size", "shard", "rank").agg(
            F.min("smallest").alias("smallest")
        )
        queries = self.steps.save(queries)
        batch_counts = queries.groupBy("shard").agg(
            F.ceil(self._loads()).alias("portions")
        )
        batched_queries = lookup_join(queries, batch_counts, ["shard"]).withColumn(
            "portion", F.expr("pmod(hash(set_id), portions)")
        )
        replicated = indexed.join(batch_counts, "shard").withColumn(
            "portion", F.expr("explode(sequence(0, portions - 1))")
        )
        combined = batched_queries.unionByName(
            replicated, allowMissingColumns=True
        ).drop("size", "portions")
        groups = combined.join(
            self.sets.select("set_id", "shingles"), "set_id"
        ).groupBy("shard", "portion")
        schema = "set_id long, other_id long, similarity double"
        return self.steps.save(
            groups.applyInArrow(lambda rows: _search_shard(rows, threshold), schema)
        )


def _search_shard(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Search one shard. Rows with a non-null ``smallest`` (minimum match size) are queries; the rest are indexed."""
    numerator, denominator = threshold.as_integer_ratio()
    rows = rows.flatten()
    rank_columns = ["rank.class_size", "rank.class_id"]
    queries = rows.filter(pc.field("smallest").is_valid())
    indexed = rows.filter(pc.field("smallest").is_null())
    indexed = indexed.take(
        np.lexsort(
            [indexed[name].to_numpy() for name in ("set_id", *reversed(rank_columns))]
        )
    )
    ranks, query_ranks = (
        list(zip(*(table[name].to_pylist() for name in rank_columns)))
        for table in (indexed, queries)
    )
    ids = indexed["set_id"].to_pylist()
    sizes = pc.list_value_length(indexed["shingles"]).to_numpy().astype(np.int64)
    index = InvertedIndex(pc.list_flatten(indexed["shingles"]).to_numpy(), sizes)

    links = []
    for set_id, min_match_size, rank, shingles in zip(
        queries["set_id"].to_pylist(),
        queries["smallest"].to_pylist(),
        query_ranks,
        queries["shingles"],
        strict=True,
    ):
        size = len(shingles)
        min_overlap = math.ceil(
            max(
                threshold * size,
                Fraction(numerator * (size + min_match_size), numerator + denominator),
            )
        )
        search = OverlapSearch(
            index,
            shingles.values.to_numpy(),
            min_overlap,
            start=bisect_right(ranks, rank),
        )
        for candidate_idx, overlap in search:
            union = size + sizes[candidate_idx] - overlap
            if overlap * denominator >= union * numerator:
                links.append(
                    {
                        "set_id": set_id,
                        "other_id": ids[candidate_idx],
                        "similarity": overlap / union,
                    }
                )
                search.start = bisect_right(ranks, ranks[candidate_idx])
    schema = pa.schema(
        {"set_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
    )
    return pa.Table.from_pylist(links, schema)


def _rank(cluster_size: Column, cluster_id: Column) -> Column:
    return F.struct(
        cluster_size.cast("long").alias("class_size"),
        cluster_id.cast("long").alias("class_id"),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.withColumnRenamed("node", "set_id"), ["set_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "set_id"))
