"""Deduplicate substrings across a corpus using a compacted word-level De Bruijn graph, keeping the first occurrence.

Every window of k words is an edge, from the node of its first k - 1 words to the node of its last k - 1:

1. Filter to the edges that occur more than once. Consecutive runs of them in a document form walks through the graph.
2. Mark a node as a junction unless all walks enter and leave it by the same edges. Joining the junctions back to the
   distinct walks splits them into nonbranching paths, so a span shared by thousands of documents becomes a single path.
3. Any two occurrences of an edge now lie in identical paths. Read each path's words at its source offsets, verify them
   with a 128-bit digest, and mark all occurrences but the earliest as duplicates.

Collisions of the short fingerprints in the first two steps can only add edges and junctions, and the verification in
the last step makes those harmless.

Occurrences are ordered by ``doc_id``, then by position. Different texts with the same id are ordered by hash, and rows
with the same id and text are treated as one document and get the same result. Rows with a null id are excluded from
matching and left unchanged. Null and empty texts have no words and are also left unchanged. Texts are never truncated.
No other column is read, and empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.census import find_repeated_windows
from vitalake.llm.words import (
    Words,
    combine_hashes,
    coverage_mask,
    run_starts,
    slice_batches,
)
from vitalake.operators.frames import MaterializationScope, materialize
from vitalake.operators.lookup import lookup_join

WINDOW_WORDS = 20

_OCCURRENCE_SCHEMA = "doc_id long, version long, start long, length long, digest binary"


def find_duplicate_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least ``width`` words that also occur earlier. Together they cover every duplicate window.

    Each span has ``doc_id``, ``version`` (a hash of the text), ``start`` and ``length`` in words, and a ``source``
    struct with the ``doc_id``, ``version`` and ``start`` of the span it duplicates. Spans may overlap.
    """
    if width < 2:
        raise ValueError(f"A window needs at least two words, not {width}.")
    texts = _with_version(docs).where("doc_id IS NOT NULL")
    with MaterializationScope() as scope:
        edges = scope.save(_find_repeated_edges(texts, width))
        occurrences = scope.save(
            _build_walks(texts.join(edges.hint("shuffle_hash"), "doc_id"), width)
        )
        # Duplicate walks add nothing to the graph, so keep the text only for the first occurrence.
        walks = _with_first_occurrence(occurrences).withColumn(
            "text", F.expr("if(is_copy, NULL, text)")
        )
        walks = scope.save(walks.withColumn("walk", F.monotonically_increasing_id()))
        scope.discard(edges, occurrences)
        unique_walks = walks.where("NOT is_copy")
        visits = _node_visits(unique_walks, width)
        nodes = visits.groupBy("node").agg(
            (F.min("passage") != F.max("passage")).alias("branches")
        )
        junctions = scope.save(nodes.where("branches").select("node"))
        junction_visits = lookup_join(visits.drop("passage"), junctions, ["node"])
        splits = junction_visits.groupBy("walk").agg(
            F.collect_list("step").alias("cuts")
        )
        paths = _with_first_occurrence(
            scope.save(
                _split_into_paths(unique_walks.join(splits, "walk", "left"), width)
            )
        )
        columns = ("doc_id", "version", "start", "length", "source")
        return materialize(
            walks.where("is_copy")
            .select(*columns)
            .union(paths.where("is_copy").select(*columns))
        )


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and ``text`` with duplicate spans removed.

    Words covered by ``find_duplicate_spans`` are removed with their trailing whitespace; other formatting is preserved.
    """
    spans = find_duplicate_spans(docs, width).groupBy("doc_id", "version")
    spans = spans.agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    joined = (
        _with_version(docs)
        .join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left")
        .drop("version")
    )
    return joined.mapInArrow(
        _remove_spans_from_batches,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _with_version(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )


def _find_repeated_edges(texts: DataFrame, width: int) -> DataFrame:
    """Return the start positions of repeated edges per ``doc_id``, encoded as 64-bit bitmaps in ``marks``."""
    edges = find_repeated_windows(texts, lambda column: Words.of(column).windows(width))
    bitmaps = edges.groupBy("doc_id", F.expr("position DIV 64 AS block"))
    bitmaps = bitmaps.agg(F.expr("bit_or(shiftleft(1L, position % 64)) AS bits"))
    return bitmaps.groupBy("doc_id").agg(
        F.collect_list(F.struct("block", "bits")).alias("marks")
    )


def _build_walks(marked_docs: DataFrame, width: int) -> DataFrame:
    """Return one row per maximal run of repeated edges, with its words in ``text``."""

    def extract_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            bitmaps = batch["marks"].flatten()
            bits = np.unpackbits(
                bitmaps.field("bits").to_numpy().astype("<i8").view(np.uint8),
                bitorder="little",
            )
            index, bit = np.divmod(np.flatnonzero(bits), 64)
            rows = _parent_indices(batch["marks"])[index]
            positions = bitmaps.field("block").to_numpy()[index] * 64 + bit
            # Out-of-range positions belong to another text with the same doc_id.
            edges = np.sort(
                (words.bounds[rows] + positions)[
                    positions + width <= words.counts[rows]
                ]
            )
            run_offsets = np.flatnonzero(run_starts(edges - np.arange(len(edges))))
            starts = edges[run_offsets]
            lengths = np.diff(run_offsets, append=len(edges)) + width - 1
            passages = words.passages(starts, lengths)
            digests = map(
                xxhash.xxh3_128_digest, np.asarray(passages.cast(pa.binary()))
            )
            yield _build_occurrences(
                batch, words, starts, lengths, digests
            ).append_column("text", passages)

    return marked_docs.withColumn("start", F.lit(0)).mapInArrow(
        extract_walks, f"{_OCCURRENCE_SCHEMA}, text string"
    )


def _node_visits(walks: DataFrame, width: int) -> DataFrame:
    """Return the ``node`` at each ``step`` of a ``walk``, with a hash of its adjacent words, if any, as ``passage``."""

    def extract_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            rows, steps, nodes = words.windows(width - 1)
            hashes = words.hashes()
            starts = words.bounds[rows] + steps
            prev_hashes = hashes[starts - 1] * (steps > 0)
            next_hashes = hashes.take(starts + width - 1, mode="clip") * (
                steps + width <= words.counts[rows]
            )
            contexts = combine_hashes([prev_hashes, next_hashes])
            columns = [
                batch["walk"].take(rows),
                steps.astype(np.int32),
                nodes.view(np.int64),
                contexts.view(np.int64),
            ]
            yield pa.record_batch(columns, ["walk", "step", "node", "passage"])

    return walks.select("walk", "text").mapInArrow(
        extract_visits, "walk long, step int, node long, passage long"
    )


def _split_into_paths(walks: DataFrame, width: int) -> DataFrame:
    """Split each walk at the positions in ``cuts``. Adjacent paths overlap by the words of their shared node."""

    def split_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            last_nodes = words.bounds[1:] - width + 1
            junctions = (
                words.bounds[_parent_indices(batch["cuts"])]
                + batch["cuts"].flatten().to_numpy()
            )
            boundaries = np.unique(
                np.concatenate([words.bounds[:-1], junctions, last_nodes])
            )
            within_walk = ~np.isin(boundaries[:-1], last_nodes)
            starts = boundaries[:-1][within_walk]
            lengths = np.diff(boundaries)[within_walk] + width - 1
            data = memoryview(" ".join(batch["text"].to_pylist()).encode())
            offsets = np.concatenate(
                [[0], np.cumsum(pc.binary_length(words.flat).to_numpy() + 1)]
            )
            ranges = zip(
                offsets[starts].tolist(),
                (offsets[starts + lengths] - 1).tolist(),
                strict=True,
            )
            digests = (xxhash.xxh3_128_digest(data[start:end]) for start, end in ranges)
            yield _build_occurrences(batch, words, starts, lengths, digests)

    return walks.select("doc_id", "version", "start", "text", "cuts").mapInArrow(
        split_walks, _OCCURRENCE_SCHEMA
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    digests: Iterator[bytes],
) -> pa.RecordBatch:
    """Build occurrence records, converting batch-relative word offsets to document-relative offsets."""
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "start": batch["start"].to_numpy()[rows] + starts - words.bounds[rows],
            "length": lengths,
            "digest": pa.array(digests, pa.binary(), size=len(starts)),
        }
    )


def _with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Add the first location of each duplicated digest as ``source``, and flag later occurrences with ``is_copy``."""
    location = F.struct("doc_id", "version", "start")
    sources = occurrences.groupBy("digest").agg(
        F.min(location).alias("source"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        occurrences, sources.where("copies > 1").drop("copies"), ["digest"], "left"
    )
    return joined.withColumn(
        "is_copy", F.coalesce(location > F.col("source"), F.lit(False))
    ).drop("digest")


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        results = [
            _remove_spans_from_text(text, spans.values)
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"])
        ]
        n_words, n_removed, texts = zip(*results)
        columns = [
            batch["doc_id"],
            pa.array(n_words),
            pa.array(n_removed),
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])


def _remove_spans_from_text(
    text: str | None, spans: pa.StructArray | None
) -> tuple[int, int, str | None]:
    """Return the original word count, the number of words removed and the remaining text."""
    data = np.frombuffer(f" {text or ''}".encode(), np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    if spans is None:
        return len(starts), 0, text
    is_removed = coverage_mask(
        len(starts), spans.field("start").to_numpy(), spans.field("length").to_numpy()
    )
    keep_mask = np.repeat(
        np.concatenate([[True], ~is_removed]),
        np.diff(starts, prepend=0, append=len(data)),
    )
    return len(starts), int(is_removed.sum()), data[keep_mask][1:].tobytes().decode()


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
