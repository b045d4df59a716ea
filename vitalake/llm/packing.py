"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). Sequences are filled one at a time, always with the piece whose weighted demand has the largest dot product
with the remaining capacity. Pieces are partitioned evenly, regardless of id or source, and each task packs one window
at a time.

An example is split only if it exceeds a limit on its own. Null or empty ``ids`` produce no pieces, and null
``loss_spans`` mean no loss tokens. Duplicate rows, and rows with a duplicate or null ``doc_id``, are each packed in
full. Ties are broken deterministically, so reruns give the same result. Other columns are not read, and empty input
produces no sequences.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tokens import ID_BYTES, ids_to_bytes
from vitalake.session import get_shuffle_partitions

WINDOW_PIECES = 4096
"""Approximate number of pieces packed at a time. Larger windows reduce padding but take longer."""


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be positive: {self}.")


def split_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split examples (``doc_id``, ``ids``, disjoint ``loss_spans``) into pieces that each fit an empty sequence.

    Each piece has its ``start`` and ``length`` within the example, the example's ``doc_tokens``, its own ``ids`` and
    ``loss_spans``, and the number of ``loss_tokens`` in those spans.
    """
    with_lengths = examples.select(
        "doc_id",
        "ids",
        F.coalesce("loss_spans", F.array()).alias("loss_spans"),
        F.expr(f"length(ids) DIV {ID_BYTES} AS doc_tokens"),
    ).where("doc_tokens > 0")
    within_loss_limit = _total_length("loss_spans") <= limits.loss_tokens
    step = F.when(within_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    with_lengths = with_lengths.withColumn("step", step)

    def build_piece(start: Column) -> Column:
        length = F.least("step", F.col("doc_tokens") - start)
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
            _shift_and_clip_spans(F.col("loss_spans"), -start, length).alias(
                "loss_spans"
            ),
        )

    pieces = F.transform(
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, "step"), build_piece
    )
    return with_lengths.select("doc_id", "doc_tokens", F.inline(pieces)).withColumn(
        "loss_tokens", _total_length("loss_spans")
    )


def pack_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> list[list[int]]:
    """Pack pieces with the dot-product heuristic and return the piece indices of each sequence."""
    capacity = np.array(astuple(limits))
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands > capacity).any():
        raise ValueError(f"A piece exceeds {limits}; cut the examples first.")
    # Normalize each dimension by its limit, and give scarcer dimensions more weight.
    weights = demands.mean(axis=0) / capacity.astype(float) ** 3
    unique_demands, demand_indices = np.unique(demands, axis=0, return_inverse=True)
    pending: list[list[int]] = [[] for _ in unique_demands]
    for piece_idx, demand_idx in enumerate(demand_indices.tolist()):
        pending[demand_idx].append(piece_idx)
    weighted, (token_counts, _, loss_counts), available = (
        unique_demands * weights,
        unique_demands.T.copy(),
        np.ones(len(unique_demands), bool),
    )

    sequences = []
    while available.any():
        remaining, sequence = capacity.copy(), []
        while (
            remaining[1]
            and (
                fits := available
                & (token_counts <= remaining[0])
                & (loss_counts <= remaining[2])
            ).any()
        ):
            best = np.where(fits, weighted @ remaining, -1).argmax()
            sequence.append(pending[best].pop())
            available[best] = bool(pending[best])
            remaining -= unique_demands[best]
        sequences.append(sequence)
    return sequences


def place_pieces(
    pieces: DataFrame, limits: SequenceLimits, expected_pieces: int
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous, 0-based ``offset`` within it, preserving other columns.

    ``pieces`` must have ``length`` and ``loss_tokens``. ``expected_pieces`` is an estimate used to avoid
    over-partitioning small inputs, which would pack poorly; any value gives a valid packing.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for window in _iter_windows(batches):
            sequences = pack_sequences(
                window["length"].to_numpy(), window["loss_tokens"].to_numpy(), limits
            )
            packed = window.take(np.concatenate(sequences))
            sizes = np.array([len(sequence) for sequence in sequences])
            window_offsets = (
                np.cumsum(packed["length"].to_numpy(), dtype=np.int64)
                - packed["length"].to_numpy()
            )
            offsets = window_offsets - np.repeat(
                window_offsets[np.cumsum(sizes) - sizes], sizes
            )
            ids = next_id + np.repeat(np.arange(len(sizes)), sizes)
            next_id += len(sizes)
            yield from packed.append_column("sequence_id", [ids]).append_column(
                "offset", [offsets]
            ).to_batches()

    pieces = pieces.drop("sequence_id", "offset")
    num_partitions = min(
        get_shuffle_partitions(pieces.sparkSession),
        math.ceil(max(expected_pieces, 1) / WINDOW_PIECES),
    )
    # Sort by hash to interleave the sources and keep the windows deterministic across task retries.
    partitioned = pieces.repartition(num_partitions).sortWithinPartitions(
        F.xxhash64(*(f"`{name}`" for name in pieces.columns))
    )
    placement_columns = dict.fromkeys(
        ("sequence_id", "offset"), F.lit(None).cast("long")
    )
    return partitioned.mapInArrow(
        pack_partition, pieces.withColumns(placement_columns).schema
    )


def assemble_sequences(
    placed_pieces: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Build one row per sequence, with ``ids``, the unpadded ``n_tokens``, ``loss_spans`` and ordered ``segments``.

    Token ids are padded to the token limit, unless the token count is already a power of two.
    """
    spans = _shift_and_clip_spans(
        F.col("loss_spans"), F.col("offset"), F.lit(limits.tokens)
    ).alias("loss_spans")
    piece = F.struct(
        "offset",
        F.struct("doc_id", "start", "offset", "length").alias("segment"),
        "ids",
        spans,
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        limits.tokens
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, (padded_length * ID_BYTES).cast("int"), F.lit(ids_to_bytes(pad_id))
        ).alias("ids"),
        "n_tokens",
        F.flatten("pieces.loss_spans").alias("loss_spans"),
        F.col("pieces.segment").alias("segments"),
    )


def _iter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of ``WINDOW_PIECES`` rows. A small remainder would pack poorly, so it is merged into the last."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else ()), batch]
        )
        while len(pending) > 1.5 * WINDOW_PIECES:
            yield pending[:WINDOW_PIECES]
            pending = pending[WINDOW_PIECES:]
    if pending:
        yield pending


def _shift_and_clip_spans(spans: Column, shift: Column, length: Column) -> Column:
    """Shift the spans by ``shift``, clip them to ``[0, length)`` and drop empty ones."""

    def shift_and_clip(span: Column) -> Column:
        start = F.greatest(span["start"] + shift, F.lit(0))
        end = F.least(span["end"] + shift, length)
        return F.struct(start.alias("start"), end.alias("end"))

    return F.filter(
        F.transform(spans, shift_and_clip), lambda span: span["start"] < span["end"]
    )


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
