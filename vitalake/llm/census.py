"""Duplicate word window detection across a corpus, shuffling about six bytes per window.

Most windows are unique, and shuffling one row each would move several times the size of the corpus. Instead, tasks
partition windows into groups by fingerprint and shuffle them as compressed blocks. Each group then checks about a
million keys for duplicates. A window repeated within a batch is sent to its group only once, which prevents skew
from boilerplate and duplicate documents.

With millions of groups, a batch would have only one window per group. Blocks are therefore shuffled in rounds of
bounded fan-out, as in a radix sort: one round for up to 8 GB of text, two for 8 TB, and three for 8 PB. Each round
also forwards a repeated window only once, so even one present in every batch reaches its group a bounded number of times.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import (
    WordWindows,
    mark_duplicates,
    slice_batches,
    use_small_batches,
)
from vitalake.session import get_shuffle_partitions

GROUP_BYTES = 8 << 20
"""Target bytes of source text per group."""

MAX_FAN_OUT = 1024

# The key holds 31 fingerprint bits; its lowest bit flags a window already known to be a duplicate.
_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("route", "<u4"), ("doc_id", "<i8"), ("position", "<i4")]
)
_PACKED_ENTRIES_SCHEMA = "group long, parcel binary"


def find_repeated_windows(
    docs: DataFrame,
    extract_windows: Callable[[pa.Array], WordWindows],
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of every repeated window produced by ``extract_windows``.

    There are no false negatives. About one unique window in 1,500 is a false positive, so callers must verify the
    results. ``docs`` must have a non-null long ``doc_id`` column and a ``text`` column.
    """
    use_small_batches(docs.sparkSession)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_groups = max(
        math.ceil(total_bytes / GROUP_BYTES),
        get_shuffle_partitions(docs.sparkSession),
        2,
    )
    num_rounds = math.ceil(math.log(min_groups, max_fan_out))
    fan_out = math.ceil(min_groups ** (1 / num_rounds))
    num_groups = fan_out**num_rounds

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in slice_batches(batches):
            rows, positions, fingerprints = extract_windows(batch["text"])
            is_duplicate, is_canonical = mark_duplicates(fingerprints)
            entries = np.empty(len(rows), _ENTRY_DTYPE)
            entries["key"] = (
                fingerprints.astype(np.uint32) << 1
            ) * is_canonical | is_duplicate
            entries["route"] = (
                np.where(
                    is_canonical,
                    (fingerprints >> 32).astype(np.int64),
                    partition_id + rows,
                )
                % num_groups
            )
            entries["doc_id"], entries["position"] = (
                batch["doc_id"].to_numpy()[rows],
                positions,
            )
            yield from _route_entries(
                entries, partition_id, fan_out, num_groups
            ).to_batches()

    def repartition_group(group_key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        # Shuffle order is nondeterministic, so sort the blocks to make a retried task select the same entries.
        return _route_entries(
            _mark_and_scatter_duplicates(_unpack_entries(parcels.sort_by("parcel"))),
            group_key[0].as_py(),
            fan_out,
            num_groups,
        )

    # Sort so that a retried task produces the same batches and blocks.
    parcels = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partition_windows, _PACKED_ENTRIES_SCHEMA)
    )
    for _ in range(num_rounds - 1):
        parcels = parcels.groupBy("group").applyInArrow(
            repartition_group, _PACKED_ENTRIES_SCHEMA
        )
    return parcels.groupBy("group").applyInArrow(
        _find_repeats, "doc_id long, position int"
    )


def _mark_and_scatter_duplicates(entries: np.ndarray) -> np.ndarray:
    """Flag entries with the same key and final group. Keep the route of one copy and redistribute the rest."""
    is_duplicate, is_canonical = mark_duplicates(
        entries["route"].astype(np.uint64) << 32 | entries["key"] >> 1
    )
    entries["key"] = entries["key"] * is_canonical | is_duplicate
    entries["route"] = np.where(is_canonical, entries["route"], np.arange(len(entries)))
    return entries


def _route_entries(
    entries: np.ndarray, source_id: int, fan_out: int, num_groups: int
) -> pa.Table:
    """Pack entries into blocks, shifting one route digit into the group ID. The last round fully shifts out the source."""
    digits = (entries["route"] % fan_out).astype(np.uint16)
    entries["route"] //= fan_out
    counts = np.bincount(digits)
    buckets = np.split(
        entries.take(np.argsort(digits, kind="stable")), np.cumsum(counts)
    )
    used_digits = np.flatnonzero(counts)
    compressor = zstandard.ZstdCompressor(level=1)
    # Transpose into byte planes so the many identical high bytes are adjacent and compress well.
    planes = (
        buckets[digit].view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes()
        for digit in used_digits
    )
    parcels = pa.array(map(compressor.compress, planes), pa.binary())
    return pa.table(
        {"group": (source_id * fan_out + used_digits) % num_groups, "parcel": parcels}
    )


def _unpack_entries(parcels: pa.Table) -> np.ndarray:
    planes = (
        np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
        for block in parcels["parcel"]
    )
    return np.concatenate(
        [plane.reshape(_ENTRY_DTYPE.itemsize, -1).T.ravel() for plane in planes]
    ).view(_ENTRY_DTYPE)


def _find_repeats(parcels: pa.Table) -> pa.Table:
    entries = _unpack_entries(parcels)
    is_duplicate, _ = mark_duplicates(entries["key"] >> 1)
    is_candidate = is_duplicate | (entries["key"] & 1).astype(bool)
    return pa.table(
        {
            "doc_id": entries["doc_id"][is_candidate],
            "position": entries["position"][is_candidate],
        }
    )
