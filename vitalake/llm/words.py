"""Word splitting and n-gram fingerprinting, run inside Spark tasks on a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20
"""Target bytes of text that a task processes at once. Texts are never split, so a slice can exceed this size."""

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already has a batch size configured.

    With Spark's default, each task holds several copies of a 64 MB batch, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def slice_ranges(texts: pa.Array) -> list[slice]:
    """Return consecutive row ranges with about ``SLICE_BYTES`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` each in the ``text`` column."""
    for batch in batches:
        yield from (batch[row_range] for row_range in slice_ranges(batch["text"]))
    # The worker is reused, and its next task may need the memory for non-Arrow allocations.
    pa.default_memory_pool().release_unused()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all values that occur more than once, and one representative of each distinct value."""
    order = np.argsort(values)
    is_first = run_starts(values[order])
    is_duplicate = np.empty_like(is_first)
    is_representative = np.empty_like(is_first)
    is_duplicate[order], is_representative[order] = (
        ~(is_first & np.roll(is_first, -1)),
        is_first,
    )
    return is_duplicate, is_representative


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one of the given ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one 64-bit hash per row. The result depends on column order."""
    first, *rest = columns
    combined = first.astype(np.uint64)
    for column in rest:
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
        combined += column
    return combined


class WordWindows(NamedTuple):
    """Word n-grams as parallel arrays: source row index, starting word position in that row, and 64-bit hash."""

    rows: np.ndarray
    positions: np.ndarray
    fingerprints: np.ndarray


class Words:
    """The words of several texts in one flat array. Row ``r`` spans offsets ``bounds[r]`` to ``bounds[r + 1]``."""

    def __init__(self, flat: pa.Array, counts: np.ndarray):
        self.flat = flat
        self.counts = counts
        self.bounds = np.concatenate([[0], np.cumsum(counts)])

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, consistent with ``WORD_PATTERN``. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = cls(parts.flatten(), parts.value_lengths().to_numpy())
        return words.where(pc.binary_length(words.flat).to_numpy() > 0)

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum per-word integer or boolean values by row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(np.asarray(values), dtype=np.int64)])[
                self.bounds
            ]
        )

    def where(self, word_mask: np.ndarray) -> Words:
        """Filter words by ``word_mask``, keeping all rows."""
        return Words(self.flat.filter(word_mask), self.totals(word_mask))

    def of_rows(self, row_mask: np.ndarray) -> Words:
        """Filter rows by ``row_mask``, keeping all words of the selected rows."""
        return Words(
            self.flat.filter(np.repeat(row_mask, self.counts)), self.counts[row_mask]
        )

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each given range of the flat array as a string of space-separated words."""
        words = self.flat.take(
            np.repeat(starts, lengths) + positions_within_groups(lengths)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), words),
            " ",
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_encoded = self.flat.dictionary_encode()
        return string_hashes(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]

    def windows(self, width: int, short_too: bool = False) -> WordWindows:
        """Return each text's n-grams of ``width`` words. With ``short_too``, a shorter non-empty text yields one."""
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & short_too)
        rows = np.repeat(np.arange(len(counts)), counts)
        positions = positions_within_groups(counts)
        # Zero-pad short texts so that their windows do not extend into the next text.
        padding = np.where((counts > 0) & (self.counts < width), width - self.counts, 0)
        hashes = np.insert(self.hashes(), np.repeat(self.bounds[1:], padding), 0)
        starts = self.bounds[:-1] + np.cumsum(padding) - padding
        num_windows = max(len(hashes) - width + 1, 0)
        window_hashes = combine_hashes(
            hashes[shift : shift + num_windows] for shift in range(width)
        )
        return WordWindows(rows, positions, window_hashes[starts[rows] + positions])
