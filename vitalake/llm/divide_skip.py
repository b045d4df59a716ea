"""T-occurrence search over one shard's inverted index: find the sets containing at least T of a query's tokens.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
The query's L longest posting lists are excluded from the merge. A set in T lists must be in T - L of the others, which
are heap-merged, skipping sets that cannot reach that count. Only the remaining candidates are probed in the long lists.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

_PROBE_COST = 0.0085
"""The paper's estimated cost of a binary search probe relative to a heap merge. Determines the number of long lists."""


class InvertedIndex:
    """Maps each token to a posting list of set IDs in ascending order. All lists are stored in one array."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        """Build the index from each set's distinct ``tokens``, concatenated, and the per-set counts in ``sizes``."""
        self.set_count = len(sizes)
        self.tokens, list_ids, self.lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self.entries = np.sort(
            list_ids * self.set_count + np.repeat(np.arange(self.set_count), sizes)
        )
        self.ends = np.cumsum(self.lengths)
        self.sets = memoryview(self.entries % max(self.set_count, 1))

    def lists_of(self, query: np.ndarray) -> np.ndarray:
        """Return the IDs of the query's non-empty posting lists, longest first."""
        positions = np.searchsorted(self.tokens, query).clip(max=len(self.tokens) - 1)
        list_ids = positions[self.tokens[positions] == query]
        return list_ids[np.argsort(-self.lengths[list_ids], kind="stable")]

    def probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count the given posting lists that contain ``set_id``, using one binary search per list."""
        keys = list_ids * self.set_count + set_id
        return np.count_nonzero(
            self.entries.take(np.searchsorted(self.entries, keys), mode="clip") == keys
        )


class OverlapSearch:
    """Yields ``(set_id, overlap)`` for sets sharing at least ``min_overlap`` tokens with ``query``.

    Set IDs below ``start`` are skipped. It can be increased during iteration to skip ahead.
    """

    def __init__(
        self, index: InvertedIndex, query: np.ndarray, min_overlap: int, start: int = 0
    ):
        self.index = index
        self.query = query
        self.needed = min_overlap
        self.start = start

    def __iter__(self) -> Iterator[tuple[int, int]]:
        list_ids = self.index.lists_of(self.query)
        if len(list_ids) < self.needed:
            return
        max_length = self.index.lengths[list_ids[0]]
        num_long_lists = min(
            int(self.needed / (_PROBE_COST * math.log2(max_length) + 1)),
            self.needed - 1,
        )
        long_list_ids = np.sort(list_ids[:num_long_lists])
        for set_id, count in self._merge_skip(
            list_ids[num_long_lists:], self.needed - num_long_lists
        ):
            overlap = count + self.index.probe(long_list_ids, set_id)
            if overlap >= self.needed:
                yield set_id, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the ID and exact count of each set that appears in at least ``min_count`` of the posting lists."""
        set_ids = self.index.sets
        starts = np.searchsorted(
            self.index.entries, list_ids * self.index.set_count + self.start
        )
        heap = [
            (set_ids[pos], pos, end)
            for pos, end in zip(starts.tolist(), self.index.ends[list_ids].tolist())
            if pos < end
        ]
        heapify(heap)
        while len(heap) >= min_count:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) >= min_count:
                yield set_id, len(popped)
                target = max(set_id + 1, self.start)
                while heap and heap[0][0] < target:
                    popped.append(heappop(heap))
            else:
                # Any set ID below the head of the next list appears in too few lists to qualify.
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                target = heap[0][0]
            for _, pos, end in popped:
                pos = bisect_left(set_ids, target, pos, end)
                if pos < end:
                    heappush(heap, (set_ids[pos], pos, end))
