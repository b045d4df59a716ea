"""The gap-weighted subsequence kernel between words, evaluated against a fixed set of landmark words.

Two words are similar if they share character subsequences, contiguous or not; each skipped character applies a constant
decay factor. A word with a character inserted, duplicated or deleted therefore stays close to the original. The kernel
is from Lodhi et al., "Text Classification using String Kernels" (2002), and the landmark approximation from Williams
and Seeger, "Using the Nystroem Method to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from vitalake.llm.words import combine_hashes

_WORD_BATCH_SIZE = 2048


class LandmarkKernel:
    """Computes similarities in [0, 1] to the ``landmarks``, using subsequences of ``length`` characters.

    Word boundaries count as characters. The normalized kernel is averaged over its ``powers``: low powers tolerate
    misspellings, and high powers distinguish a landmark from similar but harmless words.
    """

    def __init__(
        self,
        landmarks: Sequence[str],
        length: int = 2,
        decay: float = 0.7,
        powers: Sequence[int] = (4, 16),
    ):
        self.landmarks = list(landmarks)
        self.length = length
        self.decay = decay
        self.powers = powers
        hashes = [
            self._subsequences(chars)[0].ravel()
            for _, chars in _group_by_length(self.landmarks)
        ]
        self._known = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]))
        self._profiles = np.zeros((len(self._known), len(self.landmarks)), np.float32)
        for rows, chars in _group_by_length(self.landmarks):
            self._profiles[:, rows] = self._profile(chars).T

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        matrix = np.zeros((len(words), len(self.landmarks)), np.float32)
        for rows, block in self._blocks(words):
            matrix[rows] = block
        return matrix

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ weights`` without materializing the full matrix."""
        sums = np.zeros(len(words))
        for rows, block in self._blocks(words):
            sums[rows] = block @ weights.astype(np.float32)
        return sums

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection from similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.landmarks).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, chars in _group_by_length(words):
            # Clamp tiny values to avoid underflow to subnormal floats, which are slow to compute with.
            cosines = np.maximum(
                self._profile(chars) @ self._profiles, np.float32(0.01)
            )
            yield rows, sum(
                _power(cosines, power) for power in self.powers
            ) / np.float32(len(self.powers))

    def _subsequences(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each word's subsequences and their gap decay weights."""
        indices = np.array(
            list(combinations(range(chars.shape[1]), self.length)), int
        ).reshape(-1, self.length)
        gaps = indices[:, -1] - indices[:, 0] + 1 - self.length
        return combine_hashes(chars[:, column] for column in indices.T), (
            self.decay**gaps
        ).astype(np.float32)

    def _profile(self, chars: np.ndarray) -> np.ndarray:
        """Return each word's normalized weights for the subsequences that occur in the landmarks."""
        hashes, weights = self._subsequences(chars)
        columns = np.searchsorted(self._known, hashes).clip(max=len(self._known) - 1)
        values = (self._known[columns] == hashes) * (
            weights / self._norms(chars)[:, None]
        )
        profile = np.zeros(len(chars) * len(self._known), np.float32)
        np.add.at(
            profile,
            (columns + np.arange(len(chars))[:, None] * len(self._known)).ravel(),
            values.ravel(),
        )
        return profile.reshape(len(chars), -1)

    def _norms(self, chars: np.ndarray) -> np.ndarray:
        """Compute ``sqrt(K(word, word))`` for each word, using the standard recurrence over subsequence length."""
        size = chars.shape[1]
        distances = np.arange(size) - np.arange(size)[:, None]
        decay_matrix = np.triu(self.decay ** (np.abs(distances) - 1.0), 1).astype(
            np.float32
        )
        matches = suffix_weights = (chars[:, :, None] == chars[:, None, :]).astype(
            np.float32
        )
        for _ in range(self.length - 1):
            partial_sums = (
                (suffix_weights.reshape(-1, size) @ decay_matrix)
                .reshape(matches.shape)
                .transpose(0, 2, 1)
            )
            suffix_weights = matches * (
                partial_sums.reshape(-1, size) @ decay_matrix
            ).reshape(matches.shape)
        return np.sqrt(np.maximum(suffix_weights.sum(axis=(1, 2)), np.float32(1e-12)))


def _group_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as their indices and a matrix of code points with boundary markers."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths[lengths > 0]):
        positions = np.flatnonzero(lengths == length)
        for start in range(0, len(positions), _WORD_BATCH_SIZE):
            rows = positions[start : start + _WORD_BATCH_SIZE]
            joined = "^" + "$^".join([words[row] for row in rows.tolist()]) + "$"
            yield rows, np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(
                len(rows), -1
            )


def _power(values: np.ndarray, exponent: int) -> np.ndarray:
    """Exponentiate by repeated squaring, which is many times faster than ``**`` on arrays."""
    if exponent == 1:
        return values
    even_power = _power(values * values, exponent // 2)
    return even_power * values if exponent % 2 else even_power
