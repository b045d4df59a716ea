"""A sentence-level support vector machine (SVM) using the subsequence kernel summed over all word pairs.

Labels apply to whole texts, which may be single sentences. Every sentence in a clean text is clean, while a toxic text
need only contain one toxic sentence. Training therefore alternates between labelling each text's highest-scoring
sentence and fitting the SVM to the labelled sentences, as in Andrews et al., "Support Vector Machines for
Multiple-Instance Learning" (2002). Words that are toxic on their own are augmented with single-character insertions
and deletions, which widens the margin around them unless they resemble a clean word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa

from vitalake.llm.sentences import Sentences, split_sentences
from vitalake.llm.string_kernel import LandmarkKernel
from vitalake.llm.words import positions_within_groups, run_starts

EVIDENCE_SENTENCES = 3
"""Number of top-scoring sentences used to score a text."""

_CONFIDENT_MARGIN = 1.5
"""Margins are clipped at this value, since larger ones add no further evidence."""

_RELATED_WORD_THRESHOLD = 0.5
"""Margin contribution above which a word that recurs only in toxic texts becomes a standalone positive example.
Rare variants of a toxic word would otherwise be masked by more common ones in the same texts."""

_DECISIVE, _WRONG_LABELS = 8.0, 0.05
"""Log odds of toxicity above which a word also becomes a positive example, and the assumed label noise rate."""

_NUM_INFORMATIVE_WORDS = 8
"""Minimum number of toxic-only words needed to estimate a text's near-duplicate count."""

_RELABEL_ITERATIONS = 2
_MIN_GAPPED_WORD_LENGTH = 7
_CONFUSABLE_THRESHOLD = 0.7


@dataclass(frozen=True)
class SentenceSVM:
    """A sentence's margin is ``bias`` plus its words' weighted similarities to the landmarks; positive means toxic."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float

    def word_margins(self, words: list[str]) -> np.ndarray:
        return self.kernel.weighted_sums(words, self.weights)

    def evidence(
        self, sentences: Sentences, word_margins: np.ndarray, text_count: int
    ) -> np.ndarray:
        """Return per-text features: the top margin, the next margins minus the bias, and the log sentence count."""
        scores = sentences.totals(word_margins)
        counts = np.bincount(sentences.rows, minlength=text_count)
        ranks = positions_within_groups(counts)
        sorted_scores = scores[np.lexsort([-scores, sentences.rows])]
        top = ranks < EVIDENCE_SENTENCES
        top_scores = np.zeros((text_count, EVIDENCE_SENTENCES))
        top_scores[sentences.rows[top], ranks[top]] = sorted_scores[top].clip(
            0, _CONFIDENT_MARGIN - self.bias
        )
        top_scores[:, 0] += self.bias
        return np.column_stack([top_scores, np.log(counts.clip(min=1))])


def fit_svm(
    texts: pa.Array, toxic: np.ndarray, num_landmarks: int, cost: float
) -> SentenceSVM:
    """Fit the SVM to texts and their toxicity labels. ``cost`` is the penalty C on the squared hinge loss."""
    sentences = split_sentences(texts)
    toxic_freq, clean_freq = _document_frequencies(sentences, toxic)
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    association = _toxicity_association(toxic_freq, clean_freq, prior)
    log_odds = toxic_freq * np.log((1 - _WRONG_LABELS) / prior) + clean_freq * np.log(
        _WRONG_LABELS / (1 - prior)
    )
    is_confident = (log_odds > _DECISIVE) & (association > 0)
    kernel = _select_landmarks(
        sentences.vocabulary, association, clean_freq, num_landmarks
    )
    whitening = kernel.whitening().astype(np.float32)
    clean_words = compress(sentences.vocabulary, clean_freq)
    clean_landmarks = LandmarkKernel(
        sorted(set(kernel.landmarks).intersection(clean_words)), powers=(1,)
    )

    max_association = np.full(len(sentences.rows), -np.inf)
    np.maximum.at(
        max_association, sentences.sentence_of, association[sentences.word_of]
    )
    labelled = np.zeros(len(sentences.rows), bool)

    def fit(scores: np.ndarray, extra_words: list[str]) -> SentenceSVM:
        labelled[toxic[sentences.rows]] = False
        labelled[np.lexsort([-scores, sentences.rows])[run_starts(sentences.rows)]] = (
            True
        )
        similarities = np.vstack(
            [
                _sentence_similarities(sentences, labelled, kernel),
                kernel.similarities(extra_words),
            ]
        )
        labels = np.append(
            toxic[sentences.rows[labelled]], np.ones(len(extra_words), bool)
        )
        weights, bias = _fit_linear_svm(similarities @ whitening, labels, cost)
        return SentenceSVM(kernel, whitening @ weights, bias)

    model = fit(max_association, [])
    for _ in range(_RELABEL_ITERATIONS):
        margins = model.word_margins(sentences.vocabulary)
        toxic_only = (toxic_freq > 1) & (clean_freq == 0)
        toxic_words = list(
            compress(sentences.vocabulary, toxic_only & (margins + model.bias > 0.5))
        )
        related_words = compress(
            sentences.vocabulary,
            is_confident | (toxic_only & (margins > _RELATED_WORD_THRESHOLD)),
        )
        misspellings = _generate_misspellings(toxic_words, clean_landmarks).difference(
            sentences.vocabulary
        )
        model = fit(
            sentences.totals(margins), sorted(misspellings.union(related_words))
        )
    return model


def _generate_misspellings(
    words: list[str], clean_landmarks: LandmarkKernel
) -> set[str]:
    """Generate insertion variants, plus deletion variants of long words, skipping words similar to a clean landmark."""
    misspellings = set()
    for word, similarities in zip(
        words, clean_landmarks.similarities(words), strict=True
    ):
        if (similarities < _CONFUSABLE_THRESHOLD).all():
            misspellings.update(
                f"{word[:index]}_{word[index:]}" for index in range(1, len(word))
            )
            if len(word) >= _MIN_GAPPED_WORD_LENGTH:
                misspellings.update(
                    word[:index] + word[index + 1 :]
                    for index in range(1, len(word) - 1)
                )
    return misspellings


def _document_frequencies(
    sentences: Sentences, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency in toxic texts and in clean texts.

    Near-duplicates of a toxic text are downweighted to count as about one text, or all its rare words would look toxic.
    The median frequency of those words estimates the duplicate count, since most of them occur once in each copy.
    """
    pairs = np.sort(sentences.rows[sentences.sentence_of] << 32 | sentences.word_of)
    pairs = pairs[run_starts(pairs)]
    words = pairs.astype(np.int32)
    rows = pairs >> 32
    size = len(sentences.vocabulary)
    total_freq = np.bincount(words, minlength=size)
    clean_freq = np.bincount(words[~toxic[rows]], minlength=size)
    toxic_only = clean_freq[words] == 0
    freqs_by_text = np.split(
        total_freq[words[toxic_only]],
        np.searchsorted(rows[toxic_only], np.arange(1, len(toxic))),
    )
    dup_counts = np.array(
        [
            np.median(freqs) if len(freqs) >= _NUM_INFORMATIVE_WORDS else 1
            for freqs in freqs_by_text
        ]
    )
    return (
        np.bincount(words, toxic[rows] / dup_counts[rows], minlength=size).round(),
        clean_freq,
    )


def _toxicity_association(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, prior: float
) -> np.ndarray:
    """Return each word's smoothed toxicity rate minus the prior. Smoothing shrinks rare words towards the prior."""
    return (toxic_freq + 4 * prior) / (toxic_freq + clean_freq + 4) - prior


def _select_landmarks(
    vocabulary: list[str], association: np.ndarray, clean_freq: np.ndarray, count: int
) -> LandmarkKernel:
    """Select landmarks: half are the words most associated with toxicity, half the most confusable clean words."""
    top_toxic = np.argsort(-association, kind="stable")[: count // 2]
    toxic_kernel = LandmarkKernel([vocabulary[word] for word in top_toxic], powers=(8,))
    scores = toxic_kernel.weighted_sums(
        vocabulary, association[top_toxic].clip(min=0) ** 4
    ) * np.sqrt(clean_freq)
    scores[top_toxic] = -1
    selected = [
        *top_toxic,
        *np.argsort(-scores, kind="stable")[: count - len(top_toxic)],
    ]
    return LandmarkKernel(sorted({vocabulary[word] for word in selected}))


def _sentence_similarities(
    sentences: Sentences, mask: np.ndarray, kernel: LandmarkKernel
) -> np.ndarray:
    """Compute the kernel matrix between the sentences selected by ``mask`` and the landmarks."""
    word_mask = mask[sentences.sentence_of]
    rows = (np.cumsum(mask) - 1)[sentences.sentence_of[word_mask]]
    unique_words, inverse = np.unique(sentences.word_of[word_mask], return_inverse=True)
    similarities = kernel.similarities(
        [sentences.vocabulary[word] for word in unique_words]
    )
    sums = np.zeros((mask.sum(), len(kernel.landmarks)), np.float32)
    positions = positions_within_groups(np.bincount(rows))
    for position in np.unique(positions):
        sums[rows[positions == position]] += similarities[
            inverse[positions == position]
        ]
    return sums


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM using Newton steps on the margin-violating examples, and return its weights and bias."""
    design = np.column_stack([features, np.ones(len(features))])
    signs, weights = np.where(labels, 1.0, -1.0), np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate
            + cost * np.square((1 - signs * (design @ candidate)).clip(min=0)).sum()
        )

    while True:
        violating = signs * (design @ weights) < 1
        rows = design[violating]
        target = np.linalg.solve(
            rows.T @ rows + np.eye(len(weights)) / cost, rows.T @ signs[violating]
        )
        best = min(
            (weights + (target - weights) / 2**halvings for halvings in range(6)),
            key=loss,
        )
        if loss(best) >= loss(weights) * (1 - 1e-4):
            return best[:-1], float(best[-1])
        weights = best
