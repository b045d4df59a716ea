"""Score texts for toxicity with a string-kernel support vector machine (SVM) that is robust to obfuscated spellings.

The SVM (see ``sentence_svm``) is fitted on a bounded sample of the labelled texts and sent to the executors, which
score every sentence of every text without a shuffle. A logistic regression, fitted on out-of-fold margins, converts
a text's highest margins into a probability.

A null or empty text scores the same as a text with no suspicious words. Texts are never truncated, and identical
texts get identical scores. Unlabelled rows are excluded from training; a model trained on a single class predicts the
smoothed class prior for every text. Other columns are not read, and empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.sentence_svm import SentenceSVM, fit_svm
from vitalake.llm.sentences import split_sentences
from vitalake.llm.words import slice_batches, use_small_batches
from vitalake.operators.sampling import deterministic_sample

WORD_CACHE_SIZE = 500_000
"""Number of words above which a task clears its margin cache."""


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. Each class contributes at most half of ``max_texts`` and ``max_bytes`` to the sample."""

    max_texts: int = 4000
    max_bytes: int = 10 << 20
    landmarks: int = 384
    cost: float = 4.0
    calibration_folds: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with the calibration coefficients and intercept that map its margin features to log odds.

    Features are clipped to ``ceilings``, the maxima observed during calibration, to avoid extrapolating.
    """

    machine: SentenceSVM
    calibration: np.ndarray
    ceilings: np.ndarray

    def scores(self, texts: pa.Array, margin_cache: dict[str, float]) -> np.ndarray:
        """Return the probability that each text is toxic. ``margin_cache`` stores word margins across calls."""
        sentences = split_sentences(texts)
        uncached_words = [
            word for word in sentences.vocabulary if word not in margin_cache
        ]
        margin_cache.update(
            zip(
                uncached_words,
                self.machine.word_margins(uncached_words).tolist(),
                strict=True,
            )
        )
        margins = np.fromiter(
            map(margin_cache.__getitem__, sentences.vocabulary),
            float,
            len(sentences.vocabulary),
        )
        features = self.machine.evidence(sentences, margins, len(texts)).clip(
            max=self.ceilings
        )
        return _sigmoid(features @ self.calibration[:-1] + self.calibration[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    An id with conflicting labels is treated as toxic. If an id has several texts, the lexicographic maximum is used.
    """
    labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    class_counts = Counter(dict(labels.groupBy("toxic").count().collect()))
    toxic_prior = (class_counts[True] + 0.1) / (class_counts.total() + 1)
    sample = (
        _sample_training_docs(docs, labels, class_counts, config)
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_prior, config
    )


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Fit and calibrate a model on a sample. ``toxic_prior`` is the fraction of toxic texts in the full corpus."""
    svm = fit_svm(texts, is_toxic, config.landmarks, config.cost)
    folds = np.random.default_rng(0).permutation(len(texts)) % config.calibration_folds
    fold_features, fold_labels = [], []
    for fold in range(config.calibration_folds):
        held_out = folds == fold
        fold_svm = fit_svm(
            texts.filter(~held_out), is_toxic[~held_out], config.landmarks, config.cost
        )
        sentences = split_sentences(texts.filter(held_out))
        fold_features.append(
            fold_svm.evidence(
                sentences, fold_svm.word_margins(sentences.vocabulary), held_out.sum()
            )
        )
        fold_labels.append(is_toxic[held_out])
    features = np.concatenate(fold_features)
    return ToxicityModel(
        svm,
        _calibrate(features, np.concatenate(fold_labels), toxic_prior),
        features.max(axis=0, initial=0),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its ``text``, from 0 to 1."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin_cache: dict[str, float] = {}
        for batch in slice_batches(batches):
            if len(margin_cache) > WORD_CACHE_SIZE:
                margin_cache.clear()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.scores(batch["text"], margin_cache),
                }
            )

    use_small_batches(docs.sparkSession)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    class_counts: Counter[bool],
    config: TrainingConfig,
) -> DataFrame:
    """Sample untruncated labelled texts within the ``config`` limits, selecting by id and size before shuffling text."""
    sizes = docs.groupBy("doc_id").agg(
        F.coalesce(F.max(F.octet_length("text")), F.lit(0)).alias("bytes")
    )
    eligible = labels.join(sizes, "doc_id").where(
        F.col("bytes") <= config.max_bytes // 2
    )
    negatives, positives = (
        deterministic_sample(
            eligible.where(F.col("toxic") == label),
            "doc_id",
            config.max_texts // 2,
            class_counts[label],
        )
        for label in (False, True)
    )
    hash_order_window = Window.partitionBy("toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    sampled = negatives.union(positives).withColumn(
        "total", F.sum("bytes").over(hash_order_window)
    )
    selected_labels = F.broadcast(
        sampled.where(F.col("total") <= config.max_bytes // 2).select("doc_id", "toxic")
    )
    texts = docs.select("doc_id", "text").join(selected_labels, "doc_id")
    return texts.groupBy("toxic", "doc_id").agg(F.max("text").alias("text"))


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a logistic regression with weak L2 regularization, reweighting the classes to match the corpus prior."""
    coefficients = np.append(
        np.zeros(features.shape[1]), np.log(toxic_prior / (1 - toxic_prior))
    )
    if is_toxic.all() or not is_toxic.any():
        return coefficients
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.where(
        is_toxic,
        toxic_prior / is_toxic.mean(),
        (1 - toxic_prior) / (1 - is_toxic.mean()),
    )
    penalty = np.diag(np.append(np.full(features.shape[1], 0.1), 1e-6))
    for _ in range(50):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (weights * predicted * (1 - predicted)) @ design_matrix
            + penalty
        )
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (is_toxic - predicted))
            - penalty @ coefficients,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
