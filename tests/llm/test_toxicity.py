"""The insults and their obfuscated spellings in this file are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import make_documents_df, random_words, table
from vitalake.llm.sentences import split_sentences
from vitalake.llm.string_kernel import LandmarkKernel
from vitalake.llm.toxicity import TrainingConfig, train_toxicity

INSULTS = ("blockhead", "nincompoop", "dunderpate", "numbskull")
LABELS_SCHEMA = "doc_id long, toxic int"
NON_TOXIC_WORDS = random_words(1, 400)


def make_sentence(seed: int, *extra_words: str) -> str:
    words = random.Random(seed).sample(NON_TOXIC_WORDS, 8)
    return " ".join([*words[:4], *extra_words, *words[4:]]) + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(doc_id, *INSULTS[doc_id % 16 : doc_id % 16 + 1])
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 16 < 4)) for doc_id in range(600)]
    docs = make_documents_df(
        spark,
        [
            *enumerate(texts),
            (5, texts[5]),
            (600, None),
            (601, make_sentence(1)),
            (None, make_sentence(2)),
        ],
    )
    labels = table(
        spark,
        [*labels, (0, 0), (600, 0), (601, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    return train_toxicity(docs, labels, TrainingConfig(landmarks=64))


@pytest.mark.parametrize("length", [2, 3])
def test_kernel_matches_brute_force_subsequence_enumeration(length):
    def featurize(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded)), length):
            weights["".join(padded[position] for position in positions)] += 0.5 ** (
                positions[-1] - positions[0] + 1
            )
        return weights

    def cosine(left: Counter, right: Counter) -> float:
        return (
            sum(left[key] * right[key] for key in left)
            / math.hypot(*left.values())
            / math.hypot(*right.values())
        )

    landmarks = ["cat", "banana", "straße"]
    words = ["cart", "cat", "ananas", "strasse", "a", "xyz"]
    kernel = LandmarkKernel(landmarks, length, decay=0.5, powers=(1,))
    expected = np.array(
        [
            [cosine(featurize(word), featurize(landmark)) for landmark in landmarks]
            for word in words
        ]
    )
    assert kernel.similarities(words) == pytest.approx(
        expected.clip(min=0.01), abs=1e-5
    )
    whitened = kernel.similarities(landmarks) @ kernel.whitening()
    assert whitened @ whitened.T == pytest.approx(
        kernel.similarities(landmarks), abs=1e-5
    )


def test_sentences_contain_distinct_normalized_words():
    sentences = split_sentences(pa.array(["Oh, oh N-O! so d u m b", None, "x y"]))
    actual = [
        (sentence_id, sentences.vocabulary[word_id])
        for sentence_id, word_id in zip(sentences.sentence_of, sentences.word_of)
    ]
    assert sorted(pair for pair in actual if len(pair[1]) > 1) == [
        (0, "no"),
        (0, "oh"),
        (1, "dumb"),
        (1, "so"),
    ]
    assert sentences.rows.tolist() == [0, 0, 2]
