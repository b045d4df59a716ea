import random
from collections import Counter

import pytest

from tests.llm.made_up import make_documents_df, random_words, words_of
from vitalake.llm.census import find_repeated_windows
from vitalake.llm.substrings import remove_repeated_spans, find_duplicate_spans
from vitalake.llm.words import Words


def brute_force_deduplicate(texts: list[str | None], width: int) -> list[list[str]]:
    seen_windows, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_positions.update(range(start, start + width))
            seen_windows.add(window)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@pytest.mark.parametrize("max_fan_out", [2, 1024])
def test_finds_all_repeated_windows_regardless_of_fan_out(spark, max_fan_out):
    texts = [random.Random(seed).choices("abcdefgh", k=40) for seed in range(60)]
    windows = {
        (doc_id, start): tuple(words[start : start + 4])
        for doc_id, words in enumerate(texts)
        for start in range(37)
    }
    counts = Counter(windows.values())
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = find_repeated_windows(
        docs, lambda column: Words.of(column).windows(4), max_fan_out
    ).collect()
    assert sorted(actual) == [
        location for location, window in windows.items() if counts[window] > 1
    ]


@pytest.mark.parametrize("width", [6, 20])
def test_span_removal_matches_brute_force(spark, as_if_large, width):
    rng = random.Random(width)
    passage = random_words(0, 200)
    texts = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(60)]
    for seed in range(1, 120):
        start = rng.randrange(150)
        texts.append(
            random_words(seed, seed % 7)
            + passage[start : start + rng.randrange(70)]
            + random_words(-seed, seed % 3)
        )
    texts += [
        ["same"] * 90,
        ["tick", "tock"] * 50,
        passage[:25] * 3,
        *[random_words(500, 80)] * 100,
    ]
    texts += [random_words(501, 60_000) + passage, random_words(501, 60_000)[-30:]]
    rng.shuffle(texts)
    texts = [
        None,
        "",
        " ",
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
    ]

    actual = sorted(
        remove_repeated_spans(
            make_documents_df(spark, enumerate(texts, start=-5)), width
        ).collect()
    )
    expected = brute_force_deduplicate(texts, width)
    assert [words_of(row.text) for row in actual] == expected
    word_counts = [len(words_of(text)) for text in texts]
    assert [row[1:3] for row in actual] == [
        (count, count - len(remaining))
        for count, remaining in zip(word_counts, expected)
    ]


def test_shared_passage_forms_single_span_until_texts_diverge(spark):
    passage = random_words(1, 100)
    texts = [
        random_words(2, 7) + passage,
        passage + random_words(3, 9),
        random_words(4, 3) + passage[:50] + random_words(5, 30),
    ]
    spans_df = find_duplicate_spans(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    actual = spans_df.select(
        "doc_id", "start", "length", "source.doc_id", "source.start"
    ).collect()
    assert sorted(actual) == [(1, 0, 100, 0, 7), (2, 3, 50, 0, 7)]


def test_handles_null_and_duplicate_ids_and_preserves_whitespace(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, " x\n\na b\tc  y\n")]
    rows += [(3, "p q r s"), (3, "p q r t"), (4, None)]
    actual = remove_repeated_spans(make_documents_df(spark, rows), width=3).collect()
    assert sorted(row.n_removed for row in actual if row.doc_id == 3) == [0, 3]
    assert Counter(tuple(row) for row in actual if row.doc_id != 3) == Counter(
        [
            (1, 3, 0, "a b c"),
            (1, 3, 0, "a b c"),
            (None, 3, 0, "a b c"),
            (2, 5, 3, " x\n\ny\n"),
            (4, 0, 0, None),
        ]
    )
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
