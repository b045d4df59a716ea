import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import (
    brute_force_components,
    make_documents_df,
    random_words,
    words_of,
)
from vitalake.llm.divide_skip import InvertedIndex, OverlapSearch
from vitalake.llm.jaccard import cluster_near_duplicates, find_similar_sets
from vitalake.llm.linkage import to_star_edges

SMALL_SHARD_LOAD = 12_000


def shingles(text: str | None) -> frozenset[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_links(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    pairs = (
        pair
        for pair in combinations(range(len(sets)), 2)
        if not sets[pair[0]].isdisjoint(sets[pair[1]])
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    """Build near-duplicate clusters around the threshold, a similarity chain, nested texts, boilerplate and edge cases."""
    rng = random.Random(5)
    footer = random_words(0, 30)
    texts = []
    for cluster in range(1, 4):
        for _ in range(60):
            words = random_words(cluster, 60 * cluster)
            for _ in range(rng.randint(0, cluster + 1)):
                position = rng.randrange(len(words))
                words[position : position + 1] = rng.choice(
                    [[], ["the"], [f"new{rng.random()}"]]
                )
            texts.append(words + footer)
    texts += [random_words(10, 400)[start : start + 94] for start in range(0, 300, 10)]
    texts += [random_words(11, size + 4) for size in (100, 80, 63, 50)]
    texts += [random_words(seed, 3) + footer for seed in range(20, 50)]
    texts += [
        random_words(12, 40_000),
        random_words(12, 32_001),
        random_words(12, 20_000) + random_words(13, 20_000),
    ]
    rng.shuffle(texts)
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One\ttwo",
        "one  TWO",
        "one two three",
        "École",
        "école",
    ]
    edge_cases += ["a " * 9, "a " * 5, "a " * 4]
    rows = list(enumerate([*map(" ".join, texts), *edge_cases], start=-3))
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (None, "no id"),
        (rows[2][0], "another text under a used id"),
    ]


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = random.Random(1)
    sets = [
        set(rng.choices(range(60), weights=[0.9**token for token in range(60)], k=40))
        for _ in range(150)
    ]
    index = InvertedIndex(
        np.concatenate([list(tokens) for tokens in sets]),
        np.array([len(tokens) for tokens in sets]),
    )
    for query in sets[:30]:
        for min_overlap, start in [
            (1, 0),
            (10, 0),
            (14, 70),
            (len(query), 0),
            (len(query) + 1, 0),
        ]:
            overlaps = [
                (set_id, len(query & tokens)) for set_id, tokens in enumerate(sets)
            ][start:]
            actual = OverlapSearch(
                index, np.array([*query, -1, 99]), min_overlap, start
            )
            assert list(actual) == [hit for hit in overlaps if hit[1] >= min_overlap]


def test_star_edges_point_to_min_id_in_component():
    edges = np.random.default_rng(1).integers(0, 300, (2, 220))
    components = brute_force_components(300, edges.T.tolist())
    assert dict(zip(*to_star_edges(*edges))) == {
        n: min(components[n]) for n in range(300) if n != min(components[n])
    }


def test_clusters_match_brute_force(spark, as_if_large, corpus):
    shingle_sets = [shingles(text) for _, text in corpus]
    expected = Counter()
    for row_index, members in enumerate(
        brute_force_components(
            len(shingle_sets), brute_force_links(shingle_sets, Fraction(4, 5))
        )
    ):
        doc_ids = [
            corpus[member][0] for member in members if corpus[member][0] is not None
        ]
        expected[
            corpus[row_index][0],
            len(shingle_sets[row_index]),
            min(doc_ids, default=None),
            len(members),
        ] += 1
    actual = cluster_near_duplicates(
        make_documents_df(spark, corpus), shard_load=SMALL_SHARD_LOAD
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_links_each_pair_of_distinct_similar_sets_exactly_once(spark, corpus):
    texts = [text for _, text in corpus]
    shingle_sets = [shingles(text) for text in texts]
    members_df, links_df = find_similar_sets(
        make_documents_df(spark, enumerate(texts)),
        threshold=0.7,
        shard_load=SMALL_SHARD_LOAD,
    )
    set_id_by_doc = {row.doc_id: row.set_id for row in members_df.collect()}
    true_links = brute_force_links(shingle_sets, Fraction(7, 10))
    assert all(
        (set_id_by_doc[a] == set_id_by_doc[b]) == (similarity == 1)
        for (a, b), similarity in true_links.items()
    )
    expected = {
        (frozenset([set_id_by_doc[a], set_id_by_doc[b]]), value)
        for (a, b), value in true_links.items()
        if value < 1
    }
    assert Counter(
        (frozenset(row[:2]), row.similarity) for row in links_df.collect()
    ) == Counter(expected)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
