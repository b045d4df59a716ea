from collections import Counter

import pytest

from tests.llm.made_up import table, uses_python_udf
from vitalake.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_source,
    plan_mix,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order the weights are Z 5, a 2, é 1, null 5. With a budget of 1,500, Z is capped at 20. Null would
    # then get 925 but is capped at 780, leaving 700 for the other two sources.
    rows = [(1, "a", 300), (2, "Z", 10), (3, "é", 300), (4, None, 390), (5, None, None)]
    plan_df = plan_mix(
        table(spark, rows, "doc_id long, source string, size long"),
        round_robin_weights([5, 2, 1]),
        1.5,
        2,
    )
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx({"Z": 20, None: 780, "a": 1400 / 3, "é": 700 / 3})


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark, as_if_large):
    docs = table(
        spark,
        [
            (doc_id, "small" if doc_id < 1000 else "hot", "two words")
            for doc_id in range(4000)
        ],
        DOCS_SCHEMA,
    )
    weights = weights_by_source({"small": 23, "hot": 9})
    mixed_dfs = [
        mix_sources(df, weights, total=0.8, max_repeats=4)
        for df in (docs, docs.repartition(7))
    ]
    counts, repartitioned_counts = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in mixed_dfs
    )
    assert counts == repartitioned_counts
    small_counts = [counts[doc_id] for doc_id in range(1000)]
    hot_counts = [counts[doc_id] for doc_id in range(1000, 4000)]
    assert (set(small_counts), set(hot_counts)) == ({2, 3}, {0, 1})
    assert (sum(small_counts), sum(hot_counts)) == pytest.approx((2300, 900), abs=15)
    assert not uses_python_udf(mixed_dfs[0])


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, "word " * 200_000),
        (2, None, None),
        (None, "a", "x"),
        (3, "a", "x"),
        (3, "a", "x"),
    ]
    docs = table(
        spark, [*rows, (4, "wordless", ""), (5, "unwanted", "x y")], DOCS_SCHEMA
    )
    mixed_df = mix_sources(
        docs, weights_by_source({"unwanted": 0}, default=1), total=10, max_repeats=2
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.rate) for row in mixed_df.collect()) == {
        (doc_id, "extra"): count
        for doc_id, count in {1: 2, 2: 2, None: 2, 3: 4}.items()
    }
    assert (
        mix_sources(
            table(spark, [], DOCS_SCHEMA), round_robin_weights([1]), 1, 1
        ).collect()
        == []
    )
