"""Test the generic operators against brute-force results on small datasets with hot keys, ties and nulls."""

import math
import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from vitalake.operators import hot_keys, spelling
from vitalake.operators.components import connected_components
from vitalake.operators.differences import find_changed_rows, find_mismatched_keys
from vitalake.operators.frames import MaterializationScope, create_small_df
from vitalake.operators.frequent import (
    count_matches,
    find_frequent_values,
    have_duplicates,
)
from vitalake.operators.keyed import latest_per_key, upsert
from vitalake.operators.lookup import lookup_join
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.operators.ordered import (
    as_of_join,
    with_previous_value,
    running_totals,
    trailing_totals,
)
from vitalake.operators.quantiles import exact_percentiles
from vitalake.operators.spelling import find_similar_pairs

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df) -> float:
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def events(spark):
    rng = random.Random(1)
    rows = [
        (
            event_id,
            rng.choice([0, 0, 0, None, rng.randrange(30)]),
            rng.choice([5, 5, None, rng.randrange(40)]),
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for event_id in range(900)
    ]
    return create_small_df(
        spark, rows, "id bigint, key bigint, time bigint, value bigint"
    ).repartition(3)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_matches_regular_join_without_skew(spark, how, hot_key):
    df = spark.range(40_000).selectExpr(
        "id", f"if(id % 4 > 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS looked_up")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.4


def test_hot_key_detection_has_no_key_limit(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(hot_keys, "SLICES_PER_TASK", 1200)
    assert hot_keys.get_hot_key_slice_counts(
        spark.range(30_000), F.expr("id % 3000")
    ) == dict.fromkeys(range(3000), 2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS k")
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(nullif(id, 0)) AS k")
    matched_keys = [row.k for row in apply_bloom_filter(df, keys_df, ["k"]).collect()]
    assert {None, *range(10, 200_000, 10)} <= set(matched_keys)
    assert (
        200_000 - apply_bloom_filter(df, keys_df, ["k"], others=True).count()
        == len(matched_keys)
        < 20_100
    )


def test_materialization_scope_deletes_results_unless_kept(spark):
    with MaterializationScope() as scope:
        discarded_df, kept_df, _ = saved_dfs = [
            scope.save(spark.range(3)) for _ in range(3)
        ]
        paths = [Path(urlparse(df.inputFiles()[0]).path).parent for df in saved_dfs]
        scope.discard(discarded_df)
        scope.keep(kept_df)
        assert [path.exists() for path in paths] == [False, True, True]
    assert [path.exists() for path in paths] == [False, True, False]


def test_running_totals_match_window_sum_without_skew(events):
    filled_df = events.fillna(0, ["value"])
    totals_df = running_totals(filled_df, ["key"], ["time", "id"], {"total": "value"})
    expected = F.sum("value").over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(totals_df, filled_df.withColumn("total", expected))
    assert (
        totals_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("key == 0")
        .task.nunique()
        > 1
    )
    assert largest_partition_share(totals_df) < 0.3


@pytest.mark.parametrize(
    ("probed_share", "slices"),
    [(0.0, 8), (1.0, 8), (1.0, 200)],
    ids=["none", "some", "all hot"],
)
def test_trailing_totals_do_not_depend_on_which_keys_are_hot(
    events, monkeypatch, probed_share, slices
):
    monkeypatch.setattr(hot_keys, "PROBED_SHARE", probed_share)
    monkeypatch.setattr(hot_keys, "SLICES_PER_TASK", slices)
    # This date range spans the start of daylight saving time in the session time zone.
    timestamp = F.expr("TIMESTAMP_NTZ '2024-03-01 02:30' + make_dt_interval(time)")
    timestamped_df = events.dropna(subset=["time", "value"]).withColumn(
        "moment", timestamp
    )
    rows = timestamped_df.collect()

    def compute_expected_totals(row):
        values = [
            other.value
            for other in rows
            if other.key == row.key and row.time - 7 < other.time <= row.time
        ]
        return row.id, len(values), sum(values)

    totals_df = trailing_totals(
        timestamped_df, ["key"], "moment", "id", 7, {"size": "1", "total": "value"}
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.size, row.total) for row in actual) == sorted(
        map(compute_expected_totals, rows)
    )
    assert (len({row.task for row in actual if row.key == 0}) > 1) == bool(probed_share)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("value", ["value", "if(id % 300 = 1, id, NULL)"])
def test_previous_value_carries_across_blocks(events, value, descending):
    df = events.withColumn("value", F.expr(value))
    order_cols = [F.desc(column) if descending else column for column in ("time", "id")]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_previous_value(
            df, ["key"], ["time", "id"], "value", "previous", descending
        ),
        df.withColumn("previous", F.last("value", ignorenulls=True).over(window)),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_in_time(events, forward):
    candidates_df = events.where("value IS NOT NULL")
    candidates = [row for row in candidates_df.collect() if row.time is not None]

    def find_nearest_id(row):
        if row.time is None:
            return None
        eligible = [
            (c.time, c.id)
            for c in candidates
            if c.key == row.key and (c.time > row.time) == forward
        ]
        return (min if forward else max)(eligible)[1] if eligible else None

    matched_df = as_of_join(
        events, F.lit(True), F.isnotnull("value"), ["key"], "time", "id", forward
    )
    actual = matched_df.select("id", "match.id").collect()
    assert dict(actual) == {row.id: find_nearest_id(row) for row in events.collect()}


def test_exact_percentiles(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(3), rng.choice([7, rng.randrange(-(10**7), 10**7)]))
        for _ in range(700)
    ] + [(3, -1)]
    df = create_small_df(spark, [*rows, (0, None)], "g int, v bigint")
    for actual in exact_percentiles(
        df, ["g"], "v", {"p1": 1, "p50": 50, "p99": 99}, {"n": "true"}
    ).collect():
        values = sorted(value for group, value in rows if group == actual.g)
        assert list(actual[1:]) == [
            len(values),
            *(values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 99)),
        ]


def test_frequent_values_threshold_is_inclusive(spark):
    values = [1] * 500 + [2] * 20 + [3] * 19 + list(range(10, 1471)) + [None] * 900
    df = create_small_df(
        spark, [("a", value) for value in values] + [("b", 3)], "g string, v bigint"
    )
    assert sorted(
        find_frequent_values(df, "g", "v", 1)
        .select("g", "v", "count", "total")
        .collect()
    ) == [
        ("a", 1, 500, 2000),
        ("a", 2, 20, 2000),
        ("b", 3, 1, 1),
    ]


def test_detects_duplicates_at_bitmap_boundaries(spark):
    base_ids = [*range(-130, 130), -(2**63), 2**63 - 1, None, None]
    duplicates = [[], [0], [63], [64], [-1], [-64], [5, 5], [-(2**63)], [2**63 - 1]]
    dfs = [
        create_small_df(
            spark, [(n,) for n in base_ids + extra], "id bigint"
        ).repartition(2)
        for extra in duplicates
    ]
    assert have_duplicates([*dfs, spark.range(0)]) == [*map(bool, duplicates), False]


@pytest.mark.parametrize(
    ("mine", "theirs", "counts"),
    [
        (
            [*range(-70, 70), -(2**63), 2**63 - 1, None, None],
            [*range(-1, 200), 2**63 - 1, None],
            (144, 72),
        ),
        ([1, 1, 2], [1], (3, 2)),
        ([1, 2], [1, 1, 1], (4, 3)),
        ([1], [], (1, 0)),
        ([], [1], (0, 0)),
    ],
)
def test_count_matches_follows_left_join_semantics(spark, mine, theirs, counts):
    left_df, right_df = (
        create_small_df(spark, [(key,) for key in keys], "k bigint")
        for keys in (mine, theirs)
    )
    assert count_matches(left_df, right_df, ["k"]) == counts


def test_upsert_replaces_whole_rows_and_evolves_schema(spark):
    target_df = create_small_df(
        spark, [(1, "old"), (2, "old"), (None, "old")], "k int, v string"
    )
    updates = [(1, "new", 1), (1, None, 2), (3, "new", None), (None, "new", 1)]
    updates_df = create_small_df(spark, updates, "k int, v string, n int")
    merged_df = upsert(target_df, latest_per_key(updates_df, ["k"], "n"), ["k"])
    assert set(merged_df.collect()) == {
        (1, None, 2),
        (2, "old", None),
        (3, "new", None),
        (None, "new", 1),
    }


def test_finds_mismatched_keys_when_changes_could_cancel_out(spark):
    source = {key: (key, None) for key in (*range(-3000, 3000), -(2**63), 2**63 - 1)}
    swapped_rows = {5: source[6], 6: source[5]}
    swapped_columns = {-2000: (None, -2000)}
    target = source | swapped_rows | swapped_columns | {3001: (None, None)}
    del target[2999], target[-(2**63)]
    source_df, target_df = (
        create_small_df(
            spark,
            [(key, *values) for key, values in rows.items()],
            "id bigint, a bigint, b bigint",
        )
        for rows in (source, target)
    )
    expected = [
        (key, key in source, key in target)
        for key in source | target
        if source.get(key) != target.get(key)
    ]
    assert sorted(
        find_mismatched_keys(
            source_df, target_df.withColumn("extra", F.lit(1)), "id"
        ).collect()
    ) == sorted(expected)


def test_change_detection_handles_nulls_wider_types_and_new_columns(spark):
    target_df = create_small_df(
        spark, [(key, 1) for key in (None, 1, 2, 3, 4)], "k int, v int"
    )
    updates = [
        (None, 1.0, None),
        (1, 1.0, None),
        (2, None, None),
        (3, 1.25, None),
        (4, 1.0, "x"),
        (5, None, None),
    ]
    changes_df = find_changed_rows(
        target_df,
        create_small_df(spark, updates, "k int, v double, added string"),
        ["k"],
    )
    change_flags = {
        row.k: (row._is_new, row._is_updated) for row in changes_df.collect()
    }
    assert change_flags == {
        2: (False, True),
        3: (False, True),
        4: (False, False),
        5: (True, False),
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(-50, 300)),
        (7, 7),
        (900, 900),
        (801, 800),
    ]
    actual = dict(
        connected_components(
            create_small_df(spark, edges * 2, "a bigint, b bigint")
        ).collect()
    )
    expected = (
        dict.fromkeys(range(1001, 1200), 1000)
        | dict.fromkeys([*range(-49, 300), 400], -50)
        | {801: 800}
    )
    assert actual == expected


def edit_distance(left: str, right: str) -> int:
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [2, 25, 10**6])
def test_similar_pairs_are_exact_for_any_hot_signature_threshold(spark, crowd):
    rng = random.Random(4)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🙂"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = ["", "ab", "abab", "ana léé", "a much longer name than the others"]
    rows = [
        (row_id, rng.choice([0, 0, 0, 1]), add_typos(rng.choice(originals)))
        for row_id in range(300)
    ]
    pair_distances = (
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    )
    actual_df = find_similar_pairs(
        create_small_df(spark, rows, "id bigint, block int, text string"), crowd, tile=4
    )
    assert sorted(actual_df.collect()) == [
        pair for pair in pair_distances if pair[2] <= 2
    ]


def test_salting_distributes_hot_signature_across_tasks(spark):
    signatures_df = spark.range(2000).selectExpr(
        "id AS spelling", "7L AS signature", "true AS is_own"
    )
    buckets = (
        spelling._salt_hot_signatures(signatures_df, crowd=100)
        .groupBy("signature")
        .agg(F.count_if("is_own"), F.count("*"))
        .collect()
    )
    assert [row_count for _, _, row_count in buckets] == [2000] * 20
    assert sum(own_count for _, own_count, _ in buckets) == 2000
    assert max(own_count for _, own_count, _ in buckets) < 150
