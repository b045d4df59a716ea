"""Tests comparing sketches, samples and iterative statistics with exact results computed in Python."""

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.comparison import to_sorted_rows, assert_same_rows, run_sql
from tests.made_up import write_tables
from vitalake.analytics import jobs
from vitalake.operators.sampling import stratified_sample
from vitalake.plain_sql import plain_sql


def collect_values_by_group(
    data_dir: str, columns: str, model: str
) -> dict[tuple, list]:
    """Return sorted values of the last column in ``columns``, grouped by the others. Rows with nulls are dropped."""
    groups = defaultdict(list)
    for *key, value in to_sorted_rows(
        run_sql(data_dir, f"SELECT {columns} FROM ({plain_sql(model)})").drop_null()
    ):
        groups[tuple(key)].append(value)
    return groups


def test_approx_distinct_patient_counts_are_within_five_percent(spark, large_dir):
    ids_by_month = collect_values_by_group(
        large_dir, "year(day) * 12 + month(day), customer_id", "dated_checkups"
    )
    results = jobs.approx_active_patients(spark, large_dir).collect()
    assert len(results) == len(ids_by_month)
    for row in results:
        month = row.month_start.year * 12 + row.month_start.month
        trailing_year_ids = {
            customer_id
            for lag in range(12)
            for customer_id in ids_by_month[month - lag,]
        }
        assert row.checkup_count == len(ids_by_month[month,])
        assert row.month_patients == pytest.approx(
            len(set(ids_by_month[month,])), rel=0.05
        )
        assert row.year_patients == pytest.approx(len(trailing_year_ids), rel=0.05)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_percentile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = collect_values_by_group(
        data_dir, "measure, year(measurement_time), measured_value", "measured_values"
    )
    results = jobs.approx_measure_percentiles(spark, data_dir).collect()
    assert len(results) == 7 * len(groups)
    for measure, year, percentile, count, estimate in results:
        values = [float(value) for value in groups[measure, year]]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count - 1


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_sigma_clipping_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    intervals = {
        row.measure: row
        for row in jobs.clipped_reference_intervals(spark, data_dir).collect()
    }
    for (measure,), values in collect_values_by_group(
        data_dir, "measure, measured_value", "measured_values"
    ).items():
        retained, iterations = [Fraction(value) for value in values], 0
        while True:
            mean, variance = statistics.mean(retained), statistics.pvariance(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected = [
            len(values),
            len(retained),
            iterations,
            mean,
            variance**0.5,
            retained[0],
            retained[-1],
        ]
        assert list(map(float, intervals.pop(measure)[1:])) == pytest.approx(
            list(map(float, expected)), rel=1e-12
        )
    assert not intervals


def test_sigma_clipping_retains_value_at_exactly_three_sigma(spark, tmp_path):
    levels = [140.1] * 9 + [140.4]
    rows = [
        {"reading_id": reading_id, "sodium_level": level}
        for reading_id, level in enumerate(levels)
    ]
    [interval] = jobs.clipped_reference_intervals(
        spark, write_tables(tmp_path, sodium_readings=rows)
    ).collect()
    assert (interval.measure, interval.kept_count) == ("sodium_level", 10)


def test_audit_sample_is_uniform_and_weighted_per_stratum(spark, medium_dir):
    strata = collect_values_by_group(
        medium_dir, "bp_category, reading_id", "stg_blood_pressure_readings"
    )
    sample = jobs.stratified_audit_sample(spark, medium_dir).collect()
    for (category,), stratum_ids in strata.items():
        sampled_rows = sorted(row for row in sample if row.bp_category == category)
        sampled_ids = [row.reading_id for row in sampled_rows]
        assert [row.draw_no for row in sampled_rows] == list(
            range(1, min(200, len(stratum_ids)) + 1)
        )
        assert sampled_ids == sorted(set(sampled_ids) & set(stratum_ids))
        assert {row[3:] for row in sampled_rows} == {
            (len(stratum_ids), len(stratum_ids) / len(sampled_ids))
        }
        if len(stratum_ids) >= 1000:
            assert (
                0.35
                <= bisect_left(sampled_ids, statistics.median(stratum_ids))
                / len(sampled_ids)
                <= 0.65
            )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "id % 2 AS side")
    sample_df = stratified_sample(df, "side", "id", 20, seed=1)
    assert_same_rows(
        stratified_sample(df.repartition(7), "side", "id", 20, seed=1), sample_df
    )
    assert set(stratified_sample(df, "side", "id", 20, seed=2).collect()) != set(
        sample_df.collect()
    )
