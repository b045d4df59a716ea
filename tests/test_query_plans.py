"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.sessions import changed_settings
from vitalake.analytics import jobs as analytics
from vitalake.loading.cursor import filter_by_watermark
from vitalake.loading.selection import RECENT_CHECKUPS, apply_selection
from vitalake.plans.customers import customer_dimension
from vitalake.plans.risk_profile import risk_profile
from vitalake.plans.staging import stage
from vitalake.quality import jobs as quality
from vitalake.sources.extracts import Extracts
from vitalake.tables import CHECKUPS, REPORTING_DATE, SOURCE_TABLES

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
        return plan

    return explain


def steps(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_staging_is_one_scan_without_a_shuffle(spark, small_dir, plan_of, name):
    plan = plan_of(
        stage(SOURCE_TABLES[name], Extracts(spark, small_dir)[name], REPORTING_DATE)
    )
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, 0)


@pytest.mark.parametrize(
    ("mart", "tables"), [(customer_dimension, 5), (risk_profile, 6)]
)
def test_mart_scans_each_table_once_and_joins_twice(
    spark, small_dir, plan_of, mart, tables
):
    plan = plan_of(mart(Extracts(spark, small_dir), REPORTING_DATE))
    assert (
        steps(plan, "Scan parquet"),
        steps(plan, r"\w+Join"),
        steps(plan, "Exchange"),
    ) == (tables, 2, 4)
    assert "notes" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize("mart", [customer_dimension, risk_profile])
def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir, capsys, mart):
    # Disable AQE because an adaptive plan has no generated code until it runs.
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mart(Extracts(spark, small_dir), REPORTING_DATE).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_extract_filters_are_pushed_down(spark, small_dir, plan_of):
    checkups_df = Extracts(spark, small_dir)[CHECKUPS.name]
    for df in (
        apply_selection(CHECKUPS, checkups_df, RECENT_CHECKUPS),
        filter_by_watermark(CHECKUPS, checkups_df, checkups_df),
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(checkup_date", plan_of(df)
        )


def test_quality_suite_plan_has_no_joins(spark, small_dir, plan_of):
    assert "Join" not in plan_of(quality.staging_quality_suite(spark, small_dir))


def test_stratified_sample_applies_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 200, Partial",
        plan_of(analytics.stratified_audit_sample(spark, small_dir)),
    )
