"""Tests for the declared data quality checks and the quarantine job."""

from functools import cache

import pytest

from tests.comparison import assert_same_rows, run_sql
from vitalake.plain_sql import plain_sql
from vitalake.quality import jobs
from vitalake.tables import READING_TABLES, SOURCE_TABLES

CHECK_TYPES = ("not_null", "unique", "accepted_values", "relationships", "between")


@cache
def model(data_dir: str, name: str) -> dict[str, list]:
    return run_sql(
        data_dir, f"FROM {name}" if name in SOURCE_TABLES else plain_sql(name)
    ).to_pydict()


def test_all_checks_pass_on_empty_tables(spark, empty_dir):
    assert [
        row.passed for row in jobs.staging_quality_suite(spark, empty_dir).collect()
    ] == [True] * 84


def test_every_reading_is_accepted_or_quarantined_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        jobs.quarantine_suspect_readings(spark, awkward_dir, str(tmp_path))
    for table in READING_TABLES:
        combined_df = spark.table(f"accepted_{table.name}").union(
            spark.table(f"quarantined_{table.name}").drop("reason")
        )
        assert_same_rows(combined_df, run_sql(awkward_dir, f"FROM {table.name}"))
