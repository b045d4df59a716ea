"""Tests for multiple jobs sharing a warehouse directory and the catalog state visible between runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import write_tables
from vitalake import refresh
from vitalake.loading import jobs as loading
from vitalake.loading.reconcile import reconcile_tables
from vitalake.loading.removal import ErasureIncomplete
from vitalake.loading.selection import Selection
from vitalake.plain_sql import plain_sql
from vitalake.plans import jobs as plans
from vitalake.plans.staging import RUN_TIMESTAMP
from vitalake.quality import jobs as quality
from vitalake.sources import stored
from vitalake.sources.extracts import Extracts, Snapshots
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import SOURCE_TABLES


def make_checkup(checkup_id: int, customer_id: int, **overrides) -> dict:
    return {
        "checkup_id": checkup_id,
        "customer_id": customer_id,
        "height_cm": 200,
        "weight_kg": 80,
        **overrides,
    }


@pytest.fixture
def source(tmp_path) -> str:
    """Write the initial extracts, incremental batches and snapshots, and return their directory.

    In the batches, checkup 30 arrives late and checkup 20 is reassigned to customer 1. In the snapshots,
    customer 1 and checkup 20 are deleted and checkup 30 is updated.
    """
    return write_tables(
        tmp_path,
        customers=[{"customer_id": 1}, {"customer_id": 2}],
        medical_checkups=[make_checkup(10, 1), make_checkup(20, 2)],
        medical_checkups_batches=[
            make_checkup(20, 1, batch_no=1),
            make_checkup(20, 1, batch_no=4),
            make_checkup(30, 2, batch_no=2),
        ],
        sodium_readings=[
            {"reading_id": i, "checkup_id": checkup_id}
            for i, checkup_id in enumerate([10, 20, 30])
        ],
        customers_snapshot=[{"customer_id": 2}],
        medical_checkups_snapshot=[
            make_checkup(10, 1),
            make_checkup(30, 2, notes="edited"),
            make_checkup(40, 2),
        ],
        sodium_readings_snapshot=[{"reading_id": 2, "checkup_id": 30}],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def read_table_keys(session, name: str) -> list[int]:
    return sorted(row[0] for row in session.sql(f"SELECT * FROM {name}").collect())


def read_parquet_keys(warehouse_dir: str, table_path: str) -> set[int]:
    files = Path(warehouse_dir, table_path).glob("*/*.parquet")
    return {key for file in files for key in pq.read_table(file).column(0).to_pylist()}


def test_views_reflect_each_load_into_the_same_warehouse(spark, source, output):
    def read_view_keys() -> list[list[int]]:
        session_keys = [
            read_table_keys(spark, name)
            for name in ("raw_medical_checkups", "stg_medical_checkups")
        ]
        new_session = spark.newSession()
        return session_keys + [
            read_table_keys(new_session, name)
            for name in ("raw.medical_checkups", "staging.stg_medical_checkups")
        ]

    loading.extract_all_tables(spark, source, output)
    plans.stg_medical_checkups(spark, output)
    assert read_view_keys() == [[10, 20]] * 4
    loading.merge_load(spark, source, output)
    loading.full_refresh_load(spark, source, f"{output}-elsewhere")
    assert read_view_keys() == [[10, 20, 30]] * 4
    refresh_report = loading.full_refresh_load(spark, source, output).collect()
    assert read_view_keys() == [[20, 30]] * 4
    assert ("medical_checkups", 3, 2, 1, 0) in refresh_report
    assert read_parquet_keys(output, "raw/medical_checkups") == {20, 30}


def test_published_views_match_models_and_preserve_descriptions(
    spark, awkward_dir, output
):
    data_dictionary = refresh.build_data_dictionary(
        spark, awkward_dir, output=output
    ).collect()
    for name in SOURCE_TABLES:
        view = spark.newSession().table(f"staging.stg_{name}")
        assert_same_rows(
            view.drop(RUN_TIMESTAMP), run_sql(awkward_dir, plain_sql(f"stg_{name}"))
        )
    assert len({row.relation_name for row in data_dictionary}) == 14
    assert (
        sum(len(row.checks.split(",")) for row in data_dictionary if row.checks) == 199
    )
    assert ("raw", "customers", "email", 4, "string", "not_null,unique") in [
        row[:6] for row in data_dictionary
    ]
    assert all(
        row.relation_description and "not described" not in row.column_description
        for row in data_dictionary
    )
    loading.merge_with_new_column(spark, awkward_dir, output)
    assert (
        refresh.build_data_dictionary(spark, awkward_dir, output=output).collect()
        == data_dictionary
    )


def test_source_deletions_are_detected_and_applied_idempotently(spark, source, output):
    assert sorted(loading.snapshot_differences(spark, source, output).collect()) == [
        ("customers", 1, "only_in_warehouse"),
        ("medical_checkups", 20, "only_in_warehouse"),
        ("medical_checkups", 30, "different"),
        ("medical_checkups", 40, "only_in_source"),
        ("sodium_readings", 0, "only_in_warehouse"),
        ("sodium_readings", 1, "only_in_warehouse"),
    ]
    assert sorted(loading.source_deletions(spark, source, output).collect()) == [
        ("customers", 1, None, None),
        ("medical_checkups", 20, 1, 4),
        ("sodium_readings", 0, 10, None),
        ("sodium_readings", 1, 20, None),
    ]
    assert read_table_keys(spark, "raw.medical_checkups") == [10, 30]
    assert loading.source_deletions(spark, source, output).collect() == []

    Path(source, "customers_snapshot.parquet").unlink()
    with pytest.raises(AnalysisException):
        loading.source_deletions(spark, source, output)
    assert read_table_keys(spark, "raw.customers") == [2]


def test_filtered_repair_preserves_rows_present_in_source(spark, source, output):
    extracts = Extracts(spark, source)
    warehouse = loading.ensure_merged_warehouse(extracts, output)
    selections = {"medical_checkups": Selection(where="checkup_id >= 30")}
    reconcile_tables(
        Snapshots(extracts), warehouse, list(selections), selections, repair=True
    )
    repaired_df = warehouse.raw("medical_checkups").read().select("checkup_id", "notes")
    assert dict(repaired_df.collect()) == {10: None, 30: "edited", 40: None}


def test_erased_customer_is_purged_from_files_and_not_reloaded(spark, source, output):
    assert refresh.run_customer_erasure(spark, source, output=output).collect() == [
        (1, 2, 0, 0, 0, 2)
    ]
    loading.extract_all_tables(spark, source, output)
    loading.merge_load(spark, source, output)
    expected_keys = {
        "raw.customers": [2],
        "raw.medical_checkups": [30],
        "raw.sodium_readings": [2],
        "analytics.dim_customers": [2],
        "analytics.clinical_risk_profile": [2],
    }
    for name, keys in expected_keys.items():
        assert (
            read_table_keys(spark, name)
            == sorted(read_parquet_keys(output, name.replace(".", "/")))
            == keys
        )
    assert read_table_keys(spark, "staging.stg_medical_checkups") == [30]


def test_erasure_reports_directories_it_is_not_allowed_to_delete(
    spark, source, output, monkeypatch
):
    loading.ensure_merged_warehouse(Extracts(spark, source), output).store(
        "own_report", spark.range(1)
    )
    # Simulate a new application, which has no record of the directories written by earlier ones.
    monkeypatch.setattr(stored, "_own_folders", {})
    with pytest.raises(
        ErasureIncomplete, match=r"raw/customers/00000001\.full.*analytics/own_report"
    ):
        refresh.run_customer_erasure(spark, source, output=output)
    assert read_table_keys(spark, "raw.customers") == [2]


def test_mart_quality_checks_read_persisted_marts(spark, source, output):
    loading.extract_all_tables(spark, source, output)
    dimension = plans.dim_customers(spark, output, output=output)
    Warehouse(spark, output).store("dim_customers", dimension.union(dimension))
    report = quality.dimension_quality_suite(spark, output)
    assert (
        report.where("column_name = 'customer_id' AND check_name = 'unique'")
        .first()
        .failures
        == 2
    )
