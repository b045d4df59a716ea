"""Tests for building and publishing the customer dimension and risk profile marts, using hand-written histories."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_df, write_tables
from vitalake.loading.extract import LatestBatchRows, load_and_record
from vitalake.loading.log import read_load_log
from vitalake.plans.build import build_models, mart_table, store_mart
from vitalake.plans.customers import DIMENSION, DIMENSION_INPUTS, customer_dimension
from vitalake.plans.incremental import refresh_dimension, refresh_risk_profile
from vitalake.plans.risk_profile import RISK_PROFILE, risk_profile
from vitalake.plans.staging import RUN_TIMESTAMP
from vitalake.refresh import CHECK_REPORT, refresh_warehouse
from vitalake.session import get_shared_dir
from vitalake.sources.extracts import Extracts
from vitalake.sources.folders import HadoopPath
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import REPORTING_DATE, SOURCE_TABLES

(
    NEVER_SEEN,
    ONLY_UNUSABLE,
    RECOVERED,
    TWO_READINGS,
    GRAVELY_ILL,
    CRISIS_AND_PREDIABETES,
) = range(1, 7)


def make_checkup(
    checkup_id, customer_id, checkup_date=datetime(2024, 1, 1), height=200, weight=80
):
    return dict(
        checkup_id=checkup_id,
        customer_id=customer_id,
        checkup_date=checkup_date,
        height_cm=height,
        weight_kg=weight,
    )


def make_pressure_reading(reading_id, checkup_id, systolic, diastolic, **extra_fields):
    values = dict(
        systolic_pressure=systolic, diastolic_pressure=diastolic, heart_rate=70
    )
    return dict(reading_id=reading_id, checkup_id=checkup_id, **values, **extra_fields)


def make_fasting_reading(reading_id, checkup_id, level, **extra_fields):
    return dict(
        reading_id=reading_id,
        checkup_id=checkup_id,
        glucose_level=level,
        measurement_type="fasting",
        **extra_fields,
    )


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    lipid_values = dict(
        total_cholesterol=300,
        ldl_cholesterol=200,
        hdl_cholesterol=50,
        triglycerides=100,
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("histories"),
        customers=[{"customer_id": customer_id} for customer_id in range(1, 7)],
        medical_checkups=[
            make_checkup(20, ONLY_UNUSABLE, height=0),
            make_checkup(31, RECOVERED, datetime(2020, 1, 1, 23)),
            make_checkup(30, RECOVERED, datetime(2020, 1, 2, 1)),
            make_checkup(32, RECOVERED, None),
            make_checkup(40, TWO_READINGS),
            make_checkup(50, GRAVELY_ILL, weight=100),
            make_checkup(60, CRISIS_AND_PREDIABETES),
        ],
        blood_pressure_readings=[
            make_pressure_reading(1, 20, 180, 120),
            make_pressure_reading(
                2, 40, 110, 70, measurement_time=datetime(2024, 1, 1, 11)
            ),
            make_pressure_reading(
                3, 40, 150, 95, measurement_time=datetime(2024, 1, 1, 10)
            ),
            make_pressure_reading(4, 50, 180, 120),
            make_pressure_reading(5, 60, 180, 120),
            make_pressure_reading(6, 31, 115, 75),
        ],
        blood_sugar_readings=[
            make_fasting_reading(1, 30, 90),
            make_fasting_reading(2, 31, 130),
            make_fasting_reading(3, 32, 300),
            make_fasting_reading(4, 50, 40),
            make_fasting_reading(5, 60, 110),
        ],
        cholesterol_readings=[dict(reading_id=1, checkup_id=50, **lipid_values)],
        sodium_readings=[dict(reading_id=1, checkup_id=50, sodium_level=128)],
    )
    extracts = Extracts(spark, data_dir)
    return [
        {row.customer_id: row for row in build_mart(extracts, REPORTING_DATE).collect()}
        for build_mart in (customer_dimension, risk_profile)
    ]


@pytest.mark.parametrize("customer", [NEVER_SEEN, ONLY_UNUSABLE])
def test_customer_without_valid_checkups_defaults_to_low_risk(marts, customer):
    dim_row, profile = (mart[customer] for mart in marts)
    assert (
        dim_row.total_checkups,
        dim_row.engagement_status,
        dim_row.days_as_patient,
    ) == (0, "Never", None)
    assert (
        dim_row.avg_bmi,
        dim_row.avg_bmi_category,
        dim_row.overall_risk_category,
    ) == (0, "Unknown", "Low Risk")
    assert (profile.bmi, profile.bp_category, profile.indicates_diabetes) == (
        None,
        None,
        None,
    )
    assert (profile.composite_risk_score, profile.care_priority) == (0, "Routine Care")


def test_dimension_uses_full_history_and_profile_uses_latest_readings(marts):
    dim_row, profile = (mart[RECOVERED] for mart in marts)
    assert (
        dim_row.has_diabetes_indicators,
        dim_row.total_checkups,
        dim_row.days_as_patient,
    ) == (1, 3, 1)
    assert (
        profile.indicates_diabetes,
        profile.glucose_level,
        profile.systolic_pressure,
    ) == (False, 90, 115)


def test_latest_reading_is_chosen_by_id_not_measurement_time(marts):
    profile = marts[1][TWO_READINGS]
    assert (profile.systolic_pressure, profile.composite_risk_score) == (
        150,
        Decimal("0.50"),
    )
    assert (profile.overall_risk_category, profile.care_priority) == (
        "Moderate Risk",
        "Standard Care",
    )


def test_weighted_risk_score_is_exact_at_critical_threshold(marts):
    profile = marts[1][GRAVELY_ILL]
    assert profile.composite_risk_score == Decimal("2.50")
    assert (profile.overall_risk_category, profile.care_priority) == (
        "Critical Risk",
        "Immediate Care",
    )


def test_prediabetes_recommendation_takes_precedence_over_hypertensive_crisis(marts):
    assert (
        marts[1][CRISIS_AND_PREDIABETES].primary_clinical_recommendation
        == "Prediabetes Monitoring Required"
    )


def test_engagement_cutoffs_fall_at_midnight_and_clamp_to_month_end(spark, tmp_path):
    cutoffs = [datetime(2024, 5, 31), datetime(2024, 2, 29), datetime(2023, 8, 31)]
    checkup_dates = [
        cutoff - timedelta(seconds=offset) for cutoff in cutoffs for offset in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        customers=[
            {"customer_id": customer_id} for customer_id in range(len(checkup_dates))
        ],
        medical_checkups=[
            make_checkup(i, i, checkup_date)
            for i, checkup_date in enumerate(checkup_dates)
        ],
    )

    def get_statuses(as_of: date) -> list[str]:
        return [
            row.engagement_status
            for row in sorted(
                customer_dimension(Extracts(spark, data_dir), as_of).collect()
            )
        ]

    assert get_statuses(REPORTING_DATE) == [
        "Recent",
        "Moderate",
        "Moderate",
        "Overdue",
        "Overdue",
        "Inactive",
    ]
    assert set(get_statuses(date(2030, 1, 1))) == {"Inactive"}


def test_models_are_queryable_by_name_and_views_reflect_later_loads(spark, small_dir):
    extracts = Extracts(spark, small_dir)
    warehouse = Warehouse(spark)
    load_and_record(extracts, warehouse)
    models = build_models(warehouse, REPORTING_DATE)
    assert len(models) == 8
    assert all(spark.table(name).columns[-1] == RUN_TIMESTAMP for name in models)

    initial_count = spark.table("stg_customers").count()
    warehouse.raw("customers").upsert(
        make_df(spark, "customers", [{"customer_id": -1}])
    )
    assert (spark.table("stg_customers").count(), spark.table(DIMENSION).count()) == (
        initial_count + 1,
        initial_count,
    )

    load_and_record(LatestBatchRows(extracts), warehouse, ["sodium_readings"])
    assert "specimen" in warehouse.raw("sodium_readings").read().columns
    assert (
        spark.table("stg_sodium_readings").columns
        == models["stg_sodium_readings"].columns
    )


def test_incremental_refresh_rewrites_only_affected_customers_and_is_idempotent(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        customers=[{"customer_id": customer_id} for customer_id in (1, 2, 3)],
        medical_checkups=[
            make_checkup(10, 1),
            make_checkup(20, 2),
            make_checkup(30, 3),
        ],
        blood_sugar_readings=[make_fasting_reading(1, 10, 200)],
        blood_sugar_readings_batches=[make_fasting_reading(1, 20, 200, batch_no=1)],
    )
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    batches = {table.name: extracts.batches(table.name) for table in DIMENSION_INPUTS}
    initial_df = store_mart(DIMENSION, extracts, warehouse, REPORTING_DATE)
    mart = mart_table(warehouse, DIMENSION)
    shared_dir = HadoopPath(spark, get_shared_dir(spark))
    entries_before = shared_dir.names()

    assert refresh_dimension(mart, extracts, batches, REPORTING_DATE) == [1]
    assert shared_dir.names() == entries_before
    assert sorted(row.customer_id for row in mart.last_changes().collect()) == [1, 2]
    assert dict(
        mart.read().select("customer_id", "has_diabetes_indicators").collect()
    ) == {1: 0, 2: 1, 3: 0}
    assert mart.read().columns == initial_df.columns
    assert refresh_dimension(mart, extracts, batches, REPORTING_DATE) == []


def test_reading_reassigned_twice_is_removed_from_previous_customers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[{"customer_id": customer_id} for customer_id in (1, 2, 3)],
        medical_checkups=[
            make_checkup(10, 1),
            make_checkup(20, 2),
            make_checkup(30, 3),
        ],
        blood_sugar_readings=[make_fasting_reading(1, 10, 200)],
        blood_sugar_readings_batches=[
            make_fasting_reading(1, 20, 200, batch_no=1),
            make_fasting_reading(1, 30, 200, batch_no=2),
        ],
    )
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    store_mart(RISK_PROFILE, extracts, warehouse, REPORTING_DATE)
    mart = mart_table(warehouse, RISK_PROFILE)
    batches = extracts.declared_batches(SOURCE_TABLES.values())
    for batch_no in (1, 2):
        available_batches = {
            name: df.where(f"batch_no <= {batch_no}") for name, df in batches.items()
        }
        assert refresh_risk_profile(
            mart, extracts, available_batches, REPORTING_DATE
        ) == [batch_no]
    assert dict(mart.read().select("customer_id", "glucose_level").collect()) == {
        1: None,
        2: None,
        3: 200,
    }


def test_refresh_warehouse_is_idempotent(spark, small_dir, tmp_path):
    first_result = refresh_warehouse(spark, small_dir, output=str(tmp_path)).toArrow()
    assert_same_rows(
        refresh_warehouse(spark, small_dir, output=str(tmp_path)), first_result
    )
    assert spark.table(CHECK_REPORT).count() == 199
    load_log = read_load_log(Warehouse(spark, str(tmp_path))).collect()
    assert len(load_log) == 12
    assert sum(entry.inserted == entry.updated == 0 for entry in load_log) == 6
