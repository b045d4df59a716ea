"""Test reports on small synthetic patient histories against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.made_up import write_tables
from vitalake.analytics import jobs as analytics
from vitalake.analytics.attendance import build_care_episodes
from vitalake.plans import jobs as plans
from vitalake.quality import jobs as quality

EARLY = datetime(2022, 3, 1)
LATE = datetime(2024, 1, 31)
DIABETES_FILTER = "flag = 'has_diabetes_indicators'"


def make_checkup(
    checkup_id: int,
    customer_id: int,
    checkup_date: datetime = LATE,
    weight: float = 80,
    **extra,
) -> dict:
    return dict(
        checkup_id=checkup_id,
        customer_id=customer_id,
        checkup_date=checkup_date,
        height_cm=200,
        weight_kg=weight,
        **extra,
    )


def make_glucose_reading(
    reading_id: int,
    checkup_id: int,
    level: float,
    measurement_type: str = "fasting",
    **extra,
) -> dict:
    return dict(
        reading_id=reading_id,
        checkup_id=checkup_id,
        glucose_level=level,
        measurement_type=measurement_type,
        **extra,
    )


@pytest.fixture(scope="module")
def clinic(tmp_path_factory) -> str:
    """Write a small clinic dataset with incremental batches and return its directory.

    Customer 1 recovers from diabetes, 2 develops it, and 3 has critically low glucose at the later checkup.
    The batches then reassign customer 2's diabetic reading to customer 1 and insert a new, obese customer 4.
    """
    levels = {1: (130, 90), 2: (90, 130), 3: (90, 40)}
    birth_years = {1: 1950, 2: 1950, 3: 2000}
    return write_tables(
        tmp_path_factory.mktemp("clinic"),
        customers=[
            {"customer_id": n, "date_of_birth": date(year, 1, 1)}
            for n, year in birth_years.items()
        ],
        medical_checkups=[
            make_checkup(10 * n + i, n, timestamp)
            for n in levels
            for i, timestamp in enumerate([EARLY, LATE])
        ],
        blood_sugar_readings=[
            make_glucose_reading(10 * n + i, 10 * n + i, levels[n][i])
            for n in levels
            for i in (0, 1)
        ],
        customers_batches=[{"customer_id": 4, "batch_no": 2}],
        medical_checkups_batches=[
            make_checkup(40, 4, weight=130, batch_no=2),
            make_checkup(50, 5, batch_no=2),
        ],
        blood_sugar_readings_batches=[make_glucose_reading(21, 11, 130, batch_no=1)],
    )


def test_risk_flag_evidence_distinguishes_recovery_from_onset(spark, clinic):
    assert sorted(
        analytics.risk_flag_evidence(spark, clinic)
        .where(DIABETES_FILTER)
        .drop("flag")
        .collect()
    ) == [
        (1, 2, 1, EARLY, EARLY, LATE),
        (2, 2, 1, LATE, LATE, LATE),
    ]


def test_prevalence_is_age_standardized(spark, tmp_path):
    # A senior and a young adult are tested in 2022, and only the senior in 2024, so the age group weights are 2:1.
    data_dir = write_tables(
        tmp_path,
        customers=[
            {"customer_id": year, "date_of_birth": date(year, 1, 1)}
            for year in (1950, 2000)
        ],
        medical_checkups=[
            make_checkup(1, 1950, EARLY),
            make_checkup(2, 2000, EARLY),
            make_checkup(3, 1950),
        ],
        blood_sugar_readings=[
            make_glucose_reading(1, 1, 130),
            make_glucose_reading(2, 2, 90),
            make_glucose_reading(3, 3, 90),
        ],
    )
    early, late = sorted(
        analytics.risk_flag_prevalence(spark, data_dir)
        .where(DIABETES_FILTER)
        .drop("flag")
        .collect()
    )
    assert (tuple(early), tuple(late)) == (
        pytest.approx((2022, 2, 1 / 2, 2 / 3)),
        (2024, 1, 0, 0),
    )


def test_diabetes_requires_all_three_panels(spark, clinic):
    gaps_df = analytics.care_gaps(spark, clinic, as_of=date(2024, 8, 10))
    due_panels = [
        ("blood_pressure", 12, None, None),
        ("cholesterol", 12, None, None),
        ("glucose", 6, LATE.date(), 10),
    ]
    assert sorted(gaps_df.collect()) == [
        (customer_id, *panel) for customer_id in (1, 2) for panel in due_panels
    ]


def test_backtest_counts_critical_readings_after_cutoff(spark, clinic):
    assert sorted(
        analytics.care_priority_backtest(
            spark, clinic, cutoff=date(2023, 1, 1)
        ).collect()
    ) == [
        ("Routine Care", 2, 1, 0.5, 1.5),
        ("Standard Care", 1, 0, 0, 0),
    ]


def test_reassigned_reading_changes_both_customers_scores(spark, clinic):
    assert sorted(analytics.risk_score_changes(spark, clinic).collect()) == [
        (1, 0, Decimal("0.5"), "Routine Care", "Standard Care", "glucose_risk_score"),
        (2, Decimal("0.5"), 0, "Standard Care", "Routine Care", "glucose_risk_score"),
        (4, None, Decimal("0.3"), None, "Routine Care", "bmi_risk_score"),
    ]


def test_incremental_risk_refresh_is_idempotent(spark, clinic, tmp_path):
    def refresh() -> tuple[dict, set]:
        scores_df = plans.incremental_risk_refresh(spark, clinic, output=str(tmp_path))
        return dict(
            scores_df.select("customer_id", "composite_risk_score").collect()
        ), set(tmp_path.rglob("*"))

    scores, files = refresh()
    assert scores == {1: Decimal("0.5"), 2: 0, 3: Decimal("0.75"), 4: Decimal("0.3")}
    changes_df = spark.read.parquet(f"{tmp_path}/analytics/*/*.changes.*")
    assert sorted(row.customer_id for row in changes_df.collect()) == [1, 2, 4]
    assert refresh() == (scores, files)


def test_only_checks_with_new_failures_are_marked_worsened(spark, clinic):
    report_df = quality.check_failure_changes(spark, clinic).where(
        "worsened AND table_name = 'medical_checkups'"
    )
    assert [row[1:5] for row in report_df.collect()] == [
        ("customer_id", "relationships", 0, 1)
    ]


def test_metabolic_screen_distinguishes_unknown_from_healthy(spark, tmp_path):
    # (gender, weight at 200 cm, HDL, glucose, measurement type) -> (is_obese, has_low_hdl, has_raised_glucose)
    cases = {
        (None, 120, 45, 125.5, "fasting"): (True, None, True),
        ("Female", 80, 45, 125.5, "random"): (False, True, False),
        ("Male", 400, 45, 125.5, "bedtime"): (None, False, None),
        ("Other", 80, 39, 99.5, " Fasting "): (False, True, False),
        ("Male", 80, 1.2, 999, "fasting"): (False, None, None),
    }
    lipids = dict(total_cholesterol=200, ldl_cholesterol=100, triglycerides=100)
    data_dir = write_tables(
        tmp_path,
        customers=[
            {"customer_id": n, "gender": case[0]} for n, case in enumerate(cases)
        ],
        medical_checkups=[
            make_checkup(n, n, weight=case[1]) for n, case in enumerate(cases)
        ],
        cholesterol_readings=[
            dict(lipids, reading_id=n, checkup_id=n, hdl_cholesterol=case[2])
            for n, case in enumerate(cases)
        ],
        blood_sugar_readings=[
            make_glucose_reading(n, n, *case[3:]) for n, case in enumerate(cases)
        ],
    )
    results = sorted(analytics.metabolic_syndrome_screen(spark, data_dir).collect())
    assert [
        (row.is_obese, row.has_low_hdl, row.has_raised_glucose) for row in results
    ] == list(cases.values())
    assert [row.verdict for row in results[:2]] == ["undetermined", "absent"]


def test_care_episodes_handle_100k_daily_checkups_for_one_customer(spark):
    checkups_df = spark.range(100_000).selectExpr(
        "id AS checkup_id",
        "1L AS customer_id",
        "TIMESTAMP_NTZ '1900-01-01' + make_dt_interval(id) AS checkup_date",
        "200 AS height_cm",
        "80 AS weight_kg",
    )
    episodes = sorted(build_care_episodes({"medical_checkups": checkups_df}).collect())
    assert [row.opening_checkup_id for row in episodes] == list(range(0, 100_000, 31))
