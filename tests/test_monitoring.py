"""Tests that the monitoring and repair jobs detect injected data quality issues."""

import random
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from tests.made_up import write_tables
from vitalake.quality import jobs


def test_drift_is_flagged_only_for_recalibrated_batch(spark, tmp_path):
    rng, ids = random.Random(5), count()

    def make_readings(size, mean, **fields):
        return [
            {
                "reading_id": next(ids),
                "sodium_level": round(rng.gauss(mean, 3), 1),
                **fields,
            }
            for _ in range(size)
        ]

    batch_rows = (
        make_readings(500, 140, batch_no=1)
        + make_readings(500, 141.5, batch_no=2)
        + make_readings(3, 137, batch_no=3) * 200
    )
    data_dir = write_tables(
        tmp_path,
        sodium_readings=make_readings(5000, 140),
        sodium_readings_batches=batch_rows,
    )
    stable, recalibrated, too_small = sorted(
        jobs.measurement_drift(spark, data_dir).collect()
    )
    assert (stable.has_drifted, recalibrated.has_drifted, too_small.has_drifted) == (
        False,
        True,
        False,
    )
    assert recalibrated.shift == pytest.approx(0.2, abs=0.05)
    assert too_small.value_count == 3


def test_drift_matches_exact_ks_distance_for_out_of_range_values(
    spark, tmp_path, as_if_large
):
    rng = random.Random(7)
    old, new = (
        [rng.randrange(low, 1500, 5) for _ in range(300)] for low in (1000, 1100)
    )
    rows = [
        {"reading_id": reading_id, "sodium_level": level}
        for reading_id, level in enumerate(old + new)
    ]
    batch_rows = [row | {"batch_no": 1} for row in rows[300:]]
    data_dir = write_tables(
        tmp_path, sodium_readings=rows[:300], sodium_readings_batches=batch_rows
    )
    ks_distance = (
        max(
            sum(value <= x for value in old) - sum(value <= x for value in new)
            for x in old + new
        )
        / 300
    )
    assert jobs.measurement_drift(spark, data_dir).first().shift == pytest.approx(
        ks_distance
    )


def test_volume_check_flags_outage_and_spike_but_not_weekends(spark, tmp_path):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(120)]
    outage_day, spike_day = days[100], days[108]
    daily_counts = {day: 30 if day.weekday() < 5 else 2 for day in days} | {
        outage_day: 0,
        spike_day: 90,
    }
    created_dates = [
        day for day, row_count in daily_counts.items() for _ in range(row_count)
    ]
    rows = [
        {"customer_id": customer_id, "created_at": day}
        for customer_id, day in enumerate(created_dates)
    ]
    volumes_df = jobs.daily_row_volumes(
        spark, write_tables(tmp_path, customers=rows), as_of=days[-1].date()
    )
    no_history_df = volumes_df.where("verdict = 'no_history'").select(
        "day", "expected_rows"
    )
    assert sorted(no_history_df.collect()) == [(day.date(), None) for day in days[:56]]
    anomalies_df = volumes_df.where("verdict IN ('low', 'high')").drop("table_name")
    assert sorted(anomalies_df.collect()) == [
        (outage_day.date(), 0, 30, "low"),
        (spike_day.date(), 90, 30, "high"),
    ]


def test_referential_integrity_check_fails_until_parent_row_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers_batches=[{"customer_id": 7, "batch_no": 2}],
        medical_checkups_batches=[
            {"checkup_id": 1, "customer_id": 7, "batch_no": batch}
            for batch in (1, 1, 2, 3)
        ],
    )
    report_df = jobs.batch_quality_report(spark, data_dir).where(
        "check_name = 'relationships'"
    )
    assert dict(report_df.select("batch_no", "failures").collect()) == {
        1: 1,
        2: 0,
        3: 0,
    }


def test_unit_errors_are_corrected_using_customer_baseline(spark, tmp_path):
    # Synthetic glucose levels. Each customer's last reading has a deliberate unit or scale error.
    rng, readings, expected = random.Random(6), [], {}
    for customer_id in range(200):
        baseline = rng.uniform(75, 170)
        error_factor = rng.choice([10, 18.016, 0.1])
        for i in range(4):
            level = rng.gauss(baseline, 5)
            reading_id = customer_id * 4 + i
            if i == 3:
                expected[reading_id], level = level, level / error_factor
            readings.append(
                {
                    "reading_id": reading_id,
                    "checkup_id": customer_id,
                    "glucose_level": round(level, 2),
                }
            )
    readings += [
        {"reading_id": -1 - sentinel, "checkup_id": 0, "glucose_level": sentinel}
        for sentinel in (0, 999)
    ]
    checkups = [
        {"checkup_id": customer_id, "customer_id": customer_id}
        for customer_id in range(200)
    ]
    data_dir = write_tables(
        tmp_path, medical_checkups=checkups, blood_sugar_readings=readings
    )
    repairs_df = jobs.unit_slip_repairs(spark, data_dir)
    assert {
        row.reading_id: float(row.proposed_value) for row in repairs_df.collect()
    } == pytest.approx(expected, abs=0.1)


def test_low_value_near_customer_baseline_is_not_corrected(spark, tmp_path):
    readings = [
        {"reading_id": i, "checkup_id": 1, "ldl_cholesterol": ldl}
        for i, ldl in enumerate([46, 36.2, 4.6])
    ]
    checkups = [{"checkup_id": 1, "customer_id": 1}]
    data_dir = write_tables(
        tmp_path, medical_checkups=checkups, cholesterol_readings=readings
    )
    assert jobs.unit_slip_repairs(spark, data_dir).select(
        "reading_id", "proposed_value"
    ).collect() == [(2, 46)]


def test_master_record_uses_latest_valid_value_for_each_field(spark, tmp_path):
    # Synthetic registrations for one person, linked first by email and then by name and birth date.
    identity = {
        "first_name": "Ana",
        "last_name": "Lee",
        "date_of_birth": date(1980, 5, 1),
    }
    registrations = [
        {
            "email": "ana@x.example",
            "last_name": "Quist",
            "date_of_birth": date(1900, 1, 1),
            "gender": "f",
        },
        {**identity, "email": " ANA@x.example", "gender": "Female"},
        {**identity, "email": "none"},
    ]
    rows = [
        {"customer_id": customer_id, "created_at": datetime(year, 1, 1), **fields}
        for customer_id, (year, fields) in enumerate(
            zip((2024, 2019, 2021), registrations)
        )
    ]
    assert jobs.master_customer_records(
        spark, write_tables(tmp_path, customers=rows)
    ).collect() == [
        (
            0,
            3,
            datetime(2019, 1, 1),
            "Ana",
            "Quist",
            "ana@x.example",
            date(1980, 5, 1),
            "Female",
        )
    ]
