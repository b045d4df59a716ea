"""Hand-calculated boundary cases for the clinical rules, including counterintuitive results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tests.made_up import make_df
from vitalake.functions import glucose, pressure, sodium
from vitalake.functions.numeric import round2
from vitalake.functions.rules import Rule, below, within
from vitalake.functions.text import normalize
from vitalake.plans.staging import stage
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    REPORTING_DATE,
    SODIUM,
)


def assert_staged_values(
    spark, table, input_cols: str, output_cols: str, cases: dict
) -> None:
    """Assert that staging produces the expected values for each case.

    ``cases`` maps raw ``input_cols`` values to expected ``output_cols`` values, or to None if the row is dropped.
    """
    rows = [
        {table.key: row_id, **dict(zip(input_cols.split(), case))}
        for row_id, case in enumerate(cases)
    ]
    staged_df = stage(table, make_df(spark, table.name, rows), REPORTING_DATE).select(
        table.key, *output_cols.split()
    )
    actual = {
        row_id: tuple(
            float(value) if isinstance(value, Decimal) else value for value in values
        )
        for row_id, *values in staged_df.collect()
    }
    assert {case: actual.get(row_id) for row_id, case in enumerate(cases)} == cases


def test_age_uses_birth_year_only(spark):
    cases = {
        (date(2006, 12, 31),): (18, "Young Adult"),
        (date(2007, 1, 1),): (17, "Minor"),
        (date(1959, 12, 31),): (65, "Senior"),
        (date(2030, 1, 1),): (-6, "Minor"),
        (None,): (None, "Unknown"),
    }
    assert_staged_values(
        spark, CUSTOMERS, "date_of_birth", "age_years age_group", cases
    )


def test_bmi_categories_use_unrounded_value_and_have_gaps(spark):
    cases = {
        (200, 73.96): (18.49, "Underweight", "High"),
        (200, 74): (18.5, "Normal weight", "Low"),
        (200, 99.61): (24.9, "Unknown", "Unknown"),
        (200, 100): (25, "Overweight", "Moderate"),
        (200, 120): (30, "Obesity Class I", "High"),
        (200, 139.8): (34.95, "Unknown", "High"),
        (200, 140): (35, "Obesity Class II", "High"),
        (200, 160): (40, "Obesity Class III", "High"),
        (200, 0): None,
        (None, 80): None,
    }
    assert_staged_values(
        spark,
        CHECKUPS,
        "height_cm weight_kg",
        "bmi bmi_category health_risk_level",
        cases,
    )


def test_height_in_metres_raises_arithmetic_exception(spark):
    with pytest.raises(ArithmeticException):
        assert_staged_values(
            spark, CHECKUPS, "height_cm weight_kg", "bmi", {(1.8, 80): None}
        )


def test_less_severe_pressure_determines_bp_category_but_not_overall_risk(spark):
    cases = {
        (119, 79, 60): ("Normal", "Low", "Normal", "Low", False),
        (120, 79, 100): ("Elevated", "Low-Moderate", "Normal", "Low-Moderate", False),
        (119, 80, 59): (
            "High Blood Pressure Stage 1",
            "Moderate",
            "Bradycardia",
            "Moderate",
            False,
        ),
        (140, 90, 101): (
            "High Blood Pressure Stage 2",
            "High",
            "Tachycardia",
            "High",
            False,
        ),
        (185, 85, 70): (
            "High Blood Pressure Stage 1",
            "Moderate",
            "Normal",
            "Critical",
            False,
        ),
        (180, 120, 70): (
            "Hypertensive Crisis",
            "Critical",
            "Normal",
            "Critical",
            False,
        ),
        (110, 70, 121): ("Normal", "Low", "Tachycardia", "Critical", False),
        (75, 75, 70): ("Normal", "Low", "Normal", "Low", True),
        (120, 80, None): None,
    }
    output_cols = "bp_category bp_risk_level heart_rate_category overall_cardiovascular_risk data_quality_flag"
    assert_staged_values(
        spark,
        PRESSURE,
        "systolic_pressure diastolic_pressure heart_rate",
        output_cols,
        cases,
    )


def test_glucose_classification_depends_on_measurement_type(spark):
    cases = {
        ("fasting", 99): ("Normal", "Normal", True, False, False, False),
        ("fasting", 99.5): ("Unknown", "Unknown", False, False, False, False),
        ("fasting", 100): ("Prediabetes", "Moderate", False, False, True, False),
        ("fasting", 450): ("Diabetes", "High", False, True, False, False),
        ("fasting", 54): ("Hypoglycemia", "Low", False, False, False, False),
        ("random", 50): ("Hypoglycemia", "Critical Low", True, False, False, False),
        ("post_meal", 150): ("Elevated", "Moderate", False, False, False, False),
        ("post_meal", 200): ("High", "High", False, False, False, False),
        ("oral_glucose_tolerance", 199): (
            "Prediabetes",
            "Moderate",
            False,
            False,
            True,
            False,
        ),
        ("bedtime", 450): ("Unknown", "Critical High", False, False, False, True),
        (None, 100): None,
    }
    output_cols = "glucose_category glucose_risk_level is_normal_range indicates_diabetes indicates_prediabetes data_quality_flag"
    assert_staged_values(
        spark, GLUCOSE, "measurement_type glucose_level", output_cols, cases
    )


def test_rules_evaluate_raw_codes_before_normalization(spark):
    cases = {(" Fasting ", 130): ("fasting", "Unknown", True)}
    output_cols = "measurement_type glucose_category data_quality_flag"
    assert_staged_values(
        spark, GLUCOSE, "measurement_type glucose_level", output_cols, cases
    )
    cases = {(" Standard ", 140): ("Standard", True), (None, 140): ("Standard", False)}
    assert_staged_values(
        spark, SODIUM, "test_type sodium_level", "test_type data_quality_flag", cases
    )


def test_lipid_risk_is_at_least_moderate_unless_panel_is_optimal(spark):
    cases = {
        (180, 90, 60, 100): ("Low", 3, "Low Risk", "Continue Current Approach", False),
        (180, 90, 55, 100): ("Moderate", 3.27, "Low Risk", "Monitor", False),
        (240, 160, 39, 200): (
            "High",
            6.15,
            "High Risk",
            "Consider Statin + Lifestyle",
            False,
        ),
        (239.5, 129.5, 59.5, 199.5): (
            "Moderate",
            4.03,
            "Moderate Risk",
            "Monitor",
            False,
        ),
        (200, 190, 40, 100): (
            "Very High",
            5,
            "Moderate Risk",
            "Statin Recommended",
            True,
        ),
        (200, 100, 0, 100): ("Moderate", None, "Unknown", "Monitor", True),
        (41, 130, 40, 100): ("Moderate", 1.02, "Low Risk", "Lifestyle Changes", True),
        (200, None, 50, 100): None,
    }
    output_cols = "cardiovascular_risk_level total_hdl_ratio ratio_risk_category treatment_recommendation data_quality_flag"
    assert_staged_values(spark, LIPIDS, " ".join(LIPIDS.measures), output_cols, cases)


def test_sodium_severity_classification(spark):
    cases = {
        (119,): (
            "Severe Hyponatremia",
            "Critical",
            16,
            "Immediate Emergency Care",
            None,
        ),
        (125,): (
            "Mild-Moderate Hyponatremia",
            "Moderate",
            10,
            "Prompt Medical Evaluation",
            None,
        ),
        (134.5,): ("Unknown", "Low", 0.5, "Medical Review Recommended", None),
        (135,): ("Normal", "Low", 0, "Routine Monitoring", 0),
        (145,): ("Normal", "Low", 0, "Routine Monitoring", 100),
        (160,): (
            "Mild-Moderate Hypernatremia",
            "Moderate",
            15,
            "Medical Evaluation Recommended",
            None,
        ),
        (170,): ("Severe Hypernatremia", "High", 25, "Urgent Medical Attention", None),
    }
    output_cols = "severity_category clinical_risk_level deviation_from_normal treatment_urgency normal_range_percentile"
    assert_staged_values(spark, SODIUM, "sodium_level", output_cols, cases)


def test_null_inputs_produce_unknown_labels_and_false_indicators(spark):
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    actual_df = spark.range(1).select(
        pressure.bp_category(null_int, null_int),
        pressure.cardiovascular_risk(null_int, null_int, null_int),
        glucose.indicates_diabetes(null_int, null_str),
        sodium.is_suspect(null_int, null_str),
        sodium.deviation_from_normal(null_int),
    )
    assert tuple(actual_df.first()) == ("Unknown", "Unknown", False, False, None)


def test_round2_uses_binary_value_and_rounds_half_away_from_zero(spark):
    values = [41 / 40, 0.125, -0.125, 0.005, 0.004999999999999999, 0.0]
    assert list(
        spark.range(1).select(*(round2(F.lit(value)) for value in values)).first()
    ) == [1.02, 0.13, -0.13, 0.01, 0.0, 0.0]


def test_normalize_preserves_tabs_and_lowercases_per_character(spark):
    cases = {
        "\N{IDEOGRAPHIC SPACE} É\N{NO-BREAK SPACE}": "é",
        "\tA\n": "\ta\n",
        "İΟΣ": "iοσ",
        " ": "",
    }
    assert list(
        spark.range(1).select(*(normalize(F.lit(text)) for text in cases)).first()
    ) == list(cases.values())


def test_rule_labels_are_deduplicated():
    assert Rule((below(1), "a"), (within(1, 2), "b"), (below(9), "a")).labels == (
        "a",
        "b",
        "Unknown",
    )
