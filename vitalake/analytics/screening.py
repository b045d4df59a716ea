"""Screening reports for overdue retests and metabolic syndrome."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.glucose import FASTING, NON_FASTING
from vitalake.plans.customers import FLAGS_BY_TABLE, checkups_with_flags
from vitalake.plans.latest import with_latest_values
from vitalake.plans.visits import filter_known_customers
from vitalake.quality.suites import VALID_RANGES
from vitalake.tables import CUSTOMERS, GLUCOSE, LIPIDS, PRESSURE, ReadingTable, Tables

# Maximum retest interval in months for each panel, keyed by the lifetime flag that requires the retest.
RETEST_MONTHS = {
    PRESSURE: {
        "has_hypertension_risk": 6,
        "has_high_cardiovascular_risk": 6,
        "has_diabetes_indicators": 12,
    },
    GLUCOSE: {"has_diabetes_indicators": 6, "has_prediabetes_indicators": 12},
    LIPIDS: {"has_high_cholesterol_risk": 12, "has_diabetes_indicators": 12},
}

CRITERIA_NEEDED = 3


def find_overdue_tests(raw: Tables, as_of: date) -> DataFrame:
    """Return one row per customer and overdue panel, based on the retests their lifetime flags require.

    ``last_tested`` is the date of the latest checkup with a complete reading for the panel. Both it and
    ``days_overdue`` are null if no dated checkup has such a reading.
    """
    schedules = F.array(*map(_retest_schedule, RETEST_MONTHS)).alias("schedules")
    return (
        filter_known_customers(
            raw, checkups_with_flags(raw).groupBy("customer_id").agg(schedules)
        )
        .select("customer_id", F.inline("schedules"))
        .withColumn(
            "days_overdue",
            F.datediff(F.lit(as_of), F.add_months("last_tested", "retest_months")),
        )
        .where(
            "retest_months IS NOT NULL AND (last_tested IS NULL OR days_overdue > 0)"
        )
    )


def _retest_schedule(table: ReadingTable) -> Column:
    """Build an aggregate expression for a customer's retest interval and last test date for one panel."""
    intervals = F.array(
        *(
            F.when(F.bool_or(flag), months)
            for flag, months in RETEST_MONTHS[table].items()
        )
    )
    has_reading = F.isnotnull(FLAGS_BY_TABLE[table][0])
    return F.struct(
        F.lit(table.panel).alias("panel"),
        F.array_min(intervals).alias("retest_months"),
        F.max(F.when(has_reading, F.to_date("checkup_date"))).alias("last_tested"),
    )


def screen_metabolic_syndrome(raw: Tables) -> DataFrame:
    """Evaluate each customer's latest measurements against the five harmonized criteria (Alberti et al., 2009).

    BMI >= 30 is a proxy for waist circumference, which is not measured. Unlike the risk score, this does not treat
    missing or invalid values as healthy: their criterion is null, as is any criterion whose result depends on an
    unknown gender or test type. The verdict is 'undetermined' if the null criteria could change it.
    """
    test_type_col = "glucose_measurement_type"
    is_fasting = f"CASE WHEN {test_type_col} = '{FASTING}' THEN true WHEN {test_type_col} IN {NON_FASTING} THEN false END"
    is_female = "CASE gender WHEN 'Female' THEN true WHEN 'Male' THEN false END"
    criteria = {
        "is_obese": "bmi >= 30",
        "has_raised_triglycerides": "triglycerides >= 150",
        "has_low_hdl": f"hdl_cholesterol < 40 OR hdl_cholesterol < 50 AND {is_female}",
        "has_raised_pressure": "systolic_pressure >= 130 OR diastolic_pressure >= 85",
        "has_raised_glucose": f"glucose_level >= 140 OR glucose_level >= 100 AND {is_fasting}",
    }
    measure_cols = [
        "bmi",
        "triglycerides",
        "hdl_cholesterol",
        "systolic_pressure",
        "diastolic_pressure",
        "glucose_level",
    ]
    verdict = (
        F.when(F.col("criteria_met") >= CRITERIA_NEEDED, "present")
        .when(
            F.col("criteria_met") + F.col("criteria_unknown") < CRITERIA_NEEDED,
            "absent",
        )
        .otherwise("undetermined")
    )
    return (
        with_latest_values(
            raw,
            raw[CUSTOMERS.name].select("customer_id", "gender"),
            *measure_cols,
            "glucose_measurement_type",
        )
        .withColumns(
            {
                name: F.when(F.col(name).between(*VALID_RANGES[name]), F.col(name))
                for name in measure_cols
            }
        )
        .selectExpr(
            "customer_id",
            *(f"{criterion} AS {name}" for name, criterion in criteria.items()),
        )
        .withColumn(
            "criteria_met",
            F.expr(" + ".join(f"int({name} IS true)" for name in criteria)),
        )
        .withColumn(
            "criteria_unknown",
            F.expr(" + ".join(f"int({name} IS NULL)" for name in criteria)),
        )
        .withColumn("verdict", verdict)
    )
