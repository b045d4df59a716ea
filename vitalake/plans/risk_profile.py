"""Risk mart: risk scores and care priority derived from each customer's latest measurements."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import risk
from vitalake.plans.latest import with_latest_values
from vitalake.plans.staging import stage_customers, staged_column
from vitalake.plans.visits import customer_checkups
from vitalake.tables import (
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    SODIUM,
    ReadingTable,
    Tables,
)

RISK_PROFILE = "clinical_risk_profile"
COMPOSITE_SCORE = "composite_risk_score"

BMI_SCORE = "bmi_risk_score"
READING_SCORES = {
    PRESSURE: "bp_risk_score",
    GLUCOSE: "glucose_risk_score",
    LIPIDS: "cholesterol_risk_score",
    SODIUM: "sodium_risk_score",
}
SCORES = (BMI_SCORE, *READING_SCORES.values())

# The risk level column for each score, as named in the risk profile and in the staging models.
_PROFILE_LEVEL_COLUMNS = (
    "bmi_health_risk",
    "bp_risk_level",
    "glucose_risk_level",
    "cholesterol_cardiovascular_risk",
    "sodium_risk_level",
)
_STAGED_LEVEL_COLUMNS = {
    PRESSURE: "bp_risk_level",
    GLUCOSE: "glucose_risk_level",
    LIPIDS: "cardiovascular_risk_level",
    SODIUM: "clinical_risk_level",
}


def risk_profile(raw: Tables, as_of: date, *customer_columns: str) -> DataFrame:
    """Build one risk profile row per customer. Pass extra staged ``customer_columns`` to avoid a later join."""
    customers = stage_customers(
        raw[CUSTOMERS.name],
        as_of,
        "customer_id",
        "age_years",
        "gender",
        *customer_columns,
    )
    return (
        with_latest_values(raw, customers)
        .withColumns(_risk_score_columns())
        .withColumns(_risk_summary_columns())
    )


@cache
def _risk_score_columns() -> dict[str, Column]:
    return {
        score: risk.risk_points(F.col(level))
        for score, level in zip(SCORES, _PROFILE_LEVEL_COLUMNS, strict=True)
    }


@cache
def _risk_summary_columns() -> dict[str, Column]:
    profile = {
        name: F.col(name)
        for name in (*SCORES, "indicates_diabetes", "indicates_prediabetes")
    }
    composite = risk.composite_score(profile)
    return {
        COMPOSITE_SCORE: composite,
        "overall_risk_category": risk.risk_category(composite),
        "primary_clinical_recommendation": risk.primary_recommendation(profile),
        "care_priority": risk.care_priority(composite),
    }


def scored_checkups(raw: Tables) -> DataFrame:
    """Prepare customer checkups for ``latest_entries``, with risk points as the only payload."""
    points = risk.risk_points(F.col("health_risk_level")).alias("points")
    entry = F.struct("checkup_id", points).alias(BMI_SCORE)
    return customer_checkups(raw, "health_risk_level").select(
        "checkup_id", "customer_id", "checkup_date", entry
    )


def scored_readings(
    table: ReadingTable, readings: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Prepare complete readings for ``latest_entries``, with risk points as the only payload."""
    return readings.where(table.is_complete).select(
        "checkup_id", _scored_entry(table), *extra_columns
    )


@cache
def _scored_entry(table: ReadingTable) -> Column:
    points = risk.risk_points(staged_column(table, _STAGED_LEVEL_COLUMNS[table])).alias(
        "points"
    )
    return F.struct("reading_id", points).alias(READING_SCORES[table])


def get_risk_points(entry_column: str) -> Column:
    """Return the risk points from a ``latest_entries`` output column, or 0 if the customer has no such entry."""
    return F.zeroifnull(f"{entry_column}.entry.points")
