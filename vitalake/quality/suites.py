"""Data quality check suites for each layer.

Downstream layers can fail where the raw layer passes: normalized emails may collide, dropping a checkup orphans
its readings, and a customer without a glucose reading has no diabetes indicators.
"""

from collections.abc import Mapping, Sequence

from vitalake.functions import (
    body_mass,
    demographics,
    glucose,
    lipids,
    pressure,
    risk,
    sodium,
)
from vitalake.plans.customers import DIMENSION, RISK_FLAGS
from vitalake.plans.risk_profile import RISK_PROFILE
from vitalake.plans.staging import view_name
from vitalake.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    MEASURES,
    PRESSURE,
    SODIUM,
    SOURCE_TABLES,
    SourceTable,
)

OPTIONAL_RAW_COLUMNS = (
    "created_at",
    "updated_at",
    "notes",
    "checkup_type",
    "fasting_hours",
    "test_type",
)

# Inclusive (min, max) bounds for model columns.
VALID_RANGES = {
    "age_years": (0, 150),
    "height_cm": (50, 250),
    "weight_kg": (10, 500),
    "bmi": (10, 80),
    "systolic_pressure": (60, 300),
    "diastolic_pressure": (30, 200),
    "heart_rate": (30, 220),
    "glucose_level": (20, 600),
    "total_cholesterol": (50, 600),
    "ldl_cholesterol": (10, 400),
    "hdl_cholesterol": (10, 150),
    "triglycerides": (30, 2000),
    "total_hdl_ratio": (1, 15),
    "sodium_level": (100, 200),
    "total_checkups": (0, 1000),
    "avg_bmi": (0, 80),
    "total_risk_flags": (0, 6),
    "days_as_patient": (0, 36500),
    "composite_risk_score": (0, 3),
}

_PII_COLUMNS = ("first_name", "last_name", "email", "date_of_birth")


def _build_optional_column_checks(
    table: str, labelled: Mapping[str, tuple] | None = None, ranged: Sequence[str] = ()
) -> list[Check]:
    """Build accepted-values checks for ``labelled`` columns and range checks for ``ranged`` ones, allowing nulls."""
    return [
        *(
            AcceptedValues(table, column, labels)
            for column, labels in (labelled or {}).items()
        ),
        *(Between(table, column, *VALID_RANGES[column]) for column in ranged),
    ]


def _build_required_column_checks(
    table: str,
    *columns: str,
    labelled: Mapping[str, tuple] | None = None,
    ranged: Sequence[str] = ()
) -> list[Check]:
    """Build not-null checks for all given columns, plus the checks from ``_build_optional_column_checks``."""
    not_null_checks = [
        NotNull(table, column) for column in (*columns, *(labelled or {}), *ranged)
    ]
    return not_null_checks + _build_optional_column_checks(table, labelled, ranged)


def _build_raw_table_checks(table: SourceTable) -> list[Check]:
    checks = _build_required_column_checks(
        table.name,
        *(column for column in table.columns if column not in OPTIONAL_RAW_COLUMNS),
    )
    checks.append(Unique(table.name, table.key))
    if table.parent:
        checks.append(
            Relationship(
                table.name, table.parent.key, table.parent.name, table.parent.key
            )
        )
    return checks


def _build_staging_key_checks(table: SourceTable) -> list[Check]:
    view, parent = view_name(table), table.parent
    checks = [NotNull(view, table.key), Unique(view, table.key)]
    if parent:
        checks += [
            NotNull(view, parent.key),
            Relationship(view, parent.key, view_name(parent), parent.key),
        ]
    return checks


RAW_CHECKS = (
    *(
        check
        for table in SOURCE_TABLES.values()
        for check in _build_raw_table_checks(table)
    ),
    Unique(CUSTOMERS.name, "email"),
    AcceptedValues(CUSTOMERS.name, "gender", demographics.GENDERS),
    AcceptedValues(GLUCOSE.name, "measurement_type", glucose.MEASUREMENT_TYPES),
)

STAGING_CHECKS = (
    *(
        check
        for table in SOURCE_TABLES.values()
        for check in _build_staging_key_checks(table)
    ),
    Unique(view_name(CUSTOMERS), "email"),
    *_build_required_column_checks(
        view_name(CUSTOMERS),
        *_PII_COLUMNS,
        labelled={
            "gender": demographics.GENDERS,
            "age_group": demographics.age_group.labels,
        },
        ranged=["age_years"],
    ),
    *_build_required_column_checks(
        view_name(CHECKUPS),
        labelled={
            "bmi_category": body_mass.bmi_category.labels,
            "health_risk_level": body_mass.health_risk_level.labels,
        },
        ranged=["bmi", "height_cm", "weight_kg"],
    ),
    *_build_required_column_checks(
        view_name(PRESSURE),
        "data_quality_flag",
        labelled={
            "bp_category": pressure.bp_category.labels,
            "bp_risk_level": pressure.bp_risk_level.labels,
            "heart_rate_category": pressure.heart_rate_category.labels,
            "overall_cardiovascular_risk": pressure.cardiovascular_risk.labels,
        },
    ),
    *_build_required_column_checks(
        view_name(GLUCOSE),
        "is_normal_range",
        "indicates_diabetes",
        "indicates_prediabetes",
        labelled={
            "measurement_type": glucose.MEASUREMENT_TYPES,
            "glucose_category": glucose.glucose_category.labels,
            "glucose_risk_level": glucose.glucose_risk_level.labels,
        },
    ),
    *_build_required_column_checks(
        view_name(LIPIDS),
        labelled={
            "total_cholesterol_category": lipids.total_category.labels,
            "ldl_cholesterol_category": lipids.ldl_category.labels,
            "hdl_cholesterol_category": lipids.hdl_category.labels,
            "triglycerides_category": lipids.triglycerides_category.labels,
            "cardiovascular_risk_level": lipids.cardiovascular_risk.labels,
            "treatment_recommendation": lipids.treatment_recommendation.labels,
        },
    ),
    *_build_optional_column_checks(view_name(LIPIDS), ranged=["total_hdl_ratio"]),
    *_build_required_column_checks(
        view_name(SODIUM),
        "is_normal_range",
        "treatment_urgency",
        labelled={
            "sodium_category": sodium.sodium_category.labels,
            "severity_category": sodium.severity_category.labels,
            "clinical_risk_level": sodium.sodium_risk_level.labels,
        },
        ranged=["sodium_level"],
    ),
)

DIMENSION_CHECKS = (
    Unique(DIMENSION, "customer_id"),
    Unique(DIMENSION, "email"),
    *_build_required_column_checks(
        DIMENSION,
        "customer_id",
        *_PII_COLUMNS,
        "gender",
        "customer_created_at",
        labelled={
            "age_group": demographics.age_group.labels,
            "engagement_status": demographics.engagement_status.labels,
            "overall_risk_category": risk.lifetime_risk_category.labels,
            **dict.fromkeys(RISK_FLAGS, (0, 1)),
        },
        ranged=["age_years", "total_checkups", "total_risk_flags"],
    ),
    *_build_optional_column_checks(
        DIMENSION,
        labelled={"avg_bmi_category": body_mass.average_bmi_category.labels},
        ranged=["avg_bmi", "days_as_patient"],
    ),
)

RISK_PROFILE_CHECKS = (
    Unique(RISK_PROFILE, "customer_id"),
    Relationship(RISK_PROFILE, "customer_id", DIMENSION, "customer_id"),
    *_build_required_column_checks(
        RISK_PROFILE,
        "customer_id",
        "age_years",
        "gender",
        "indicates_diabetes",
        "indicates_prediabetes",
        labelled={
            "overall_risk_category": risk.risk_category.labels,
            "primary_clinical_recommendation": risk.primary_recommendation.labels,
            "care_priority": risk.care_priority.labels,
        },
        ranged=["composite_risk_score"],
    ),
    *_build_optional_column_checks(
        RISK_PROFILE,
        labelled={
            "bmi_category": body_mass.bmi_category.labels,
            "bp_category": pressure.bp_category.labels,
            "glucose_measurement_type": glucose.MEASUREMENT_TYPES,
            "glucose_category": glucose.glucose_category.labels,
            "sodium_category": sodium.sodium_category.labels,
            "treatment_recommendation": lipids.treatment_recommendation.labels,
        },
        ranged=["bmi", *MEASURES, "total_hdl_ratio"],
    ),
)

MART_CHECKS = DIMENSION_CHECKS + RISK_PROFILE_CHECKS
ALL_CHECKS = RAW_CHECKS + STAGING_CHECKS + MART_CHECKS
