"""Customer dimension: demographics, engagement and lifetime risk flags."""

from collections.abc import Iterable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import body_mass, demographics, risk
from vitalake.functions.numeric import exact_mean, round2
from vitalake.operators.frames import alias_columns, union_all
from vitalake.plans.staging import stage_checkups, stage_customers, staged_column
from vitalake.plans.visits import customer_checkups
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    ReadingTable,
    Tables,
)

DIMENSION = "dim_customers"

# Source table -> lifetime flag -> (staged column, values that set the flag).
_FLAG_CONDITIONS = {
    PRESSURE: {
        "has_hypertension_risk": ("bp_risk_level", ["High", "Critical"]),
        "has_high_cardiovascular_risk": (
            "overall_cardiovascular_risk",
            ["High", "Critical"],
        ),
    },
    GLUCOSE: {
        "has_diabetes_indicators": ("indicates_diabetes", [True]),
        "has_prediabetes_indicators": ("indicates_prediabetes", [True]),
    },
    LIPIDS: {
        "has_high_cholesterol_risk": (
            "cardiovascular_risk_level",
            ["High", "Very High"],
        ),
    },
}
_CHECKUP_FLAG = "has_high_health_risk"
_DEMOGRAPHICS = (
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "gender",
    "age_years",
    "age_group",
)

READING_FLAGS = tuple(flag for flags in _FLAG_CONDITIONS.values() for flag in flags)
RISK_FLAGS = (_CHECKUP_FLAG, *READING_FLAGS)
FLAGS_BY_TABLE = {table: tuple(flags) for table, flags in _FLAG_CONDITIONS.items()}
FLAGGED_READING_TABLES = tuple(_FLAG_CONDITIONS)
DIMENSION_INPUTS = (CUSTOMERS, CHECKUPS, *FLAGGED_READING_TABLES)


def checkup_metrics(raw: Tables, as_of: date) -> DataFrame:
    """Return each customer's checkup count and date range, engagement status and average BMI."""
    history = (
        customer_checkups(raw, "bmi").groupBy("customer_id").agg(*_checkup_aggregates())
    )
    metrics = _metric_columns(as_of)
    return (
        raw[CUSTOMERS.name]
        .join(history, "customer_id", "left")
        .select(
            "customer_id",
            metrics["total_checkups"],
            "first_checkup_date",
            "latest_checkup_date",
            metrics["days_as_patient"],
            metrics["engagement_status"],
            metrics["avg_bmi"],
            metrics["avg_bmi_category"],
        )
    )


def customer_dimension(raw: Tables, as_of: date) -> DataFrame:
    """Build the dimension with one row per customer, including customers without checkups."""
    flags = union_all(
        raised_flags(table, raw[table.name]) for table in FLAGGED_READING_TABLES
    )
    return build_dimension(raw[CUSTOMERS.name], raw[CHECKUPS.name], flags, as_of)


def reading_flags(
    table: ReadingTable, readings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the checkup ID, lifetime flags and ``extra_columns`` for each complete reading."""
    return readings.where(table.is_complete).select(
        "checkup_id", *_flag_columns(table), *extra_columns
    )


def raised_flags(
    table: ReadingTable, readings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Filter ``reading_flags`` to the readings with at least one flag set."""
    return reading_flags(table, readings, *extra_columns).where(
        " OR ".join(FLAGS_BY_TABLE[table])
    )


def checkups_with_flags(raw: Tables) -> DataFrame:
    """Return every usable checkup with its ``RISK_FLAGS``. A flag is null if its panel was not taken."""
    flags = union_all(
        reading_flags(table, raw[table.name]) for table in FLAGGED_READING_TABLES
    )
    return _with_flags(raw[CHECKUPS.name], flags)


def build_dimension(
    customers: DataFrame,
    checkups: DataFrame,
    flags: DataFrame,
    as_of: date,
    *snapshot_keys: str,
) -> DataFrame:
    """Build dimension rows from raw ``customers``, their raw ``checkups`` and all ``raised_flags``.

    Readings are aggregated to one row per flagged checkup before the single join to checkups, and checkups to
    one row per customer before the single join to customers. This avoids join fan-out. Both steps use map-side
    partial aggregation, so hot checkup or customer keys cannot skew the joins.

    If the inputs contain multiple snapshots, pass the columns that identify a snapshot as ``snapshot_keys``.
    """
    customer_keys = ["customer_id", *snapshot_keys]
    history = (
        _with_flags(checkups, flags, *snapshot_keys)
        .groupBy(customer_keys)
        .agg(*_checkup_aggregates(), *any_flag_aggregates(RISK_FLAGS))
    )
    flag_count = F.expr(" + ".join(RISK_FLAGS))
    metrics = _metric_columns(as_of)
    return (
        stage_customers(customers, as_of, *customer_keys, *_DEMOGRAPHICS, "created_at")
        .join(history, customer_keys, "left")
        .withColumns({flag: F.expr(f"if({flag}, 1, 0)") for flag in RISK_FLAGS})
        .select(
            *customer_keys,
            *_DEMOGRAPHICS,
            metrics["total_checkups"],
            "latest_checkup_date",
            "first_checkup_date",
            metrics["engagement_status"],
            metrics["avg_bmi"],
            metrics["avg_bmi_category"],
            *RISK_FLAGS,
            flag_count.alias("total_risk_flags"),
            risk.lifetime_risk_category(flag_count).alias("overall_risk_category"),
            metrics["days_as_patient"],
            F.col("created_at").alias("customer_created_at"),
        )
    )


def any_flag_aggregates(flags: Iterable[str]) -> list[Column]:
    """Return a ``bool_or`` aggregate for each flag, aliased to the flag's name."""
    return [F.bool_or(flag).alias(flag) for flag in flags]


def _with_flags(
    checkups: DataFrame, flags: DataFrame, *snapshot_keys: str
) -> DataFrame:
    checkup_keys = ["checkup_id", *snapshot_keys]
    return (
        stage_checkups(
            checkups,
            *checkup_keys,
            "customer_id",
            "checkup_date",
            "bmi",
            "health_risk_level",
        )
        .withColumn(_CHECKUP_FLAG, F.col("health_risk_level") == "High")
        .join(
            flags.groupBy(checkup_keys).agg(*any_flag_aggregates(READING_FLAGS)),
            checkup_keys,
            "left",
        )
    )


@cache
def _flag_columns(table: ReadingTable) -> list[Column]:
    conditions = _FLAG_CONDITIONS[table].items()
    return alias_columns(
        {
            flag: staged_column(table, column).isin(values)
            for flag, (column, values) in conditions
        }
    )


@cache
def _checkup_aggregates() -> list[Column]:
    return alias_columns(
        {
            "checkups": F.count("*"),
            "first_checkup_date": F.min("checkup_date"),
            "latest_checkup_date": F.max("checkup_date"),
            "mean_bmi": exact_mean(F.col("bmi")),
        }
    )


@cache
def _metric_columns(as_of: date) -> dict[str, Column]:
    first_date = F.col("first_checkup_date")
    latest_date = F.col("latest_checkup_date")
    mean_bmi = F.col("mean_bmi")
    metrics = {
        "total_checkups": F.zeroifnull("checkups"),
        "days_as_patient": demographics.days_as_patient(first_date, latest_date),
        "engagement_status": demographics.engagement_status(latest_date, F.lit(as_of)),
        "avg_bmi": F.zeroifnull(round2(mean_bmi)),
        "avg_bmi_category": body_mass.average_bmi_category(mean_bmi),
    }
    return dict(zip(metrics, alias_columns(metrics)))
