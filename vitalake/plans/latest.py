"""Select the latest checkup and the latest reading of each type per customer.

Records are ordered by checkup date, with nulls treated as oldest and ties broken by the highest ID.
Measurement time is ignored. Each type is selected independently, so a customer's row may combine values
from up to five checkups.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all
from vitalake.operators.keyed import latest_per_key
from vitalake.plans.staging import (
    IS_USABLE_CHECKUP,
    stage_checkups,
    stage_readings,
    staged_field,
    staged_column_names,
)
from vitalake.plans.visits import customer_checkups
from vitalake.tables import (
    CHECKUPS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    READING_TABLES,
    SODIUM,
    ReadingTable,
    SourceTable,
    Tables,
)

# Output column -> (source table, staged column).
_SOURCE_COLUMNS = {
    "latest_checkup_date": (CHECKUPS, "checkup_date"),
    "bmi": (CHECKUPS, "bmi"),
    "bmi_category": (CHECKUPS, "bmi_category"),
    "systolic_pressure": (PRESSURE, "systolic_pressure"),
    "diastolic_pressure": (PRESSURE, "diastolic_pressure"),
    "heart_rate": (PRESSURE, "heart_rate"),
    "bp_category": (PRESSURE, "bp_category"),
    "glucose_level": (GLUCOSE, "glucose_level"),
    "glucose_measurement_type": (GLUCOSE, "measurement_type"),
    "glucose_category": (GLUCOSE, "glucose_category"),
    "total_cholesterol": (LIPIDS, "total_cholesterol"),
    "ldl_cholesterol": (LIPIDS, "ldl_cholesterol"),
    "hdl_cholesterol": (LIPIDS, "hdl_cholesterol"),
    "triglycerides": (LIPIDS, "triglycerides"),
    "total_hdl_ratio": (LIPIDS, "total_hdl_ratio"),
    "sodium_level": (SODIUM, "sodium_level"),
    "sodium_category": (SODIUM, "sodium_category"),
    "bmi_health_risk": (CHECKUPS, "health_risk_level"),
    "bp_risk_level": (PRESSURE, "bp_risk_level"),
    "glucose_risk_level": (GLUCOSE, "glucose_risk_level"),
    "cholesterol_cardiovascular_risk": (LIPIDS, "cardiovascular_risk_level"),
    "sodium_risk_level": (SODIUM, "clinical_risk_level"),
    "indicates_diabetes": (GLUCOSE, "indicates_diabetes"),
    "indicates_prediabetes": (GLUCOSE, "indicates_prediabetes"),
    "treatment_recommendation": (LIPIDS, "treatment_recommendation"),
}


def latest_checkups(raw: Tables) -> DataFrame:
    """Return the latest staged checkup for each customer ID."""
    usable = raw[CHECKUPS.name].where(
        f"{IS_USABLE_CHECKUP} AND customer_id IS NOT NULL"
    )
    return stage_checkups(
        latest_per_key(usable, ["customer_id"], "checkup_date", "checkup_id")
    )


def latest_readings(raw: Tables, table: ReadingTable) -> DataFrame:
    """Return the latest staged reading from ``table`` for each customer ID, with its checkup date."""
    per_checkup = latest_per_key(
        raw[table.name].where(table.is_complete), ["checkup_id"], "reading_id"
    )
    dated_readings = per_checkup.join(customer_checkups(raw), "checkup_id")
    latest = latest_per_key(
        dated_readings, ["customer_id"], "checkup_date", "reading_id"
    )
    return stage_readings(
        table, latest, "customer_id", "checkup_date", *staged_column_names(table)
    )


def latest_entries(
    checkups: DataFrame,
    entries: DataFrame,
    per: Sequence[str] = ("customer_id",),
    how: str = "left",
) -> DataFrame:
    """Select the latest entry of several types at once, using two aggregations and one join.

    ``entries`` has ``checkup_id`` and one struct column per type. Each struct has the reading ID as its first
    field and is null in rows of other types. ``checkups`` has ``checkup_id``, ``checkup_date``, the grouping
    keys in ``per`` and any checkup-level struct columns. The result has one row per group, with each struct
    column wrapped as ``struct(checkup_date, entry)``, or null if the group has no entry of that type.

    Both aggregations use map-side partial aggregation, so a hot checkup or customer key is reduced
    to one row per task before the shuffle.
    """
    dated_entries = _dated_entries(checkups, entries, per, how)
    return dated_entries.groupBy(*per).agg(
        *(
            F.max(column).alias(column)
            for column in dated_entries.columns
            if column not in per
        )
    )


def with_latest_values(raw: Tables, customers: DataFrame, *columns: str) -> DataFrame:
    """Add the latest measurements to ``customers``, limited to ``columns`` if given.

    Uses the same approach as ``latest_entries``. Only raw values are shuffled, derived columns are computed
    once per customer, and reading tables that supply none of ``columns`` are not scanned.
    """
    columns = columns or tuple(_SOURCE_COLUMNS)
    tables = [
        table
        for table in READING_TABLES
        if any(_SOURCE_COLUMNS[name][0] is table for name in columns)
    ]
    checkups = customer_checkups(raw, "height_cm", "weight_kg").select(
        "checkup_id",
        "customer_id",
        "checkup_date",
        _entry_struct(CHECKUPS, "checkup_date", "height_cm", "weight_kg"),
    )
    entries = union_all(
        raw[table.name]
        .where(table.is_complete)
        .select("checkup_id", _entry_struct(table, *table.required))
        for table in tables
    )
    by_customer = _dated_entries(checkups, entries, ["customer_id"], "left").groupBy(
        "customer_id"
    )
    return customers.join(
        by_customer.agg(*map(_latest_value, columns)), "customer_id", "left"
    )


def _entry_struct(table: SourceTable, *columns: str) -> Column:
    return F.struct(table.key, *columns).alias(table.name)


def _dated_entries(
    checkups: DataFrame, entries: DataFrame, per: Sequence[str], how: str
) -> DataFrame:
    """Return one row per checkup, with its latest entry of each type in a struct that sorts by checkup date."""
    reading_structs = [column for column in entries.columns if column != "checkup_id"]
    checkup_structs = [
        column
        for column in checkups.columns
        if column not in ("checkup_id", "checkup_date", *per)
    ]
    per_checkup = entries.groupBy("checkup_id").agg(
        *(F.max(column).alias(column) for column in reading_structs)
    )
    dated_exprs = [
        f"if({column} IS NULL, NULL, struct(checkup_date, {column} AS entry)) AS {column}"
        for column in checkup_structs + reading_structs
    ]
    return checkups.join(per_checkup, "checkup_id", how).selectExpr(*per, *dated_exprs)


@cache
def _latest_value(name: str) -> Column:
    # Derive the column inside the aggregation. In a later projection, codegen would fuse all the rules into
    # a single method that is too large for the JVM to compile.
    table, column = _SOURCE_COLUMNS[name]
    return staged_field(table, column, F.max(table.name)["entry"]).alias(name)
