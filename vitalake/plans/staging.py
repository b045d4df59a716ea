"""Staging models that filter, clean and classify each raw table in a single pass without a shuffle.

A model consists of a filter condition and one formula per output column. Formulas reference the *raw* columns,
so rules are evaluated on the original values rather than the cleaned output, and other models can reuse
individual columns. Suspect readings are flagged, not dropped.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import (
    body_mass,
    demographics,
    glucose,
    lipids,
    pressure,
    sodium,
)
from vitalake.functions.numeric import round2_decimal
from vitalake.functions.text import normalize, trim_spaces
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    SODIUM,
    ReadingTable,
    SourceTable,
)

RUN_TIMESTAMP = "processed_at"
IS_USABLE_CHECKUP = "height_cm > 0 AND weight_kg > 0"

ColumnResolver = Callable[[str], Column]
"""Resolves a raw column by name: either ``F.col`` or ``getField`` on a struct of raw values."""

Formula = Callable[[ColumnResolver], Column]

_PASSTHROUGH = None
_BODY_MEASURE_TYPE = "decimal(5,2)"
_LAB_VALUE_TYPE = "decimal(6,2)"


def _apply(func: Callable[..., Column], *inputs: str | Formula) -> Formula:
    """Build a formula that applies ``func`` to ``inputs``, each a raw column name or another formula."""
    return lambda resolve: func(
        *(
            resolve(source) if isinstance(source, str) else source(resolve)
            for source in inputs
        )
    )


def _cast(source: str | Formula, data_type: str) -> Formula:
    return _apply(lambda column: column.cast(data_type), source)


def _coalesce(source: str | Formula, default: str) -> Formula:
    return _apply(lambda column: F.coalesce(column, F.lit(default)), source)


_NOTES = _apply(trim_spaces, "notes")
_BMI = _apply(body_mass.body_mass_index, "weight_kg", "height_cm")
_TOTAL_HDL_RATIO = _apply(lipids.hdl_ratio, "total_cholesterol", "hdl_cholesterol")
_PRESSURE_COLUMNS = ("systolic_pressure", "diastolic_pressure")
_GLUCOSE_TEST_COLUMNS = ("glucose_level", "measurement_type")
_LIPID_FRACTION_COLUMNS = ("ldl_cholesterol", "hdl_cholesterol", "triglycerides")

_MODELS: Mapping[SourceTable, Mapping[str, Formula | None]] = {
    CHECKUPS: {
        "checkup_id": _PASSTHROUGH,
        "customer_id": _PASSTHROUGH,
        "checkup_date": _PASSTHROUGH,
        "checkup_type": _coalesce("checkup_type", "General"),
        "notes": _NOTES,
        "height_cm": _cast("height_cm", _BODY_MEASURE_TYPE),
        "weight_kg": _cast("weight_kg", _BODY_MEASURE_TYPE),
        "bmi": _apply(round2_decimal, _BMI),
        "bmi_category": _apply(body_mass.bmi_category, _BMI),
        "health_risk_level": _apply(body_mass.health_risk_level, _BMI),
        "created_at": _PASSTHROUGH,
    },
    PRESSURE: {
        "reading_id": _PASSTHROUGH,
        "checkup_id": _PASSTHROUGH,
        **{
            measure: _cast(_apply(F.round, measure), "int")
            for measure in PRESSURE.measures
        },
        "measurement_time": _PASSTHROUGH,
        "notes": _NOTES,
        "bp_category": _apply(pressure.bp_category, *_PRESSURE_COLUMNS),
        "bp_risk_level": _apply(pressure.bp_risk_level, *_PRESSURE_COLUMNS),
        "heart_rate_category": _apply(pressure.heart_rate_category, "heart_rate"),
        "overall_cardiovascular_risk": _apply(
            pressure.cardiovascular_risk, *PRESSURE.measures
        ),
        "data_quality_flag": _apply(pressure.is_suspect, *PRESSURE.measures),
        "created_at": _PASSTHROUGH,
    },
    GLUCOSE: {
        "reading_id": _PASSTHROUGH,
        "checkup_id": _PASSTHROUGH,
        "glucose_level": _cast("glucose_level", _LAB_VALUE_TYPE),
        "measurement_type": _apply(normalize, "measurement_type"),
        "measurement_time": _PASSTHROUGH,
        "notes": _NOTES,
        "glucose_category": _apply(glucose.glucose_category, *_GLUCOSE_TEST_COLUMNS),
        "glucose_risk_level": _apply(
            glucose.glucose_risk_level, *_GLUCOSE_TEST_COLUMNS
        ),
        "is_normal_range": _apply(glucose.in_normal_range, *_GLUCOSE_TEST_COLUMNS),
        "indicates_diabetes": _apply(
            glucose.indicates_diabetes, *_GLUCOSE_TEST_COLUMNS
        ),
        "indicates_prediabetes": _apply(
            glucose.indicates_prediabetes, *_GLUCOSE_TEST_COLUMNS
        ),
        "data_quality_flag": _apply(glucose.is_suspect, *_GLUCOSE_TEST_COLUMNS),
        "created_at": _PASSTHROUGH,
    },
    LIPIDS: {
        "reading_id": _PASSTHROUGH,
        "checkup_id": _PASSTHROUGH,
        **{measure: _cast(measure, _LAB_VALUE_TYPE) for measure in LIPIDS.measures},
        "fasting_hours": _PASSTHROUGH,
        "measurement_time": _PASSTHROUGH,
        "notes": _NOTES,
        "total_cholesterol_category": _apply(
            lipids.total_category, "total_cholesterol"
        ),
        "ldl_cholesterol_category": _apply(lipids.ldl_category, "ldl_cholesterol"),
        "hdl_cholesterol_category": _apply(lipids.hdl_category, "hdl_cholesterol"),
        "triglycerides_category": _apply(
            lipids.triglycerides_category, "triglycerides"
        ),
        "cardiovascular_risk_level": _apply(
            lipids.cardiovascular_risk, *_LIPID_FRACTION_COLUMNS
        ),
        "metabolic_syndrome_indicator": _apply(
            lipids.indicates_metabolic_syndrome, "hdl_cholesterol", "triglycerides"
        ),
        "total_hdl_ratio": _apply(round2_decimal, _TOTAL_HDL_RATIO),
        "ldl_hdl_ratio": _apply(
            round2_decimal,
            _apply(lipids.hdl_ratio, "ldl_cholesterol", "hdl_cholesterol"),
        ),
        "ratio_risk_category": _apply(lipids.ratio_risk_category, _TOTAL_HDL_RATIO),
        "treatment_recommendation": _apply(
            lipids.treatment_recommendation, *_LIPID_FRACTION_COLUMNS
        ),
        "data_quality_flag": _apply(lipids.is_suspect, *LIPIDS.measures),
        "fasting_status": _apply(lipids.fasting_status, "fasting_hours"),
        "created_at": _PASSTHROUGH,
    },
    SODIUM: {
        "reading_id": _PASSTHROUGH,
        "checkup_id": _PASSTHROUGH,
        "sodium_level": _cast("sodium_level", _LAB_VALUE_TYPE),
        "test_type": _coalesce(
            _apply(trim_spaces, "test_type"), sodium.DEFAULT_TEST_TYPE
        ),
        "measurement_time": _PASSTHROUGH,
        "notes": _NOTES,
        "sodium_category": _apply(sodium.sodium_category, "sodium_level"),
        "severity_category": _apply(sodium.severity_category, "sodium_level"),
        "clinical_risk_level": _apply(sodium.sodium_risk_level, "sodium_level"),
        "is_normal_range": _apply(sodium.in_normal_range, "sodium_level"),
        "deviation_from_normal": _cast(
            _apply(sodium.deviation_from_normal, "sodium_level"), "decimal(7,2)"
        ),
        "treatment_urgency": _apply(sodium.treatment_urgency, "sodium_level"),
        "potential_causes": _apply(sodium.potential_causes, "sodium_level"),
        "monitoring_recommendation": _apply(
            sodium.monitoring_recommendation, "sodium_level"
        ),
        "data_quality_flag": _apply(sodium.is_suspect, "sodium_level", "test_type"),
        "distance_from_optimal": _cast(
            _apply(sodium.distance_from_optimal, "sodium_level"), "decimal(7,2)"
        ),
        "normal_range_percentile": _cast(
            _apply(sodium.normal_range_percentile, "sodium_level"), "decimal(5,2)"
        ),
        "created_at": _PASSTHROUGH,
    },
}


@cache
def _customer_model(as_of: date) -> Mapping[str, Formula | None]:
    age = _apply(partial(demographics.age_years, as_of=as_of), "date_of_birth")
    return {
        "customer_id": _PASSTHROUGH,
        "first_name": _apply(trim_spaces, "first_name"),
        "last_name": _apply(trim_spaces, "last_name"),
        "email": _apply(normalize, "email"),
        "date_of_birth": _PASSTHROUGH,
        "gender": _PASSTHROUGH,
        "age_years": age,
        "age_group": _apply(demographics.age_group, age),
        "created_at": _PASSTHROUGH,
        "updated_at": _PASSTHROUGH,
    }


@cache
def _build_column(name: str, formula: Formula | None) -> Column:
    return formula(F.col).alias(name) if formula else F.col(name)


def _select_model_columns(
    df: DataFrame, model: Mapping[str, Formula | None], columns: tuple[str, ...]
) -> DataFrame:
    """Select ``columns``, or all model columns if empty. Columns not in the model are passed through from ``df``."""
    return df.select(
        *(_build_column(name, model.get(name)) for name in columns or model)
    )


def staged_column_names(table: SourceTable) -> list[str]:
    """Return the staged column names of a checkup or reading table."""
    return list(_MODELS[table])


def staged_column(table: SourceTable, name: str) -> Column:
    """Return a staged checkup or reading column as an expression over the raw table."""
    return _build_column(name, _MODELS[table][name])


def staged_field(table: SourceTable, name: str, raw_struct: Column) -> Column:
    """Like ``staged_column``, but read the raw inputs from a struct. Return null if the struct is null."""
    formula = _MODELS[table][name]
    return (
        F.when(raw_struct.isNotNull(), formula(raw_struct.getField))
        if formula
        else raw_struct[name]
    )


def stage_customers(customers: DataFrame, as_of: date, *columns: str) -> DataFrame:
    """Clean customer names and emails and add age. Select only ``columns`` if given."""
    return _select_model_columns(customers, _customer_model(as_of), columns)


def stage_checkups(checkups: DataFrame, *columns: str) -> DataFrame:
    """Filter to checkups with a positive height and weight and add BMI. Select only ``columns`` if given."""
    return _select_model_columns(
        checkups.where(IS_USABLE_CHECKUP), _MODELS[CHECKUPS], columns
    )


def stage_readings(
    table: ReadingTable, readings: DataFrame, *columns: str
) -> DataFrame:
    """Filter to complete readings and classify them. Select only ``columns`` if given."""
    return _select_model_columns(
        readings.where(table.is_complete), _MODELS[table], columns
    )


def stage(table: SourceTable, df: DataFrame, as_of: date) -> DataFrame:
    """Build the staging model for any source table."""
    if table is CUSTOMERS:
        return stage_customers(df, as_of)
    if table is CHECKUPS:
        return stage_checkups(df)
    return stage_readings(table, df)


def staging_sql(
    table: SourceTable, df: DataFrame, raw_relation: str, as_of: date
) -> str:
    """Render the published model as a SQL query over ``raw_relation``, which must have the columns of ``df``."""
    # PySpark has no public API for converting a Column to SQL.
    columns = stage(table, df, as_of)._jdf.queryExecution().analyzed().projectList()
    select_list = ", ".join(
        columns.apply(index).sql() for index in range(columns.size())
    )
    condition = {CUSTOMERS: "true", CHECKUPS: IS_USABLE_CHECKUP}.get(
        table
    ) or table.is_complete
    return f"SELECT {select_list}, current_timestamp() AS {RUN_TIMESTAMP} FROM {raw_relation} WHERE {condition}"


def view_name(table: SourceTable) -> str:
    return f"stg_{table.name}"


def with_run_timestamp(df: DataFrame) -> DataFrame:
    """Add the processing timestamp column included in every published model."""
    return df.withColumn(RUN_TIMESTAMP, F.current_timestamp())
