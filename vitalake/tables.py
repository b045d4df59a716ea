"""Definitions of the checkup service's six source tables.

A customer has many checkups, and a checkup has zero or more readings of each of four types. Readings
join to customers only through checkups. Every column is nullable so that invalid rows can be loaded
first and reported afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name, backed by an extract directory, a warehouse layer or a plain dictionary."""

BATCH_COLUMN = "batch_no"
"""Column holding the batch number of a row's source extract; higher numbers are more recent."""

VERSION_COLUMN = "_batch_no"
"""Internal metadata column recording the latest batch that contained a stored row."""

REPORTING_DATE = date(2024, 8, 31)
"""Default as-of date used by the built-in jobs to calculate age and engagement."""


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition: its schema, high-water-mark column and parent table."""

    name: str
    columns: Mapping[str, str]
    cursor: str
    parent: SourceTable | None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def batches_name(self) -> str:
        """The dataset name for this table's incremental extracts."""
        return f"{self.name}_batches"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def batch_schema(self) -> str:
        return f"{self.schema}, {BATCH_COLUMN} int"


@dataclass(frozen=True, eq=False)
class ReadingTable(SourceTable):
    """A table for one reading type, with its numeric ``measures`` and the columns ``required`` for classification."""

    panel: str
    measures: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def is_complete(self) -> str:
        """The SQL predicate a reading must satisfy to be staged: all required columns are non-null."""
        return " AND ".join(f"{column} IS NOT NULL" for column in self.required)


CUSTOMERS = SourceTable(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "date_of_birth": "date",
        "gender": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    cursor="updated_at",
    parent=None,
)

CHECKUPS = SourceTable(
    "medical_checkups",
    {
        "checkup_id": "bigint",
        "customer_id": "bigint",
        "checkup_date": "timestamp_ntz",
        "checkup_type": "string",
        "height_cm": "decimal(5,2)",
        "weight_kg": "decimal(5,2)",
        "notes": "string",
        "created_at": "timestamp_ntz",
    },
    cursor="checkup_date",
    parent=CUSTOMERS,
)


def _build_reading_table(
    name: str,
    panel: str,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> ReadingTable:
    columns = {
        "reading_id": "bigint",
        "checkup_id": "bigint",
        **required,
        **(optional or {}),
        "measurement_time": "timestamp_ntz",
        "notes": "string",
        "created_at": "timestamp_ntz",
    }
    measures = tuple(
        column for column, data_type in required.items() if data_type != "string"
    )
    return ReadingTable(
        name, columns, "created_at", CHECKUPS, panel, measures, tuple(required)
    )


PRESSURE = _build_reading_table(
    "blood_pressure_readings",
    "blood_pressure",
    required={
        "systolic_pressure": "int",
        "diastolic_pressure": "int",
        "heart_rate": "int",
    },
)

GLUCOSE = _build_reading_table(
    "blood_sugar_readings",
    "glucose",
    required={"glucose_level": "decimal(6,2)", "measurement_type": "string"},
)

LIPIDS = _build_reading_table(
    "cholesterol_readings",
    "cholesterol",
    required={
        "total_cholesterol": "decimal(6,2)",
        "ldl_cholesterol": "decimal(6,2)",
        "hdl_cholesterol": "decimal(6,2)",
        "triglycerides": "decimal(6,2)",
    },
    optional={"fasting_hours": "int"},
)

SODIUM = _build_reading_table(
    "sodium_readings",
    "sodium",
    required={"sodium_level": "decimal(6,2)"},
    optional={"test_type": "string"},
)

READING_TABLES = (PRESSURE, GLUCOSE, LIPIDS, SODIUM)
SOURCE_TABLES = {table.name: table for table in (CUSTOMERS, CHECKUPS, *READING_TABLES)}
CHILD_TABLES = (CHECKUPS, *READING_TABLES)
MEASURES = tuple(measure for table in READING_TABLES for measure in table.measures)
