"""Fact tables at measurement grain and checkup grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.numeric import exact_mean
from vitalake.operators.frames import union_all
from vitalake.plans.staging import stage_readings
from vitalake.plans.visits import usable_checkups, join_checkups
from vitalake.tables import (
    GLUCOSE,
    LIPIDS,
    MEASURES,
    PRESSURE,
    READING_TABLES,
    SODIUM,
    Tables,
)

_READING_COUNT_COLUMNS = {
    PRESSURE: "bp_readings",
    GLUCOSE: "glucose_readings",
    LIPIDS: "lipid_readings",
    SODIUM: "sodium_readings",
}


def unpivot_measures(
    readings: DataFrame, measures: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot measure columns into ``measure`` and ``measured_value``, dropping null values."""
    cast_readings = readings.selectExpr(
        *id_columns,
        *(f"CAST({measure} AS decimal(12,2)) AS {measure}" for measure in measures),
    )
    unpivoted = cast_readings.unpivot(
        list(id_columns), list(measures), "measure", "measured_value"
    )
    return unpivoted.where("measured_value IS NOT NULL")


def measured_values(raw: Tables, *id_columns: str) -> DataFrame:
    """Unpivot all reading tables to one row per non-null measured value, retaining ``id_columns``."""
    return union_all(
        unpivot_measures(raw[table.name], table.measures, id_columns)
        for table in READING_TABLES
    )


def plausible_means(raw: Tables) -> DataFrame:
    """Average each measure per checkup ID, excluding staged readings with a data quality flag."""
    staged = union_all(
        stage_readings(
            table, raw[table.name], "checkup_id", *table.measures, "data_quality_flag"
        )
        for table in READING_TABLES
    )
    plausible = staged.where("checkup_id IS NOT NULL AND NOT data_quality_flag")
    return plausible.groupBy("checkup_id").agg(
        *(exact_mean(F.col(name)).alias(name) for name in MEASURES)
    )


def measurement_fact_table(raw: Tables) -> DataFrame:
    """Return one row per value measured at a usable checkup, with the checkup's customer and date.

    Joining before unpivoting halves the number of shuffled rows.
    """
    readings = union_all(
        raw[table.name].select(
            "reading_id", "checkup_id", "measurement_time", *table.measures
        )
        for table in READING_TABLES
    )
    id_columns = [
        "reading_id",
        "checkup_id",
        "customer_id",
        "checkup_date",
        "measurement_time",
    ]
    unpivoted = unpivot_measures(
        join_checkups(readings, usable_checkups(raw)), MEASURES, id_columns
    )
    return unpivoted.select("measure", *id_columns, "measured_value")


def panel_summary(raw: Tables) -> DataFrame:
    """Summarize each usable checkup with raw reading counts by type and aggregates of the main measures."""
    readings = union_all(
        raw[table.name].selectExpr("checkup_id", f"1 AS {column}", *table.measures)
        for table, column in _READING_COUNT_COLUMNS.items()
    )
    count_columns = list(_READING_COUNT_COLUMNS.values())
    measure_aggregates = {
        "mean_systolic": "avg(systolic_pressure)",
        "max_glucose": "max(glucose_level)",
        "max_ldl": "max(ldl_cholesterol)",
        "min_sodium": "min(sodium_level)",
        "max_sodium": "max(sodium_level)",
    }
    per_checkup = readings.groupBy("checkup_id").agg(
        *(F.expr(f"count({column}) AS {column}") for column in count_columns),
        *(
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in measure_aggregates.items()
        ),
    )
    return (
        usable_checkups(raw)
        .join(per_checkup, "checkup_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "checkup_id",
            "customer_id",
            *count_columns,
            " + ".join(f"int({column} > 0)" for column in count_columns)
            + " AS panels_taken",
            *measure_aggregates,
        )
    )
