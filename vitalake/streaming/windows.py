"""Glucose statistics over seven-day windows that slide by one day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalake.functions.glucose import LOW_LEVEL
from vitalake.functions.numeric import exact_mean
from vitalake.plans.staging import stage_readings
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import ANALYTICS, Warehouse
from vitalake.streaming.runner import build_foreach_batch_writer
from vitalake.tables import GLUCOSE


def get_window_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        ANALYTICS, "glucose_windows", ["window_start", "measurement_type"]
    )


def aggregate_weekly_glucose(readings_df: DataFrame) -> DataFrame:
    """Aggregate a table or stream by cleaned measurement type and seven-day window. A window starts every midnight."""
    return (
        stage_readings(
            GLUCOSE,
            readings_df,
            "glucose_level",
            "measurement_type",
            "measurement_time",
        )
        .groupBy(
            F.window("measurement_time", "7 days", "1 day")["start"].alias(
                "window_start"
            ),
            "measurement_type",
        )
        .agg(
            F.count("*").alias("reading_count"),
            exact_mean(F.col("glucose_level")).alias("mean_glucose"),
            F.max("glucose_level").alias("max_glucose"),
            F.expr(f"count_if(glucose_level < {LOW_LEVEL}) AS low_count"),
        )
    )


def build_window_writer(
    readings_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts glucose statistics into the window table.

    The aggregation state is only one row per day and measurement type, so it is kept in Spark's state store.
    Each micro-batch rewrites only the windows that it updated.
    """
    window_table = get_window_table(warehouse)
    stats_df = aggregate_weekly_glucose(readings_df)
    window_table.create_if_absent(stats_df.schema)

    def upsert_windows(batch_df: DataFrame, label: str) -> None:
        # Don't skip replays: Spark commits state only when the micro-batch is consumed, and the upsert is idempotent.
        window_table.upsert(batch_df, label)

    return build_foreach_batch_writer(
        stats_df, warehouse, "glucose_windows", upsert_windows
    ).outputMode("update")
