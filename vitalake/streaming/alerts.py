"""Streaming alerts for critical readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalake.operators.frames import union_all
from vitalake.operators.lookup import lookup_join
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.plans.staging import stage_readings
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import ANALYTICS, Warehouse
from vitalake.streaming.runner import build_foreach_batch_writer
from vitalake.tables import GLUCOSE, LIPIDS, PRESSURE, SODIUM, Tables

# The staged risk-level column of each reading table, and the values that trigger an alert.
_CRITICAL_RISK_LEVELS = {
    PRESSURE: ("overall_cardiovascular_risk", ["Critical"]),
    GLUCOSE: ("glucose_risk_level", ["Critical Low", "Critical High"]),
    LIPIDS: ("cardiovascular_risk_level", ["Very High"]),
    SODIUM: ("clinical_risk_level", ["Critical"]),
}
_SCHEMA = "panel string, reading_id bigint, checkup_id bigint, customer_id bigint, measurement_time timestamp_ntz"


def get_alert_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(ANALYTICS, "critical_alerts")


def filter_critical_readings(readings: Tables) -> DataFrame:
    """Return the critical rows from the four reading tables or streams."""
    alert_columns = ["reading_id", "checkup_id", "measurement_time"]
    return union_all(
        stage_readings(table, readings[table.name], *alert_columns, risk_column)
        .where(F.col(risk_column).isin(critical_levels))
        .selectExpr(f"'{table.panel}' AS panel", *alert_columns)
        for table, (risk_column, critical_levels) in _CRITICAL_RISK_LEVELS.items()
    )


def build_alert_writer(
    readings: Tables, checkups_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends critical readings to the alert table, with the checkup's customer ID if known."""
    alert_table = get_alert_table(warehouse)
    customer_lookup_df = checkups_df.select("checkup_id", "customer_id")
    alert_table.create_if_absent(_SCHEMA)

    def append_alerts(batch_df: DataFrame, label: str) -> None:
        if not alert_table.holds(label):
            alert_table.append(
                lookup_join(
                    batch_df,
                    apply_bloom_filter(customer_lookup_df, batch_df, ["checkup_id"]),
                    ["checkup_id"],
                    "left",
                ),
                label,
            )

    return build_foreach_batch_writer(
        filter_critical_readings(readings), warehouse, "critical_alerts", append_alerts
    )
