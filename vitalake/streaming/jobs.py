"""Backfill entry points: each runs a directory of extracts through a streaming job and returns its output table.

Files are read in place, in micro-batches of bounded size; pass ``streams`` to use a different limit or source
directory. ``output`` is the warehouse directory. An interrupted backfill resumes when it is rerun with the same
``output``. Afterwards, ``python -m vitalake stream`` continues the job with live files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.loading.extract import init_raw_layer
from vitalake.sources.extracts import Extracts
from vitalake.sources.landing import StreamedExtracts
from vitalake.sources.warehouse import Warehouse
from vitalake.streaming.alerts import get_alert_table
from vitalake.streaming.ingest import get_delivery_log
from vitalake.streaming.live import LIVE_JOBS
from vitalake.streaming.matching import get_match_table
from vitalake.streaming.runner import run_until_caught_up
from vitalake.streaming.scores import current_scores
from vitalake.streaming.sessions import session_means
from vitalake.streaming.windows import get_window_table
from vitalake.tables import BATCH_COLUMN, CHECKUPS, GLUCOSE, VERSION_COLUMN, Tables


def _backfill(
    job: str, data_dir: str, warehouse: Warehouse, streams: Tables | None
) -> None:
    streams = (
        StreamedExtracts(warehouse.spark, data_dir) if streams is None else streams
    )
    run_until_caught_up(
        LIVE_JOBS[job](streams, Extracts(warehouse.spark, data_dir), warehouse)
    )


def stream_checkup_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Upsert raw checkups from extracts that may be duplicated or out of order; batch 0 is the initial load."""
    warehouse = Warehouse(spark, output)
    init_raw_layer(Extracts(spark, data_dir), warehouse, [CHECKUPS.name])
    _backfill("checkup_upsert", data_dir, warehouse, streams)
    return (
        warehouse.raw(CHECKUPS.name)
        .read_versioned()
        .withColumn(BATCH_COLUMN, F.zeroifnull(VERSION_COLUMN))
        .drop(VERSION_COLUMN)
    )


def stream_deduplicate_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Log each glucose row once per extract, dropping duplicate deliveries."""
    warehouse = Warehouse(spark, output)
    _backfill("glucose_log", data_dir, warehouse, streams)
    return get_delivery_log(GLUCOSE, warehouse).read()


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Emit an alert with the customer ID for every critical reading."""
    warehouse = Warehouse(spark, output)
    _backfill("critical_alerts", data_dir, warehouse, streams)
    return get_alert_table(warehouse).read()


def stream_glucose_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Compute glucose statistics over sliding seven-day windows for each measurement type."""
    warehouse = Warehouse(spark, output)
    _backfill("glucose_windows", data_dir, warehouse, streams)
    return get_window_table(warehouse).read()


def stream_pressure_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Sessionize blood-pressure readings and compute the mean pressures per session."""
    warehouse = Warehouse(spark, output)
    _backfill("pressure_sessions", data_dir, warehouse, streams)
    return session_means(warehouse)


def stream_checkup_lipid_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Join checkups to the lipid results entered within a day, keeping unmatched checkups."""
    warehouse = Warehouse(spark, output)
    _backfill("lipid_matches", data_dir, warehouse, streams)
    return get_match_table(warehouse).read()


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    streams: Tables | None = None,
) -> DataFrame:
    """Update each customer's risk score and care priority as readings arrive."""
    warehouse = Warehouse(spark, output)
    _backfill("risk_scores", data_dir, warehouse, streams)
    return current_scores(warehouse)
