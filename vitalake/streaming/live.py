"""Registry of streaming jobs. Each takes streams, static raw tables and a warehouse, and returns its writer."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from vitalake.sources.warehouse import STREAMS, Warehouse
from vitalake.streaming.alerts import build_alert_writer
from vitalake.streaming.ingest import build_deduplication_writer, build_upsert_writer
from vitalake.streaming.matching import build_match_writer
from vitalake.streaming.scores import score_stream
from vitalake.streaming.sessions import build_session_writer
from vitalake.streaming.windows import build_window_writer
from vitalake.tables import CHECKUPS, GLUCOSE, LIPIDS, PRESSURE, Tables

LIVE_JOBS: dict[str, Callable[[Tables, Tables, Warehouse], DataStreamWriter]] = {
    "checkup_upsert": lambda streams, raw, warehouse: build_upsert_writer(
        CHECKUPS, streams[CHECKUPS.batches_name], warehouse
    ),
    "glucose_log": lambda streams, raw, warehouse: build_deduplication_writer(
        GLUCOSE, streams[GLUCOSE.batches_name], warehouse
    ),
    "critical_alerts": lambda streams, raw, warehouse: build_alert_writer(
        streams, raw[CHECKUPS.name], warehouse
    ),
    "glucose_windows": lambda streams, raw, warehouse: build_window_writer(
        streams[GLUCOSE.name], warehouse
    ),
    "pressure_sessions": lambda streams, raw, warehouse: build_session_writer(
        streams[PRESSURE.name], warehouse
    ),
    "lipid_matches": lambda streams, raw, warehouse: build_match_writer(
        streams[CHECKUPS.name], streams[LIPIDS.name], warehouse
    ),
    "risk_scores": score_stream,
}


def get_landing_dir(warehouse: Warehouse, job: str) -> str:
    """Return the default directory that a job monitors for new files."""
    return (warehouse.folder / STREAMS / f"{job}_landing").path
