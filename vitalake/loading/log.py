"""The load log, which records the per-table results of every load."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import create_small_df
from vitalake.sources.warehouse import LOAD_LOG, LOGS, Warehouse

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

_SCHEMA = (
    "load_id string, table_name string, status string, row_count bigint, "
    "inserted bigint, updated bigint, removed bigint, error string"
)


class TableLoad(NamedTuple):
    """The result for one table. ``row_count`` is the total after the load; counts not measured are ``None``."""

    table_name: str
    status: str
    row_count: int | None = None
    inserted: int | None = None
    updated: int | None = None
    removed: int | None = None
    error: str | None = None


def record_load(warehouse: Warehouse, results: Iterable[TableLoad]) -> DataFrame:
    """Append ``results`` to the log under a new load ID, and return the new log entries."""
    load_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    entries_df = create_small_df(
        warehouse.spark, [(load_id, *result) for result in results], _SCHEMA
    )
    warehouse.table(LOGS, LOAD_LOG).append(entries_df)
    return read_load_log(warehouse).where(F.col("load_id") == load_id)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the log, with one row per load and table. Load IDs are prefixed with the load's UTC timestamp."""
    return warehouse.table(LOGS, LOAD_LOG).read()
