"""Load multiple tables concurrently into a warehouse's raw layer."""

from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from vitalake.loading.batches import get_latest_rows
from vitalake.loading.cursor import filter_by_watermark
from vitalake.loading.log import FAILED, LOADED, SKIPPED, TableLoad, record_load
from vitalake.loading.merge import merge_rows, overwrite_table
from vitalake.loading.selection import Selection, apply_selection
from vitalake.session import run_concurrently
from vitalake.sources.database import UnsupportedValueError
from vitalake.sources.extracts import Extracts
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import BATCH_COLUMN, SOURCE_TABLES, VERSION_COLUMN, SourceTable


class Source(Protocol):
    """A data source that provides tables with one row per key, such as ``Extracts`` or a ``Database``."""

    def read(self, name: str) -> DataFrame: ...


class LatestBatchRows:
    """A source that returns the latest row for each key across the extract batches.

    Each row's batch number is included as ``VERSION_COLUMN``.
    """

    def __init__(self, extracts: Extracts):
        self._extracts = extracts

    def read(self, name: str) -> DataFrame:
        return get_latest_rows(
            self._extracts.batches(name), SOURCE_TABLES[name].key
        ).withColumnRenamed(BATCH_COLUMN, VERSION_COLUMN)


class Mode(StrEnum):
    MERGE = "merge"
    """Read all rows and upsert them by key. Source deletes are not propagated."""

    REPLACE = "replace"
    """Read all rows and overwrite the table."""

    INCREMENTAL = "incremental"
    """Read only the rows at or above the stored table's high watermark, and upsert them."""


class LoadError(RuntimeError):
    """Raised when one or more tables were not loaded."""


def load_tables(
    source: Source,
    warehouse: Warehouse,
    table_names: Sequence[str] | None = None,
    mode: Mode = Mode.MERGE,
    selections: Mapping[str, Selection] | None = None,
) -> list[TableLoad]:
    """Load the named tables (all six by default) and return results that can be passed to ``record_load``."""

    def load_table(table: SourceTable) -> TableLoad:
        target = warehouse.raw(table.name)
        df = source.read(table.name)
        if mode == Mode.INCREMENTAL and target.exists():
            df = filter_by_watermark(table, target.read(), df)
        df = warehouse.without_erased(
            table.name, apply_selection(table, df, selections, source)
        )
        if mode != Mode.REPLACE:
            return merge_rows(table.name, target, df)
        result = overwrite_table(table.name, target, df)
        target.discard_superseded()
        return result

    return for_each_table(warehouse.spark, table_names, load_table)


def for_each_table(
    spark: SparkSession,
    table_names: Sequence[str] | None,
    load_fn: Callable[[SourceTable], TableLoad],
) -> list[TableLoad]:
    """Call ``load_fn`` concurrently for the named tables, or for all six if none are given.

    Unknown names and load failures are returned as results rather than raised, so they do not block other tables.
    """
    return run_concurrently(
        spark,
        lambda name: _try_load(load_fn, name),
        dict.fromkeys(table_names or SOURCE_TABLES),
    )


def _try_load(load_fn: Callable[[SourceTable], TableLoad], name: str) -> TableLoad:
    if name not in SOURCE_TABLES:
        return TableLoad(name, SKIPPED, error=f"{name!r} is not a source table.")
    try:
        return load_fn(SOURCE_TABLES[name])
    except Py4JJavaError as exc:
        return TableLoad(
            name, FAILED, error=exc.java_exception.toString().splitlines()[0]
        )
    except (PySparkException, OSError, UnsupportedValueError) as exc:
        return TableLoad(
            name, FAILED, error=f"{type(exc).__name__}: {exc}".splitlines()[0]
        )


def load_and_record(
    source: Source,
    warehouse: Warehouse,
    table_names: Sequence[str] | None = None,
    mode: Mode = Mode.MERGE,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Run ``load_tables`` and return its load log entries. Raise after logging if any table was not loaded."""
    results = load_tables(source, warehouse, table_names, mode, selections)
    log_entries = record_load(warehouse, results)
    require_loaded(results)
    return log_entries


def init_raw_layer(
    source: Source,
    warehouse: Warehouse,
    table_names: Sequence[str] = tuple(SOURCE_TABLES),
) -> None:
    """Load any of the named tables that do not yet exist in the raw layer."""
    missing = [name for name in table_names if not warehouse.raw(name).exists()]
    if missing:
        require_loaded(load_tables(source, warehouse, missing))


def require_loaded(results: list[TableLoad]) -> None:
    """Raise ``LoadError`` unless every table was loaded."""
    errors = [
        f"{result.table_name}: {result.error}"
        for result in results
        if result.status != LOADED
    ]
    if errors:
        raise LoadError("; ".join(errors))
