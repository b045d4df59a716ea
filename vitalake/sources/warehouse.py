"""The directory layout of a warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalake.session import run_concurrently, make_temp_path
from vitalake.sources.extracts import Extracts
from vitalake.sources.folders import HadoopPath
from vitalake.sources.names import define_view, is_view_owned_by
from vitalake.sources.stored import StoredTable
from vitalake.tables import SOURCE_TABLES, Tables

RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"
QUALITY = "quality"
MODELS = "models"
STREAMS = "streams"
LOGS = "logs"
ERASED = "erased"

LOAD_LOG = "loads"
CHECK_REPORT = "check_report"


class Warehouse:
    """Stored tables under ``<root_dir>/<layer>/<table>``.

    A published table is a catalog view, such as ``raw.customers``, that is refreshed on every commit. The publishing
    session also gets a temporary view with a short name, such as ``raw_customers`` or ``dim_customers``.

    Without ``root_dir``, a scratch warehouse is created in the session's shared directory. It publishes only temporary
    views, so that a trial run never replaces the catalog views of a real warehouse.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = HadoopPath(spark, root_dir or make_temp_path(spark, "warehouse"))
        self._is_scratch = not root_dir
        self._tables: dict[tuple[str, str], StoredTable] = {}
        self._published: set[tuple[str, str]] = set()

    def table(self, layer: str, name: str, keys: Sequence[str] = ()) -> StoredTable:
        table = StoredTable(
            self.folder / layer / name,
            keys,
            on_commit=partial(self._repoint, layer, name, keys),
        )
        return self._tables.setdefault((layer, name), table)

    def raw(self, name: str) -> StoredTable:
        """Return the raw-layer copy of a source table."""
        return self.table(RAW, name, [SOURCE_TABLES[name].key])

    def raw_tables(self) -> dict[str, DataFrame]:
        """Read every table currently in the raw layer."""
        return {name: self.raw(name).read() for name in self._raw_names()}

    def has_raw_layer(self) -> bool:
        return (self.folder / RAW).exists()

    def erased_keys(self, name: str) -> StoredTable:
        """Return the table of keys that were erased from a source table and must not be reloaded."""
        return self.table(ERASED, name, [SOURCE_TABLES[name].key])

    def without_erased(self, name: str, df: DataFrame) -> DataFrame:
        """Filter out the rows of ``df`` whose keys were erased from the source table."""
        erased_table = self.erased_keys(name)
        return (
            df.join(erased_table.read(), list(erased_table.keys), "left_anti")
            if erased_table.exists()
            else df
        )

    def derived_folders(self) -> list[str]:
        """List the directories outside the raw layer that may contain customer data."""
        layer_dirs = [
            self.folder / layer for layer in (ANALYTICS, QUALITY, STREAMS, LOGS)
        ]
        non_pii_tables = (LOAD_LOG, CHECK_REPORT)
        return [
            (layer_dir / name).path
            for layer_dir in layer_dirs
            for name in layer_dir.names()
            if name not in non_pii_tables
        ]

    def publish(self, layer: str, name: str, keys: Sequence[str]) -> DataFrame:
        """Publish a raw table or a mart as a view, and return its rows."""
        table = self.table(layer, name, keys)
        df = table.read()
        self._published.add((layer, name))
        if self._is_scratch:
            df.createOrReplaceTempView(_get_short_name(layer, name))
        else:
            self.publish_query(layer, name, table.as_sql(), df.columns)
        return df

    def publish_query(
        self, layer: str, name: str, query: str, columns: list[str]
    ) -> None:
        """Create a view from ``query``, which may refer to other relations by their ``published_name``."""
        if not self._is_scratch:
            define_view(self.folder, layer, name, query, columns)
            query = f"SELECT * FROM {layer}.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {_get_short_name(layer, name)} AS {query}"
        )

    def published_name(self, layer: str, name: str) -> str:
        return _get_short_name(layer, name) if self._is_scratch else f"{layer}.{name}"

    def publish_raw(self, name: str) -> DataFrame:
        return self.publish(RAW, name, [SOURCE_TABLES[name].key])

    def publish_raw_tables(self) -> dict[str, DataFrame]:
        """Publish every raw table and return the DataFrames by table name."""
        return {name: self.publish_raw(name) for name in self._raw_names()}

    def compact_raw_tables(self) -> list[str]:
        """Compact every raw table and return the directories that are no longer referenced."""
        tables = [self.raw(name) for name in self._raw_names()]
        run_concurrently(self.spark, StoredTable.compact, tables)
        return [
            (table.folder / name).path
            for table in tables
            for name in table.superseded()
        ]

    def store(self, name: str, df: DataFrame, layer: str = ANALYTICS) -> DataFrame:
        """Overwrite a table, register it as a temporary view under its name, and return the stored rows."""
        table = self.table(layer, name)
        table.replace(df)
        stored_df = table.read()
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def _repoint(self, layer: str, name: str, keys: Sequence[str]) -> None:
        is_published = (
            (layer, name) in self._published
            if self._is_scratch
            else is_view_owned_by(self.folder, layer, name)
        )
        if is_published:
            self.publish(layer, name, keys)

    def _raw_names(self) -> list[str]:
        return [
            name
            for name in (self.folder / RAW).names()
            if name in SOURCE_TABLES and self.raw(name).exists()
        ]


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the raw tables from ``data_dir``, which is either a warehouse or a directory of extracts."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.raw_tables()
        if warehouse.has_raw_layer()
        else Extracts(spark, data_dir)
    )


def _get_short_name(layer: str, name: str) -> str:
    return f"{RAW}_{name}" if layer == RAW else name
