"""Readers for Parquet extracts: ``<table>.parquet`` and, for incremental batches, ``<table>_batches.parquet``."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.frequent import deduplicate_rows
from vitalake.sources.folders import HadoopPath
from vitalake.tables import GLUCOSE, LIPIDS, SODIUM, SOURCE_TABLES, SourceTable, Tables

# The tables in the combined lab snapshot, mapped to their columns in it.
_LAB_COLUMNS = {
    GLUCOSE.name: GLUCOSE.columns,
    LIPIDS.name: LIPIDS.columns,
    SODIUM.name: [*SODIUM.columns, "specimen"],
}


class Extracts(Mapping[str, DataFrame]):
    """The source tables in a directory, keyed by name.

    Indexing reads a table with its declared schema, which is sufficient for models and skips schema inference.
    ``read`` and ``batches`` infer the schema from the files, so that loads pick up new columns.
    ``locations`` overrides the paths of individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = HadoopPath(spark, data_dir)
        self._locations = locations or {}
        self._declared: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._declared:
            self._declared[name] = self.spark.read.schema(
                SOURCE_TABLES[name].schema
            ).parquet(self._path(name))
        return self._declared[name]

    def __iter__(self) -> Iterator[str]:
        file_names = self._folder.names()
        return (
            name
            for name in SOURCE_TABLES
            if f"{name}.parquet" in file_names or name in self._locations
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def read(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(self._path(name))

    def batches(self, name: str) -> DataFrame:
        """Read a table's incremental batches. Each row is the full record for its key and may be duplicated."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self._path(SOURCE_TABLES[name].batches_name)
        )

    def declared_batches(self, tables: Iterable[SourceTable]) -> Tables:
        """Read each table's incremental batches with its declared columns and batch number, keyed by table name."""
        return {
            table.name: self.spark.read.schema(table.batch_schema).parquet(
                self._path(table.batches_name)
            )
            for table in tables
        }

    def _path(self, name: str) -> str:
        return self._locations.get(name) or (self._folder / f"{name}.parquet").path


class Snapshots:
    """A source that reads newer full snapshots from ``<table>_snapshot`` or a subset of ``lab_readings_snapshot``."""

    def __init__(self, extracts: Extracts):
        self._extracts = extracts

    def read(self, name: str) -> DataFrame:
        if name not in _LAB_COLUMNS:
            return self._extracts.read(f"{name}_snapshot")
        lab_df = self._extracts.read("lab_readings_snapshot").where(
            f"table_name = '{name}'"
        )
        projected_df = lab_df.select(
            *(column for column in _LAB_COLUMNS[name] if column in lab_df.columns)
        )
        return deduplicate_rows(projected_df, SOURCE_TABLES[name].key)
