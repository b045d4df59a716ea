"""Structured Streaming sources for Parquet files in a landing zone or an extract directory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from vitalake.sources.folders import HadoopPath
from vitalake.tables import SOURCE_TABLES

MAX_BYTES_PER_TRIGGER = 8 << 30
"""Soft limit on the bytes read per table in a micro-batch; at least one file is always read."""

_SCHEMAS = {
    **{table.name: table.schema for table in SOURCE_TABLES.values()},
    **{table.batches_name: table.batch_schema for table in SOURCE_TABLES.values()},
}

# With the default maxFileAge, Spark skips late-arriving files written over a week before the newest file.
_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Landing(Mapping[str, DataFrame]):
    """Streaming DataFrames with declared schemas, one per ``<table>`` and ``<table>_batches`` subdirectory.

    Files must appear atomically, for example by being moved into place. Each micro-batch is limited to
    ``max_files`` if set, and otherwise to ``max_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        max_files: int | None = None,
        max_bytes: int = MAX_BYTES_PER_TRIGGER,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, data_dir)
        rate_limit = (
            {"maxFilesPerTrigger": str(max_files)}
            if max_files
            else {"maxBytesPerTrigger": str(max_bytes)}
        )
        self._options = _STREAM_OPTIONS | rate_limit

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.spark.readStream.schema(_SCHEMAS[name])
            .options(**self._options)
            .parquet(self._path(name))
        )

    def __iter__(self) -> Iterator[str]:
        return iter(_SCHEMAS)

    def __len__(self) -> int:
        return len(_SCHEMAS)

    def _path(self, name: str) -> str:
        table_dir = self.folder / name
        table_dir.make_folder()
        return table_dir.path


class StreamedExtracts(Landing):
    """Streaming DataFrames that read tables directly from an extract directory."""

    def _path(self, name: str) -> str:
        # The file stream source accepts a single file only if its path is a glob pattern.
        return (self.folder / f"{name}[.]parquet").path
