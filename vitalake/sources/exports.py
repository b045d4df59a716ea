"""Lossless file exports, partitioned as ``<export_dir>/<table>/load_id=<n>/``."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalake.operators.differences import row_hash
from vitalake.sources.folders import HadoopPath, ManagedDirectory

LOAD_ID = "load_id"

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark's default PERMISSIVE mode turns a malformed record into a row of nulls.
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}

# Compress JSON because every line repeats the column names. Gzip is not splittable, so cap the file size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed for a lossless round trip."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


FORMATS = {
    "parquet": FileFormat("parquet"),
    "jsonl": FileFormat(
        "json",
        {**_TIMESTAMP_OPTIONS, **_GZIP_OPTIONS, "ignoreNullFields": "false"},
        _FAILFAST_OPTIONS,
    ),
    "csv": FileFormat(
        "csv",
        {
            **_TIMESTAMP_OPTIONS,
            "header": "true",
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            # Multiline CSV is not splittable, so cap the file size.
            "maxRecordsPerFile": "2000000",
        },
        # Null is written as an empty field and an empty string as "". The reader only distinguishes them
        # if nullValue is a sentinel that never occurs in the data.
        {**_FAILFAST_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
    ),
}


class FileExport:
    """An export directory in one of ``FORMATS``.

    A load's partition becomes visible only once fully written, and is immutable afterwards. The directory's
    format is fixed by its first export.
    """

    def __init__(
        self, spark: SparkSession, export_dir: str, file_format: str = "parquet"
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}."
            )
        self.spark = spark
        self.folder = HadoopPath(spark, export_dir)
        self._format = FORMATS[file_format]
        format_marker = self.folder / "_format"
        if not format_marker.exists():
            format_marker.create(file_format)
        elif format_marker.read_text() != file_format:
            raise ValueError(
                f"{export_dir} holds {format_marker.read_text()} exports; {file_format} needs a folder of its own."
            )

    def next_load_id(self) -> int:
        """Return the highest load ID across all exported tables plus one, or 0 if there are no loads."""
        table_dirs = (
            self.folder / name
            for name in self.folder.names()
            if not name.startswith(("_", "."))
        )
        partition_specs = (
            name.partition("=")
            for table_dir in table_dirs
            for name in table_dir.names()
        )
        return (
            max(
                (
                    int(value)
                    for column, _, value in partition_specs
                    if column == LOAD_ID
                ),
                default=-1,
            )
            + 1
        )

    def write(self, table: str, df: DataFrame, load_id: int) -> int | None:
        """Export ``df`` as one load of ``table`` and return the row count; skip and return ``None`` if it exists."""
        target = self.folder / table / f"{LOAD_ID}={load_id}"
        observation = Observation()
        if target.exists():
            return None
        self._write_aside(
            table, df.observe(observation, F.count("*").alias("rows"))
        ).move_to(target)
        return observation.get["rows"]

    def write_many(self, table: str, df: DataFrame) -> None:
        """Export several loads in one pass, partitioned by the ``load_id`` column.

        Existing partitions are left unchanged. If their rows differ from the incoming ones, nothing is exported.
        """
        staging_dir = self._write_aside(table, df, LOAD_ID)
        table_dir = self.folder / table
        try:
            partitions = {
                name for name in staging_dir.names() if name.startswith(f"{LOAD_ID}=")
            }
            existing = partitions.intersection(table_dir.names())
            schema = df.drop(LOAD_ID).schema
            if existing and self._checksum(
                staging_dir, existing, schema
            ) != self._checksum(table_dir, existing, schema):
                raise FileExistsError(
                    f"{table_dir.path} holds other rows under one of {', '.join(sorted(existing))}."
                )
            for name in partitions - existing:
                (staging_dir / name).move_to(table_dir / name)
        finally:
            staging_dir.remove()

    def read(self, table: str, schema: str, load_id: int | None = None) -> DataFrame:
        """Read one load of ``table``, or all loads by default, with the columns of ``schema`` plus ``load_id``."""
        df = self._load([(self.folder / table).path], f"{schema}, {LOAD_ID} int")
        return df if load_id is None else df.where(F.col(LOAD_ID) == load_id)

    def _load(self, paths: list[str], schema: StructType | str) -> DataFrame:
        options = {**self._format.options, **self._format.read_options}
        return self.spark.read.load(paths, self._format.source, schema, **options)

    def _checksum(
        self, base_dir: HadoopPath, partitions: set[str], schema: StructType
    ) -> tuple:
        df = self._load([(base_dir / name).path for name in partitions], schema)
        return tuple(
            df.agg(
                F.count("*"), F.sum(row_hash(df, like=df).cast("decimal(38,0)"))
            ).first()
        )

    def _write_aside(
        self, table: str, df: DataFrame, *partition_by: str
    ) -> ManagedDirectory:
        staging_dir = ManagedDirectory(
            self.folder / table, f"_pending-{uuid.uuid4().hex}"
        )
        writer = df.write.format(self._format.source).options(**self._format.options)
        writer.save(staging_dir.path, partitionBy=list(partition_by) or None)
        return staging_dir
