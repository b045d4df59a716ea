"""Helpers for creating, combining and materializing DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalake.session import freeing_shuffle_files, get_shared_dir
from vitalake.sources.folders import HadoopPath, ManagedDirectory


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Union as a balanced tree, because Spark re-analyses the accumulated plan at each step.
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a load report or model coefficients, via Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and return a DataFrame that reads it back.

    The files survive executor loss and are deleted when the application exits. Unlike an RDD checkpoint, they
    support column pruning and give the optimizer accurate size statistics.
    """
    directory = _materialization_folder(rows.sparkSession)
    materialized_df = _write_and_read(rows, directory, partition_by)
    directory.remove_at_exit()
    return materialized_df


class MaterializationScope:
    """Like ``materialize``, but for intermediate results that are deleted when the ``with`` block exits.

    Results used after the block must not depend on those files: collect, store or ``keep`` them first.
    """

    def __init__(self) -> None:
        self._saved: list[tuple[DataFrame, ManagedDirectory]] = []

    def __enter__(self) -> MaterializationScope:
        return self

    def __exit__(self, *_: object) -> None:
        for _, directory in self._saved:
            directory.remove()

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``rows``, clean up the shuffle files used to compute them, and return the result."""
        directory = _materialization_folder(rows.sparkSession)
        with freeing_shuffle_files(rows.sparkSession):
            materialized_df = _write_and_read(rows, directory, partition_by)
        self._saved.append((materialized_df, directory))
        return materialized_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the files of ``save`` results that have been superseded."""
        for df in dfs:
            self._release(df).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a result of ``save`` until the application exits."""
        self._release(df).remove_at_exit()
        return df

    def _release(self, df: DataFrame) -> ManagedDirectory:
        index = next(
            index for index, (saved_df, _) in enumerate(self._saved) if saved_df is df
        )
        return self._saved.pop(index)[1]


def _materialization_folder(spark: SparkSession) -> ManagedDirectory:
    return ManagedDirectory(
        HadoopPath(spark, get_shared_dir(spark)), f"step-{uuid.uuid4().hex}"
    )


def _write_and_read(
    rows: DataFrame, directory: ManagedDirectory, partition_by: Sequence[str]
) -> DataFrame:
    try:
        rows.write.parquet(directory.path, partitionBy=list(partition_by) or None)
    except BaseException:
        directory.remove()
        raise
    return rows.sparkSession.read.schema(rows.schema).parquet(directory.path)
