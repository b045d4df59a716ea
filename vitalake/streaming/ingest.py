"""Streaming ingestion of extracts into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalake.loading.batches import get_batch_numbers, get_latest_rows
from vitalake.loading.merge import detect_changes
from vitalake.operators.differences import IS_NEW, IS_UPDATED
from vitalake.operators.frames import create_small_df
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import LOGS, Warehouse
from vitalake.streaming.runner import build_foreach_batch_writer
from vitalake.tables import BATCH_COLUMN, VERSION_COLUMN, SourceTable


def build_upsert_writer(
    table: SourceTable, stream_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts a stream of extract batches into the raw table.

    Rows are versioned by batch number, so a late-arriving older batch never overwrites a newer one.
    """
    raw_table = warehouse.raw(table.name)
    if not raw_table.exists():
        raw_table.replace(create_small_df(warehouse.spark, [], table.schema))

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not raw_table.holds(label):
            latest_df = warehouse.without_erased(
                table.name, get_latest_rows(batch_df, table.key)
            )
            raw_table.upsert(
                detect_changes(
                    raw_table, latest_df.withColumnRenamed(BATCH_COLUMN, VERSION_COLUMN)
                ).drop(IS_NEW, IS_UPDATED),
                label,
            )

    return build_foreach_batch_writer(
        stream_df, warehouse, f"{table.name}_upsert", upsert_batch
    )


def get_delivery_log(table: SourceTable, warehouse: Warehouse) -> StoredTable:
    return warehouse.table(LOGS, f"{table.name}_deliveries")


def build_deduplication_writer(
    table: SourceTable, stream_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends rows to the delivery log, deduplicated by key and batch number with no time limit.

    Duplicates share a batch number, so the lookup skips log files that contain only other batches.
    """
    delivery_log = get_delivery_log(table, warehouse)
    dedup_keys = [table.key, BATCH_COLUMN]
    delivery_log.create_if_absent(stream_df.schema)

    def append_new_rows(batch_df: DataFrame, label: str) -> None:
        if not delivery_log.holds(label):
            logged_df = apply_bloom_filter(
                delivery_log.read().where(
                    F.col(BATCH_COLUMN).isin(get_batch_numbers(batch_df))
                ),
                batch_df,
                dedup_keys,
            )
            new_df = batch_df.distinct().join(logged_df, dedup_keys, "left_anti")
            delivery_log.append(new_df.select(*batch_df.columns), label)

    return build_foreach_batch_writer(
        stream_df, warehouse, f"{table.name}_log", append_new_rows
    )
