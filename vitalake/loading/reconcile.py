"""Reconciliation of the raw layer with its source.

Merges cannot detect deletes, and cursor-based loads miss some updates. A periodic full comparison catches both.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.loading.extract import Source, for_each_table
from vitalake.loading.log import TableLoad
from vitalake.loading.selection import Selection, apply_selection
from vitalake.operators.differences import find_mismatched_keys
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import QUALITY, Warehouse
from vitalake.tables import SourceTable

ONLY_IN_SOURCE = "only_in_source"
ONLY_IN_WAREHOUSE = "only_in_warehouse"
DIFFERENT = "different"
IN_STEP = "in_step"
OUT_OF_STEP = "out_of_step"
REPAIRED = "repaired"


def reconcile_tables(
    source: Source,
    warehouse: Warehouse,
    table_names: Sequence[str] | None = None,
    selections: Mapping[str, Selection] | None = None,
    repair: bool = False,
) -> list[TableLoad]:
    """Reconcile the given tables (default: all loaded tables) and write mismatched keys to ``<table>_differences``.

    Each result counts the rows to insert, update and delete; ``repair`` also applies those changes.
    ``selections`` define which rows must be present and up to date. A key is deleted only if it is missing from
    the unfiltered source.
    """

    def reconcile_table(table: SourceTable) -> TableLoad:
        target = warehouse.raw(table.name)
        source_df = source.read(table.name)
        expected_df = warehouse.without_erased(
            table.name, apply_selection(table, source_df, selections, source)
        )
        diff_df = find_differences(table, expected_df, target.read())
        if table.name in (selections or {}):
            ignored_df = source_df.select(
                F.col(table.key).alias("row_id"),
                F.lit(ONLY_IN_WAREHOUSE).alias("difference"),
            )
            diff_df = diff_df.join(
                ignored_df, ["row_id", "difference"], "left_anti"
            ).select(*diff_df.columns)
        diff_df = warehouse.store(f"{table.name}_differences", diff_df, QUALITY)
        diff_types = {
            "inserted": ONLY_IN_SOURCE,
            "updated": DIFFERENT,
            "removed": ONLY_IN_WAREHOUSE,
        }
        counts = diff_df.agg(
            *(
                F.count_if(F.col("difference") == diff_type)
                for diff_type in diff_types.values()
            )
        ).first()
        status = OUT_OF_STEP if any(counts) else IN_STEP
        if repair and status == OUT_OF_STEP:
            _repair_differences(table, target, source_df, diff_df)
            status = REPAIRED
        return TableLoad(table.name, status, **dict(zip(diff_types, counts)))

    return for_each_table(
        warehouse.spark, table_names or list(warehouse.raw_tables()), reconcile_table
    )


def find_differences(
    table: SourceTable, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return one row per key that differs between ``source_df`` and ``target_df``, with its ``difference`` type."""
    diff_type = (
        F.when(~F.col("in_copy"), ONLY_IN_SOURCE)
        .when(~F.col("in_original"), ONLY_IN_WAREHOUSE)
        .otherwise(DIFFERENT)
    )
    return find_mismatched_keys(source_df, target_df, table.key).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        diff_type.alias("difference"),
    )


def _repair_differences(
    table: SourceTable, target: StoredTable, source_df: DataFrame, diff_df: DataFrame
) -> None:
    """Upsert the source rows for the keys in ``diff_df``, and delete the keys that are missing from the source."""
    keys_df = diff_df.select(F.col("row_id").alias(table.key))
    target.upsert(source_df.join(keys_df, table.key, "left_semi"))
    target.remove(keys_df.join(target.last_changes(), table.key, "left_anti"))
