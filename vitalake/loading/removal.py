"""Warehouse deletions: propagating source deletes and erasing customers (right to be forgotten)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import MaterializationScope, materialize
from vitalake.operators.lookup import lookup_join
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.session import run_concurrently
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    SODIUM,
    VERSION_COLUMN,
    SourceTable,
)

_ERASED_COUNT_COLUMNS = {
    CHECKUPS: "checkups_erased",
    PRESSURE: "bp_erased",
    GLUCOSE: "glucose_erased",
    LIPIDS: "lipid_erased",
    SODIUM: "sodium_erased",
}


class ErasureIncomplete(RuntimeError):
    """Rows were erased from the tables but may remain in directories that this run is not allowed to delete."""


def propagate_deletes(
    table: SourceTable, target: StoredTable, snapshot_df: DataFrame
) -> DataFrame:
    """Delete and report the rows whose keys are missing from ``snapshot_df``, which must be full and unfiltered."""
    deleted_df = materialize(
        target.read_versioned()
        .join(snapshot_df, table.key, "left_anti")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"bigint({table.parent.key if table.parent else 'NULL'}) AS parent_id",
            f"{VERSION_COLUMN} AS last_batch_no",
        )
    )
    if not deleted_df.isEmpty():
        target.remove(deleted_df.selectExpr(f"row_id AS {table.key}"))
    return deleted_df


def erase_customers(
    warehouse: Warehouse, customer_ids: DataFrame, marts: Sequence[StoredTable]
) -> DataFrame:
    """Erase customers from ``marts`` and the raw layer, cascading to raw checkups and readings; return row counts.

    The keys are recorded first, so later loads exclude them and an interrupted erasure can be completed by rerunning.
    The library never deletes directories from earlier runs. If any exist, or other tables are derived from the raw
    layer, this erases what it can and then raises ``ErasureIncomplete`` with their paths.
    """
    with MaterializationScope() as scope:
        keys_by_table = {
            CUSTOMERS: scope.save(
                customer_ids.select("customer_id").dropna().distinct()
            )
        }
        for table in _ERASED_COUNT_COLUMNS:
            parent_df, join_keys = keys_by_table[table.parent], [table.parent.key]
            child_df = apply_bloom_filter(
                warehouse.raw(table.name).read().select(table.key, *join_keys),
                parent_df,
                join_keys,
            )
            keys_by_table[table] = scope.save(
                lookup_join(child_df, parent_df, join_keys)
            )
        count_dfs = (
            keys_by_table[table].groupBy("customer_id").agg(F.count("*").alias(name))
            for table, name in _ERASED_COUNT_COLUMNS.items()
        )
        joined_df = reduce(
            lambda acc, df: acc.join(df, "customer_id", "left"),
            count_dfs,
            keys_by_table[CUSTOMERS],
        )
        report_df = materialize(joined_df.fillna(0))
        for table, keys_df in keys_by_table.items():
            warehouse.erased_keys(table.name).upsert(keys_df.select(table.key))

    targets = {
        warehouse.raw(table.name): table for table in keys_by_table
    } | dict.fromkeys(marts, CUSTOMERS)

    def purge_erased_rows(target: StoredTable) -> list[str]:
        target.remove(warehouse.erased_keys(targets[target].name).read())
        target.compact()
        target.discard_superseded()
        return [(target.folder / name).path for name in target.superseded()]

    remaining_paths = [
        path
        for paths in run_concurrently(warehouse.spark, purge_erased_rows, targets)
        for path in paths
    ]
    remaining_paths += sorted(
        set(warehouse.derived_folders()) - {mart.folder.path for mart in marts}
    )
    if remaining_paths:
        raise ErasureIncomplete(
            f"Remove or rebuild these folders to finish the erasure: {', '.join(remaining_paths)}"
        )
    return report_df
