"""Predefined jobs that load or export a directory of extracts.

``output`` is the warehouse or export directory; if omitted, the job creates a new one. Jobs that apply subsequent
batches first run an initial load of any source table missing from the raw layer.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.loading.cursor import load_batches_by_cursor, missed_changes
from vitalake.loading.destinations import export_tables, load_into_database
from vitalake.loading.extract import (
    LatestBatchRows,
    Mode,
    load_and_record,
    require_loaded,
    init_raw_layer,
)
from vitalake.loading.history import change_audit, build_version_history
from vitalake.loading.log import LOADED
from vitalake.loading.reconcile import find_differences
from vitalake.loading.removal import propagate_deletes
from vitalake.loading.selection import (
    SORTED_SELECTIONS,
    NEWEST_ROWS,
    RECENT_CHECKUPS,
    Selection,
    get_row_positions,
)
from vitalake.loading.summaries import (
    summarize_loads,
    preview_tables,
    spot_check,
    summarize_tables,
)
from vitalake.operators.frames import union_all
from vitalake.session import run_concurrently, make_temp_path
from vitalake.sources.database import Database, create_embedded_database
from vitalake.sources.exports import LOAD_ID, FileExport
from vitalake.sources.extracts import Extracts, Snapshots
from vitalake.sources.warehouse import Warehouse, read_raw_tables
from vitalake.tables import (
    BATCH_COLUMN,
    CHECKUPS,
    CUSTOMERS,
    SODIUM,
    SOURCE_TABLES,
    SourceTable,
)

CUSTOMER_DETAIL_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "gender",
)
INITIAL_LOAD_ID = 0


def extract_all_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all six source tables as is into the raw layer, publish them as ``raw_<table>`` and return a summary."""
    warehouse = Warehouse(spark, output)
    load_and_record(Extracts(spark, data_dir), warehouse)
    summary_df = summarize_tables(warehouse.publish_raw_tables())
    return summary_df.select(
        "table_name", F.lit(LOADED).alias("status"), *summary_df.columns[1:]
    )


def merge_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the subsequent extracts of all six tables by key, and return the change counts per table."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    init_raw_layer(extracts, warehouse)
    return load_and_record(LatestBatchRows(extracts), warehouse).selectExpr(
        "table_name",
        "inserted",
        "updated",
        "row_count - inserted - updated AS unchanged",
        "row_count",
    )


def merge_with_new_column(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the sodium extracts, evolving the schema to include any new columns, and return the raw table."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    init_raw_layer(extracts, warehouse, [SODIUM.name])
    load_and_record(LatestBatchRows(extracts), warehouse, [SODIUM.name])
    return warehouse.raw(SODIUM.name).read()


def full_refresh_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite every raw table with its latest extract, and count the keys added and removed.

    Previous rows are no longer visible through any table or published name. Files written by an earlier
    application remain on disk but are not read.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    init_raw_layer(extracts, warehouse)
    log_df = load_and_record(LatestBatchRows(extracts), warehouse, mode=Mode.REPLACE)
    return log_df.selectExpr(
        "table_name",
        "row_count - inserted + removed AS rows_before",
        "row_count AS rows_after",
        "removed AS keys_removed",
        "inserted AS keys_added",
    )


def incremental_cursor_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge only the batch rows at or past each table's high-water mark, and return a per-batch report."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    init_raw_layer(extracts, warehouse)

    def load_table(table: SourceTable) -> DataFrame:
        batches_df = warehouse.without_erased(table.name, extracts.batches(table.name))
        return load_batches_by_cursor(table, warehouse.raw(table.name), batches_df)

    return union_all(run_concurrently(spark, load_table, SOURCE_TABLES.values()))


def incremental_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a single load of all rows at or past each table's high-water mark, and return its log entries."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    init_raw_layer(extracts, warehouse)
    log_df = load_and_record(
        LatestBatchRows(extracts), warehouse, mode=Mode.INCREMENTAL
    )
    return log_df.select("table_name", "status", "inserted", "updated", "row_count")


def _extract_selected(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    selections: Mapping[str, Selection],
) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, output)
    load_and_record(
        Extracts(spark, data_dir), warehouse, list(selections), Mode.REPLACE, selections
    )
    return {name: warehouse.raw(name).read() for name in selections}


def filtered_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the checkups from 2020 onwards, and return the stored table."""
    return _extract_selected(spark, data_dir, output, RECENT_CHECKUPS)[CHECKUPS.name]


def ordered_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all six tables sorted, for consumers that read files sequentially, and return each row's position."""
    return get_row_positions(
        _extract_selected(spark, data_dir, output, SORTED_SELECTIONS)
    )


def limited_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the most recent checkups and readings, and return each row's position."""
    return get_row_positions(_extract_selected(spark, data_dir, output, NEWEST_ROWS))


def raw_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw tables in a warehouse or extract directory, each with its row count and three sample rows."""
    return preview_tables(read_raw_tables(spark, data_dir))


def export_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every table as load 0 and each of its batches as a subsequent load, and summarize the exported data."""
    extracts = Extracts(spark, data_dir)
    export = FileExport(spark, output or make_temp_path(spark, "export"))

    def export_and_read(table: SourceTable) -> DataFrame:
        source_df = extracts.read(table.name)
        batches_df = extracts.batches(table.name)
        initial_batch_df = batches_df.where(f"{BATCH_COLUMN} = {INITIAL_LOAD_ID}")
        initial_load_df = (
            source_df
            if initial_batch_df.isEmpty()
            else union_all([source_df, initial_batch_df])
        )
        export.write_many(
            table.name, initial_load_df.withColumn(LOAD_ID, F.lit(INITIAL_LOAD_ID))
        )
        export.write_many(
            table.name,
            batches_df.where(f"{BATCH_COLUMN} != {INITIAL_LOAD_ID}").withColumn(
                LOAD_ID, F.col(BATCH_COLUMN)
            ),
        )
        return export.read(table.name, table.schema)

    return summarize_loads(
        dict(
            zip(
                SOURCE_TABLES,
                run_concurrently(spark, export_and_read, SOURCE_TABLES.values()),
            )
        )
    )


def _export_as_text(
    spark: SparkSession, data_dir: str, output: str | None, file_format: str
) -> DataFrame:
    export = FileExport(spark, output or make_temp_path(spark, "export"), file_format)
    load_id, results = export_tables(Extracts(spark, data_dir), export)
    require_loaded(results)
    return spot_check(
        {
            name: export.read(name, table.schema, load_id)
            for name, table in SOURCE_TABLES.items()
        }
    )


def export_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all six tables to JSON Lines as a new load, read them back and return a spot check of every row."""
    return _export_as_text(spark, data_dir, output, "jsonl")


def export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all six tables to CSV as a new load, read them back and return a spot check of every row."""
    return _export_as_text(spark, data_dir, output, "csv")


def recurring_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "jsonl",
) -> DataFrame:
    """Export the source tables and then their later snapshots to the same directory, and summarize both loads."""
    extracts = Extracts(spark, data_dir)
    export = FileExport(spark, output or make_temp_path(spark, "export"), file_format)
    runs = [
        (source, export_tables(source, export))
        for source in (extracts, Snapshots(extracts))
    ]
    summaries = []
    for run_number, (source, (load_id, results)) in enumerate(runs, 1):
        require_loaded(results)
        schemas = {name: source.read(name).schema.toDDL() for name in SOURCE_TABLES}
        tables = {
            name: export.read(name, schema, load_id).drop(LOAD_ID)
            for name, schema in schemas.items()
        }
        run_exprs = (
            f"{run_number} AS run_no",
            "table_name",
            f"bigint({load_id}) AS load_id",
        )
        summaries.append(
            summarize_tables(tables).selectExpr(
                *run_exprs, "row_count", "null_cells", "min_key", "max_key"
            )
        )
    return union_all(summaries)


def database_merge_load(
    spark: SparkSession, data_dir: str, destination: Database | None = None
) -> DataFrame:
    """Load customers into a database, upsert their subsequent extracts, and return the resulting table.

    ``destination`` defaults to an embedded database, which is only accessible from a ``local`` session.
    """
    extracts = Extracts(spark, data_dir)
    database = destination or create_embedded_database(spark)
    if not database.exists(CUSTOMERS.name):
        require_loaded(load_into_database(extracts, database, [CUSTOMERS.name]))
    require_loaded(
        load_into_database(LatestBatchRows(extracts), database, [CUSTOMERS.name])
    )
    return database.read(CUSTOMERS.name)


def customer_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each customer's details with the batch range in which it was valid (SCD Type 2)."""
    extracts = Extracts(spark, data_dir)
    initial_df = extracts[CUSTOMERS.name]
    batches_df = extracts.batches(CUSTOMERS.name)
    history_df = build_version_history(
        initial_df, batches_df, CUSTOMERS.key, CUSTOMER_DETAIL_COLUMNS
    )
    return Warehouse(spark, output).store("customer_version_history", history_df)


def _compare_with_batches(
    spark: SparkSession, data_dir: str, compare: Callable[..., DataFrame]
) -> DataFrame:
    extracts = Extracts(spark, data_dir)

    def compare_table(table: SourceTable) -> DataFrame:
        return compare(table, extracts[table.name], extracts.batches(table.name))

    return union_all(run_concurrently(spark, compare_table, SOURCE_TABLES.values()))


def batch_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every batch row as new, updated or unchanged, and list the columns that changed."""
    return _compare_with_batches(spark, data_dir, change_audit)


def cursor_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that would be missing or stale after a cursor-based load."""
    return _compare_with_batches(spark, data_dir, missed_changes)


def ensure_merged_warehouse(extracts: Extracts, warehouse_dir: str | None) -> Warehouse:
    """Return the warehouse in ``warehouse_dir``, first loading any missing tables and merging all their extracts."""
    warehouse = Warehouse(extracts.spark, warehouse_dir)
    if missing_tables := [
        name for name in SOURCE_TABLES if not warehouse.raw(name).exists()
    ]:
        for source in (extracts, LatestBatchRows(extracts)):
            load_and_record(source, warehouse, missing_tables)
    return warehouse


def snapshot_differences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a warehouse with the later source snapshot, and return the keys of deleted, updated and new rows."""
    extracts = Extracts(spark, data_dir)
    raw = ensure_merged_warehouse(extracts, output).raw_tables()
    snapshots = Snapshots(extracts)
    return union_all(
        find_differences(table, snapshots.read(name), raw[name])
        for name, table in SOURCE_TABLES.items()
    )


def source_deletions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the raw table rows that are missing from the later source snapshot, and return their keys."""
    extracts = Extracts(spark, data_dir)
    warehouse = ensure_merged_warehouse(extracts, output)
    snapshots = Snapshots(extracts)
    warehouse.publish_raw_tables()

    def apply_deletes(table: SourceTable) -> DataFrame:
        return propagate_deletes(
            table, warehouse.raw(table.name), snapshots.read(table.name)
        )

    return union_all(run_concurrently(spark, apply_deletes, SOURCE_TABLES.values()))
