"""Incremental loading of the rows at or above a table's high watermark.

The watermark is the maximum cursor value in the stored table, so it needs no separate state. Cursor-based loads
miss backdated rows and updates that do not advance the cursor; ``missed_changes`` detects these. A full merge is
therefore the default load mode.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.loading.batches import (
    as_struct,
    batch_label,
    get_batch_numbers,
    get_redelivered_rows,
)
from vitalake.operators.frames import materialize, union_all
from vitalake.sources.stored import StoredTable
from vitalake.tables import BATCH_COLUMN, VERSION_COLUMN, SourceTable


def filter_by_watermark(
    table: SourceTable, target: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the ``source`` rows at or above the watermark of ``target``, or all rows if there is no watermark.

    The watermark is inlined as a literal so that the filter can be pushed down to a database or Parquet scan.
    """
    [watermark] = target.agg(F.max(table.cursor).cast("string")).first()
    cursor = source.schema[table.cursor]
    return (
        source
        if watermark is None
        else source.where(F.col(cursor.name) >= F.lit(watermark).cast(cursor.dataType))
    )


def mark_accepted_rows(
    table: SourceTable, start: DataFrame, batches: DataFrame
) -> DataFrame:
    """Deduplicate batch rows and add the watermark before each batch (``mark``) and an accepted flag (``taken``).

    Regardless of which rows are accepted, the watermark after a batch is the greater of the previous watermark
    and the batch's maximum cursor. All watermarks can therefore be derived from per-batch maxima without loading
    anything, and these rows are few enough to sort in a single partition.
    """
    cursor_values = union_all(
        [start.select(table.cursor), batches.select(BATCH_COLUMN, table.cursor)]
    )
    preceding_window = Window.orderBy(F.asc_nulls_first(BATCH_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        cursor_values.groupBy(BATCH_COLUMN)
        .agg(F.max(table.cursor).alias("peak"))
        .select(BATCH_COLUMN, F.max("peak").over(preceding_window).alias("mark"))
    )
    is_accepted = F.expr(f"mark IS NULL OR coalesce({table.cursor} >= mark, false)")
    return (
        batches.distinct()
        .join(watermarks, BATCH_COLUMN)
        .withColumn("taken", is_accepted)
    )


def load_batches_by_cursor(
    table: SourceTable, target: StoredTable, batches: DataFrame
) -> DataFrame:
    """Upsert the accepted rows in batch order and return one report row per batch."""
    start = target.read()
    flagged = materialize(
        mark_accepted_rows(table, start, batches), partition_by=[BATCH_COLUMN]
    )
    for batch_no in get_batch_numbers(flagged):
        accepted = (
            flagged.where(f"taken AND {BATCH_COLUMN} = {batch_no}")
            .drop("mark", "taken")
            .withColumnRenamed(BATCH_COLUMN, VERSION_COLUMN)
        )
        target.upsert(accepted, f"cursor-{batch_label(batch_no)}")

    first_accepted = (
        flagged.where("taken")
        .groupBy(table.key)
        .agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
    )
    inserts = first_accepted.join(start, table.key, "left_anti").selectExpr(
        BATCH_COLUMN, "1 AS added"
    )
    report_input = union_all(
        [
            start.selectExpr("1 AS added"),
            inserts,
            flagged.select(BATCH_COLUMN, "mark", "taken"),
        ]
    )
    return (
        report_input.groupBy(F.lit(table.name).alias("table_name"), BATCH_COLUMN)
        .agg(
            F.max("mark").alias("mark"),
            F.expr("count_if(taken) AS rows_taken"),
            F.expr("count_if(NOT taken) AS rows_skipped"),
            F.sum(F.count("added"))
            .over(Window.orderBy(F.asc_nulls_first(BATCH_COLUMN)))
            .alias("rows_after"),
        )
        .where(F.isnotnull(BATCH_COLUMN))
    )


def missed_changes(
    table: SourceTable, start: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the keys that a cursor-based load leaves 'missing' or 'stale' compared with merging every batch."""
    state_expr = as_struct(table.columns, "state")
    mismatches = (
        mark_accepted_rows(table, start, batches)
        .selectExpr(table.key, BATCH_COLUMN, "taken", state_expr)
        .groupBy(table.key)
        .agg(
            F.expr(f"max({BATCH_COLUMN}) AS last_batch_no"),
            F.expr(f"max_by(state, {BATCH_COLUMN}) AS merged"),
            F.expr(f"max_by(state, if(taken, {BATCH_COLUMN}, NULL)) AS last_taken"),
        )
        .where("merged IS DISTINCT FROM last_taken")
    )
    initial_states = get_redelivered_rows(start, batches, table.key).selectExpr(
        table.key, state_expr
    )
    return (
        mismatches.join(initial_states, table.key, "left")
        .withColumn("loaded", F.coalesce("last_taken", "state"))
        .where("merged IS DISTINCT FROM loaded")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            "if(loaded IS NULL, 'missing', 'stale') AS problem",
            "last_batch_no",
        )
    )
