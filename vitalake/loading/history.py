"""Track row-level changes across extracts.

Batches are deduplicated before any window function is applied, so a key has at most one row per batch even if it
was delivered multiple times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.loading.batches import as_struct, get_redelivered_rows
from vitalake.operators.frames import union_all
from vitalake.tables import BATCH_COLUMN, SourceTable

REPLACED_IN = "replaced_in"
VALIDITY_COLUMNS = (BATCH_COLUMN, REPLACED_IN)


def build_row_versions(start: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Return every row version with its ``VALIDITY_COLUMNS``: the batches, if any, that created and superseded it."""
    first_batches = batches.groupBy(key).agg(F.min(BATCH_COLUMN).alias(REPLACED_IN))
    next_batch = F.lead(BATCH_COLUMN).over(
        Window.partitionBy(key).orderBy(BATCH_COLUMN)
    )
    return union_all(
        [
            start.join(first_batches, key, "left"),
            batches.distinct().withColumn(REPLACED_IN, next_batch),
        ]
    )


def versions_as_of_batches(versions: DataFrame, batch_numbers_col: str) -> DataFrame:
    """Explode ``build_row_versions`` output on ``batch_numbers_col``, keeping the versions valid as of each batch."""
    return (
        versions.withColumnRenamed(BATCH_COLUMN, "brought_in")
        .withColumn(BATCH_COLUMN, F.explode(batch_numbers_col))
        .where(f"brought_in IS NULL OR brought_in <= {BATCH_COLUMN}")
        .where(f"{REPLACED_IN} IS NULL OR {REPLACED_IN} > {BATCH_COLUMN}")
        .drop("brought_in", REPLACED_IN, batch_numbers_col)
    )


def change_points(versions: DataFrame, column: str) -> DataFrame:
    """Return ``column`` for each version from ``build_row_versions``, once per batch that created or superseded it."""
    changed = versions.where(f"{BATCH_COLUMN} IS NOT NULL OR {REPLACED_IN} IS NOT NULL")
    return changed.select(
        column, F.explode(F.array(*VALIDITY_COLUMNS)).alias(BATCH_COLUMN)
    ).where(F.isnotnull(BATCH_COLUMN))


def _with_previous_state(
    start: DataFrame, batches: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Pair each ``state`` of a key with its ``previous`` one. Initial rows have a null batch number and sort first."""
    state_expr = as_struct(columns, "state")
    states = union_all(
        [
            start.selectExpr(key, state_expr),
            batches.selectExpr(key, BATCH_COLUMN, state_expr).distinct(),
        ]
    )
    return states.withColumn(
        "previous", F.lag("state").over(Window.partitionBy(key).orderBy(BATCH_COLUMN))
    )


def build_version_history(
    start: DataFrame, batches: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of ``tracked_cols`` and its valid batch range."""
    key_window = Window.partitionBy(key).orderBy(BATCH_COLUMN)
    return (
        _with_previous_state(start, batches, key, tracked_cols)
        .where("state IS DISTINCT FROM previous")
        .select(
            key,
            F.row_number().over(key_window).alias("version_no"),
            "state.*",
            F.zeroifnull(BATCH_COLUMN).alias("valid_from_batch"),
            F.lead(BATCH_COLUMN).over(key_window).alias("valid_to_batch"),
        )
        .withColumn("is_current", F.isnull("valid_to_batch"))
    )


def change_audit(table: SourceTable, start: DataFrame, batches: DataFrame) -> DataFrame:
    """Classify each batch row as 'insert', 'update' or 'unchanged', listing the changed columns for updates."""
    redelivered = get_redelivered_rows(start, batches, table.key)
    diff_exprs = ", ".join(
        f"if(state.{column} <=> previous.{column}, NULL, '{column}')"
        for column in table.columns
    )
    return (
        _with_previous_state(redelivered, batches, table.key, list(table.columns))
        .where(F.isnotnull(BATCH_COLUMN))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            BATCH_COLUMN,
            "CASE WHEN previous IS NULL THEN 'insert' WHEN state = previous THEN 'unchanged' ELSE 'update' END"
            " AS change_type",
            f"if(state != previous, concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
        )
    )
