"""Write strategies for stored tables: upsert by key or full overwrite."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitalake.loading.batches import batch_label, get_batch_numbers, select_batch
from vitalake.loading.log import LOADED, TableLoad
from vitalake.operators.differences import IS_NEW, IS_UPDATED, find_changed_rows
from vitalake.operators.frames import MaterializationScope, alias_columns
from vitalake.operators.frequent import count_matches
from vitalake.sources.stored import StoredTable
from vitalake.tables import BATCH_COLUMN, VERSION_COLUMN

LARGE_MERGE_FRACTION = 0.25
"""A merge that changes more than this fraction of the table's rows triggers immediate compaction."""


def overwrite_table(name: str, target: StoredTable, df: DataFrame) -> TableLoad:
    """Overwrite the table with ``df``, removing any keys that are not in it."""
    previous_df = target.read() if target.exists() else None
    observation = Observation()
    target.replace(df.observe(observation, F.count("*").alias("rows")))
    row_count = observation.get["rows"]
    if previous_df is None:
        return TableLoad(
            name, LOADED, row_count, inserted=row_count, updated=0, removed=0
        )
    previous_count, matched = count_matches(previous_df, target.read(), target.keys)
    return TableLoad(
        name,
        LOADED,
        row_count,
        inserted=row_count - matched,
        removed=previous_count - matched,
    )


def detect_changes(target: StoredTable, df: DataFrame) -> DataFrame:
    """Return the rows that would change ``target``. Rows with a ``VERSION_COLUMN`` never overwrite a later batch."""
    versioned_df = (
        df
        if VERSION_COLUMN in df.columns
        else df.withColumn(VERSION_COLUMN, F.lit(None).cast("int"))
    )
    return find_changed_rows(
        target.read_versioned(), versioned_df, target.keys, VERSION_COLUMN
    )


def merge_rows(name: str, target: StoredTable, df: DataFrame) -> TableLoad:
    """Upsert ``df``, which must have unique keys. No rows are deleted, and new columns are added to the schema.

    Most rows in a recurring load are unchanged, so only new or changed rows are written.
    A row counts as updated if it differs in a pre-existing column.
    """
    if not target.exists():
        return overwrite_table(name, target, df)
    previous_df = target.read()
    observation = Observation()
    metrics = {
        "inserted": F.count_if(IS_NEW),
        "updated": F.count_if(IS_UPDATED),
        "changed": F.count("*"),
    }
    target.upsert(
        detect_changes(target, df)
        .observe(observation, *alias_columns(metrics))
        .drop(IS_NEW, IS_UPDATED)
    )
    inserted, updated, changed = (observation.get[metric] for metric in metrics)
    previous_count = previous_df.count()
    if changed > LARGE_MERGE_FRACTION * previous_count:
        target.compact()
    return TableLoad(
        name, LOADED, previous_count + inserted, inserted, updated, removed=0
    )


def merge_batch_by_batch(target: StoredTable, batches_df: DataFrame) -> list[int]:
    """Upsert each pending batch separately, and return the batch numbers applied by this call.

    A batch's rows and its completion marker are committed atomically. An interrupted load therefore resumes
    from the first incomplete batch and produces the same result as an uninterrupted one.
    """
    pending = [
        number
        for number in get_batch_numbers(batches_df)
        if not target.holds(batch_label(number))
    ]
    if pending:
        with MaterializationScope() as scope:
            staged_df = scope.save(
                batches_df.where(F.col(BATCH_COLUMN) >= pending[0]),
                partition_by=[BATCH_COLUMN],
            )
            for number in pending:
                target.upsert(
                    select_batch(staged_df, number).withColumn(
                        VERSION_COLUMN, F.lit(number)
                    ),
                    batch_label(number),
                )
    return pending
