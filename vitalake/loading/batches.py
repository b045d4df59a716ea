"""Helpers for numbered extract batches. Each row is the full record for its key and may be delivered more than once."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from vitalake.operators.keyed import latest_per_key, upsert
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.tables import BATCH_COLUMN, SOURCE_TABLES, Tables


def get_batch_numbers(batches: DataFrame) -> list[int]:
    """Return the distinct batch numbers in the order in which they are applied."""
    return sorted(
        batch_no for (batch_no,) in batches.select(BATCH_COLUMN).distinct().collect()
    )


def batch_label(batch_no: int) -> str:
    """Return the label that a stored table uses to record a completed batch."""
    return f"batch-{batch_no}"


def select_batch(batches: DataFrame, batch_no: int) -> DataFrame:
    """Return the deduplicated rows of one batch."""
    return batches.where(f"{BATCH_COLUMN} = {batch_no}").drop(BATCH_COLUMN).distinct()


def get_latest_rows(batches: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, which is the net effect of applying all batches in order."""
    return latest_per_key(batches, [key], BATCH_COLUMN)


def preview_merge(start: Tables, batches: Tables) -> Tables:
    """Return the result of upserting all ``batches`` into their ``start`` tables, without writing anything."""
    keys = {name: SOURCE_TABLES[name].key for name in batches}
    return {
        name: upsert(
            start[name], get_latest_rows(batches[name], key).drop(BATCH_COLUMN), [key]
        )
        for name, key in keys.items()
    }


def get_redelivered_rows(start: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``start`` whose key appears in any batch. Batch keys are deduplicated to avoid join skew."""
    return apply_bloom_filter(start, batches, [key]).join(
        batches.select(key).distinct(), key, "left_semi"
    )


def as_struct(columns: Iterable[str], alias: str) -> str:
    """Build a SQL expression that packs columns into a struct, for null-safe, field-by-field comparison."""
    return f"struct({', '.join(f'`{column}`' for column in columns)}) AS {alias}"
