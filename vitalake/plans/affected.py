"""Filter the raw tables to the customers affected by incremental extracts.

A customer's mart rows do not depend on other customers, so a mart built from the filtered tables matches a full
build for the affected customers. The large tables are still scanned, but only the affected subset is shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.loading.batches import preview_merge
from vitalake.operators.frames import materialize, union_all
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.session import run_concurrently
from vitalake.tables import (
    BATCH_COLUMN,
    CHECKUPS,
    CUSTOMERS,
    READING_TABLES,
    SourceTable,
    Tables,
)

MART_CHECKUP_COLUMNS = (
    "checkup_id",
    "customer_id",
    "checkup_date",
    "height_cm",
    "weight_kg",
)

Materializer = Callable[[DataFrame], DataFrame]


def filter_to_affected_customers(
    base: Tables,
    batches: Tables,
    batch_ids: Sequence[int] | None = None,
    materializer: Materializer = materialize,
) -> tuple[Tables, Tables]:
    """Filter ``base`` and ``batches`` to the customers potentially affected by ``batch_ids`` (all batches by default).

    A reassigned row affects both its old and its new customer. The customer tables contain only the affected customers.
    The other tables contain a superset of the rows that ever belonged to them, with the columns that the marts read.
    ``materializer`` is applied to the affected ids and to each filtered base table.
    """
    customer_keys = [CUSTOMERS.key]
    checkup_keys = [CHECKUPS.key]
    reading_tables = [table for table in READING_TABLES if table.name in batches]
    pending = {
        name: df.where(F.col(BATCH_COLUMN).isin(*batch_ids)) if batch_ids else df
        for name, df in batches.items()
    }

    def get_parent_history(table: SourceTable) -> DataFrame:
        """Return every (key, parent key) pair from the base table and the batches."""
        return union_all(
            tables[table.name].select(table.key, table.parent.key)
            for tables in (base, batches)
        )

    changed_readings = [
        apply_bloom_filter(get_parent_history(table), pending[table.name], [table.key])
        for table in reading_tables
    ]
    checkup_ids = union_all(
        df.select("checkup_id") for df in (pending[CHECKUPS.name], *changed_readings)
    )
    customer_refs = (
        pending[CUSTOMERS.name],
        apply_bloom_filter(get_parent_history(CHECKUPS), checkup_ids, checkup_keys),
    )
    ids = materializer(
        union_all(df.select("customer_id") for df in customer_refs).dropna().distinct()
    )

    checkups = materializer(
        apply_bloom_filter(
            base[CHECKUPS.name].select(*MART_CHECKUP_COLUMNS), ids, customer_keys
        )
    )
    affected_checkups = union_all(
        [checkups, apply_bloom_filter(batches[CHECKUPS.name], ids, customer_keys)]
    )
    filtered = {
        table.name: apply_bloom_filter(
            base[table.name], affected_checkups, checkup_keys
        ).select(table.key, "checkup_id", *table.required)
        for table in reading_tables
    }
    filtered[CUSTOMERS.name] = apply_bloom_filter(
        base[CUSTOMERS.name], ids, customer_keys
    ).join(ids, customer_keys, "left_semi")
    materialized = dict(
        zip(
            filtered,
            run_concurrently(ids.sparkSession, materializer, filtered.values()),
        )
    )
    customer_changes = batches[CUSTOMERS.name].join(ids, customer_keys, "left_semi")
    return materialized | {CHECKUPS.name: checkups}, {
        **batches,
        CUSTOMERS.name: customer_changes,
    }


def get_affected_snapshots(
    base: Tables,
    batches: Tables,
    batch_ids: Sequence[int] | None = None,
    materializer: Materializer = materialize,
) -> tuple[Tables, Tables]:
    """Return the tables from ``filter_to_affected_customers`` before and after merging all batches."""
    before, changes = filter_to_affected_customers(
        base, batches, batch_ids, materializer
    )
    return before, preview_merge(before, changes)
