"""Incremental mart refreshes that rebuild only the customers affected by a batch.

Materialized intermediates contain names and measurements, so they are deleted at the end of each refresh.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.loading.batches import batch_label, get_batch_numbers
from vitalake.loading.history import (
    VALIDITY_COLUMNS,
    change_points,
    build_row_versions,
    versions_as_of_batches,
)
from vitalake.operators.frames import MaterializationScope, union_all
from vitalake.operators.lookup import lookup_join
from vitalake.plans.affected import (
    MART_CHECKUP_COLUMNS,
    filter_to_affected_customers,
    get_affected_snapshots,
)
from vitalake.plans.customers import (
    DIMENSION_INPUTS,
    FLAGGED_READING_TABLES,
    build_dimension,
    raised_flags,
)
from vitalake.plans.risk_profile import risk_profile
from vitalake.plans.staging import with_run_timestamp
from vitalake.sources.stored import StoredTable
from vitalake.tables import BATCH_COLUMN, CHECKUPS, CUSTOMERS, Tables


def refresh_risk_profile(
    mart: StoredTable, base_tables: Tables, batches: Tables, as_of: date
) -> list[int]:
    """Upsert all pending batches at once into ``mart``, initially built from ``base_tables``; return their numbers."""
    if pending := _pending_batches(mart, batches):
        with MaterializationScope() as scope:
            _, merged = get_affected_snapshots(
                base_tables, batches, pending, scope.save
            )
            mart.upsert(
                with_run_timestamp(risk_profile(merged, as_of)), batch_label(pending[0])
            )
        # The first upsert writes all rows; empty upserts mark the remaining batches as applied.
        for batch_number in pending[1:]:
            mart.upsert(mart.last_changes().limit(0), batch_label(batch_number))
    return pending


def refresh_dimension(
    mart: StoredTable, base_tables: Tables, batches: Tables, as_of: date
) -> list[int]:
    """Upsert each pending batch into ``mart``, initially built from ``base_tables``; return their numbers.

    Rows for all pending batches are computed together, so a backlog needs no extra scans of the
    large tables. Each batch is then upserted separately.
    """
    if pending := _pending_batches(mart, batches):
        with MaterializationScope() as scope:
            affected_base, affected_batches = filter_to_affected_customers(
                base_tables, batches, pending, scope.save
            )
            rebuilt = scope.save(
                rebuild_dimension_rows(
                    affected_base, affected_batches, pending, as_of, scope
                ),
                [BATCH_COLUMN],
            )
            for batch_number in pending:
                mart.upsert(
                    with_run_timestamp(
                        rebuilt.where(F.col(BATCH_COLUMN) == batch_number).drop(
                            BATCH_COLUMN
                        )
                    ),
                    batch_label(batch_number),
                )
    return pending


def rebuild_dimension_rows(
    base_tables: Tables,
    batches: Tables,
    batch_numbers: Sequence[int],
    as_of: date,
    scope: MaterializationScope,
) -> DataFrame:
    """For each batch in ``batch_numbers``, return the affected customers' dimension rows after it is applied."""
    versions = {
        table: build_row_versions(
            base_tables[table.name], batches[table.name], table.key
        )
        for table in DIMENSION_INPUTS
    }
    customers = versions[CUSTOMERS]
    checkups = versions[CHECKUPS].select(*MART_CHECKUP_COLUMNS, *VALIDITY_COLUMNS)
    flags = union_all(
        raised_flags(table, versions[table], *VALIDITY_COLUMNS)
        for table in FLAGGED_READING_TABLES
    )
    flags = scope.save(flags.distinct())

    affected_customers = scope.save(
        _affected_customers_by_batch(customers, checkups, flags)
        .where(F.col(BATCH_COLUMN).isin(*batch_numbers))
        .groupBy("customer_id")
        .agg(F.collect_set(BATCH_COLUMN).alias("affected_in"))
    )
    affected_checkups = scope.save(
        lookup_join(
            checkups,
            affected_customers,
            ["customer_id"],
            probe=base_tables[CHECKUPS.name],
        )
    )
    affected_flags = flags.join(
        affected_checkups.select("checkup_id", "affected_in"), "checkup_id"
    )
    inputs = (
        customers.join(affected_customers, "customer_id"),
        affected_checkups,
        affected_flags,
    )
    return build_dimension(
        *(versions_as_of_batches(df, "affected_in") for df in inputs),
        as_of,
        BATCH_COLUMN,
    )


def _pending_batches(mart: StoredTable, batches: Tables) -> list[int]:
    batch_numbers = get_batch_numbers(
        union_all(df.select(BATCH_COLUMN) for df in batches.values())
    )
    return [
        batch_number
        for batch_number in batch_numbers
        if not mart.holds(batch_label(batch_number))
    ]


def _affected_customers_by_batch(
    customers: DataFrame, checkups: DataFrame, flags: DataFrame
) -> DataFrame:
    """Pair each batch number with the customers that have a row version starting or ending in that batch.

    Reassigning a reading or checkup closes a version for one customer and opens one for another, affecting both.
    """
    checkup_customers = checkups.select("checkup_id", "customer_id")
    flag_changes = (
        change_points(flags, "checkup_id")
        .join(checkup_customers, "checkup_id")
        .drop("checkup_id")
    )
    return union_all(
        [
            flag_changes,
            *(change_points(df, "customer_id") for df in (customers, checkups)),
        ]
    )
