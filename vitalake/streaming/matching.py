"""Incremental join of a checkup stream with a lipid result stream.

A stream-stream outer join needs a watermark, which would drop late results and delay the newest checkups.
Instead, an unmatched checkup is written immediately, and its row is retracted if a matching result arrives later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalake.operators.frames import MaterializationScope, union_all
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.plans.visits import join_checkups
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import ANALYTICS, STREAMS, Warehouse
from vitalake.streaming.runner import build_foreach_batch_writer

MAX_RESULT_DELAY = "24 hours"

_CHECKUP_COLUMNS = ("checkup_id", "customer_id", "checkup_date")
_RESULT_COLUMNS = ("checkup_id", "reading_id", "ldl_cholesterol", "result_created_at")


def get_match_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        ANALYTICS, "checkup_lipid_matches", ["checkup_id", "reading_id"]
    )


def build_match_writer(
    checkups_df: DataFrame, results_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that left-joins dated checkups to the results entered within ``MAX_RESULT_DELAY``."""
    events_df = union_all(
        [
            checkups_df.where("checkup_date IS NOT NULL").select(*_CHECKUP_COLUMNS),
            results_df.withColumnRenamed("created_at", "result_created_at")
            .where("checkup_id IS NOT NULL AND result_created_at IS NOT NULL")
            .select(*_RESULT_COLUMNS),
        ]
    )
    match_table = get_match_table(warehouse)
    state_table = warehouse.table(STREAMS, "checkup_lipid_arrivals")
    for table in (match_table, state_table):
        table.create_if_absent(events_df.schema)

    def upsert_matches(batch_df: DataFrame, label: str) -> None:
        # Commit the matches first, so that ``state_table`` never contains a micro-batch that has yet to be joined.
        if not match_table.holds(label):
            with MaterializationScope() as scope:
                changes_df = _compute_match_changes(
                    batch_df,
                    scope.save(
                        apply_bloom_filter(state_table.read(), batch_df, ["checkup_id"])
                    ),
                    scope,
                )
                match_table.upsert(
                    changes_df, label, remove_where=F.isnull("checkup_date")
                )
        if not state_table.holds(label):
            state_table.append(batch_df, label)

    return build_foreach_batch_writer(
        events_df, warehouse, "checkup_lipid_matches", upsert_matches
    )


def _compute_match_changes(
    batch_df: DataFrame, state_df: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Return the matches in which either side is new, plus inserts and retractions of unmatched checkup rows."""
    new_checkups_df, prior_checkups_df = (
        df.where("reading_id IS NULL").select(*_CHECKUP_COLUMNS)
        for df in (batch_df, state_df)
    )
    new_results_df, prior_results_df = (
        df.where("reading_id IS NOT NULL").select(*_RESULT_COLUMNS)
        for df in (batch_df, state_df)
    )
    joined_dfs = [
        join_checkups(new_results_df, union_all([new_checkups_df, prior_checkups_df])),
        join_checkups(prior_results_df, new_checkups_df),
    ]
    within_max_delay = f"result_created_at BETWEEN checkup_date AND checkup_date + INTERVAL {MAX_RESULT_DELAY}"
    matches_df = scope.save(union_all(joined_dfs).where(within_max_delay))
    return union_all(
        [matches_df, _compute_unmatched_changes(new_checkups_df, matches_df)]
    )


def _compute_unmatched_changes(
    new_checkups_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return new unmatched checkups, plus tombstones (null ``checkup_date``) for prior checkups that now match."""
    matched_ids_df = matches_df.select(
        "checkup_id", F.lit(True).alias("is_matched")
    ).distinct()
    joined_df = new_checkups_df.join(matched_ids_df, "checkup_id", "full")
    return joined_df.where("is_matched IS NULL OR checkup_date IS NULL").drop(
        "is_matched"
    )
