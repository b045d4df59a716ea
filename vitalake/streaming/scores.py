"""Risk scores updated incrementally as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalake.functions import risk
from vitalake.operators.frames import MaterializationScope, union_all
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.plans.latest import latest_entries
from vitalake.plans.risk_profile import (
    BMI_SCORE,
    COMPOSITE_SCORE,
    READING_SCORES,
    SCORES,
    get_risk_points,
    scored_checkups,
    scored_readings,
)
from vitalake.plans.visits import customer_checkups
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import ANALYTICS, Warehouse
from vitalake.streaming.runner import build_foreach_batch_writer
from vitalake.tables import CUSTOMERS, READING_TABLES, Tables

# Each score is stored with the reading it is based on, so that only a more recent reading replaces it.
_BASIS_COLUMNS = {score: f"{score}_basis" for score in READING_SCORES.values()}
_BASIS_TYPE = "struct<checkup_date: timestamp_ntz, entry: struct<reading_id: bigint, points: int>>"


def get_score_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(ANALYTICS, "live_risk_scores", [CUSTOMERS.key])


def current_scores(warehouse: Warehouse) -> DataFrame:
    """Return every customer's scores and care priority as of the last micro-batch."""
    return (
        get_score_table(warehouse)
        .read()
        .select("customer_id", *SCORES, COMPOSITE_SCORE, "care_priority")
    )


def score_stream(
    readings: Tables, raw: Tables, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that updates the score table from four ``readings`` streams; customers and checkups are static."""
    score_table = get_score_table(warehouse)
    if not score_table.exists():
        score_table.replace(_with_risk_scores(_build_initial_score_state(raw)))

    def upsert_scores(batch_df: DataFrame, label: str) -> None:
        if score_table.holds(label):
            return
        latest_exprs = [
            f"greatest({score}, {basis})" for score, basis in _BASIS_COLUMNS.items()
        ]
        change_conditions = [
            f"{expr} IS DISTINCT FROM {basis}"
            for expr, basis in zip(latest_exprs, _BASIS_COLUMNS.values())
        ]
        with MaterializationScope() as scope:
            checkups_df = apply_bloom_filter(
                customer_checkups(raw), batch_df, ["checkup_id"]
            )
            latest_df = scope.save(latest_entries(checkups_df, batch_df, how="inner"))
            changed_df = (
                apply_bloom_filter(
                    score_table.read().select(
                        "customer_id", BMI_SCORE, *_BASIS_COLUMNS.values()
                    ),
                    latest_df,
                    ["customer_id"],
                )
                .join(latest_df, "customer_id")
                .where(" OR ".join(change_conditions))
                .selectExpr("customer_id", BMI_SCORE, *latest_exprs)
            )
            score_table.upsert(
                _with_risk_scores(
                    changed_df.toDF("customer_id", BMI_SCORE, *_BASIS_COLUMNS.values())
                ),
                label,
            )

    scored_df = union_all(
        scored_readings(table, readings[table.name]) for table in READING_TABLES
    )
    return build_foreach_batch_writer(
        scored_df, warehouse, "live_risk_scores", upsert_scores
    )


def _build_initial_score_state(raw: Tables) -> DataFrame:
    latest_checkup = F.expr(
        f"max(struct(checkup_date, {BMI_SCORE} AS entry)) AS checkup"
    )
    return (
        raw[CUSTOMERS.name]
        .join(
            scored_checkups(raw).groupBy("customer_id").agg(latest_checkup),
            "customer_id",
            "left",
        )
        .select("customer_id", get_risk_points("checkup").alias(BMI_SCORE))
        .withColumns(
            dict.fromkeys(_BASIS_COLUMNS.values(), F.lit(None).cast(_BASIS_TYPE))
        )
    )


def _with_risk_scores(customers_df: DataFrame) -> DataFrame:
    return (
        customers_df.withColumns(
            {score: get_risk_points(basis) for score, basis in _BASIS_COLUMNS.items()}
        )
        .withColumn(
            COMPOSITE_SCORE,
            risk.composite_score({score: F.col(score) for score in SCORES}),
        )
        .withColumn("care_priority", risk.care_priority(F.col(COMPOSITE_SCORE)))
    )
