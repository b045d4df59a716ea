"""Customer visit frequency and retention."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.plans.visits import dated_checkups
from vitalake.tables import Tables

# 2^14 registers give a standard error of 0.8% with an 8 KB sketch.
_HLL_LG_CONFIG_K = 14


def compute_cohort_retention(raw: Tables) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by the quarter of their first checkup."""
    activity = (
        dated_checkups(raw)
        .selectExpr("customer_id", "trunc(date(checkup_date), 'quarter') AS quarter")
        .distinct()
    )
    return (
        activity.withColumn(
            "cohort_start", F.min("quarter").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_start", "quarter")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_start")),
        )
        .selectExpr(
            "cohort_start",
            "(year(quarter) - year(cohort_start)) * 4 + quarter(quarter) - quarter(cohort_start) AS quarters_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
        )
    )


def estimate_active_patients(raw: Tables) -> DataFrame:
    """Count checkups per month and estimate distinct customers for the month and the trailing twelve months.

    Only the monthly HyperLogLog sketches are shuffled; they are merged to produce the twelve-month estimates.
    """
    monthly_sketches = (
        dated_checkups(raw)
        .groupBy(F.expr("trunc(date(checkup_date), 'month') AS month"))
        .agg(
            F.count("*").alias("checkups"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("patients"),
        )
    )
    return (
        monthly_sketches.withColumn("age", F.expr("explode(sequence(0, 11))"))
        .groupBy(F.expr("add_months(month, age) AS month_start"))
        .agg(
            F.expr("max(if(age = 0, checkups, NULL)) AS checkup_count"),
            F.expr(
                "max(if(age = 0, hll_sketch_estimate(patients), NULL)) AS month_patients"
            ),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(patients, true)) AS year_patients"
            ),
        )
        .where("checkup_count IS NOT NULL")
    )


def build_care_episodes(raw: Tables, length_days: int = 30) -> DataFrame:
    """Group checkups into episodes that end ``length_days`` after their first checkup.

    An episode's start depends on all earlier episodes, so each customer's days are scanned sequentially.
    Checkups are pre-aggregated to one row per customer and day, and the scan keeps only the current
    episode as state.
    """

    def assign_episode_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_customer, end_day, episode_no = None, 0, 0
        for batch in batches:
            episode_numbers = []
            for customer, day in zip(
                batch["customer_id"].to_pylist(),
                batch["day"].cast(pa.int32()).to_pylist(),
            ):
                if customer != current_customer or day > end_day:
                    current_customer, end_day, episode_no = (
                        customer,
                        day + length_days,
                        episode_no + 1 if customer == current_customer else 1,
                    )
                episode_numbers.append(episode_no)
            yield batch.append_column(
                "episode_no", pa.array(episode_numbers, pa.int32())
            )

    daily_checkups = (
        dated_checkups(raw)
        .groupBy("customer_id", F.to_date("checkup_date").alias("day"))
        .agg(
            F.expr("min_by(checkup_id, (checkup_date, checkup_id)) AS first_id"),
            F.count("*").alias("size"),
        )
    )
    return (
        daily_checkups.repartition("customer_id")
        .sortWithinPartitions("customer_id", "day")
        .mapInArrow(
            assign_episode_numbers, f"{daily_checkups.schema.toDDL()}, episode_no int"
        )
        .groupBy("customer_id", "episode_no")
        .agg(
            F.min_by("first_id", "day").alias("opening_checkup_id"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("size").alias("checkup_count"),
        )
    )
