"""Monitoring of incoming data: batch validation, distribution drift and volume anomalies."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.frames import materialize, union_all
from vitalake.operators.ordered import running_totals
from vitalake.plans.facts import unpivot_measures
from vitalake.quality.checks import Check, Relationship, RowCheck, check_report
from vitalake.tables import BATCH_COLUMN, READING_TABLES, SOURCE_TABLES, Tables

SIGNIFICANCE_LEVEL = 0.001
LOOKBACK_WEEKS = 8


def check_batches(
    baseline: Tables, batches: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Report failures of the raw row and relationship ``checks`` per batch, so that bad batches can be blocked.

    Duplicate rows count once. A referenced parent must exist in ``baseline``, or in the same or an earlier batch.
    """
    reports = []
    for name in dict.fromkeys(check.table for check in checks):
        table_checks = [check for check in checks if check.table == name]
        columns = dict.fromkeys(
            [
                SOURCE_TABLES[name].key,
                BATCH_COLUMN,
                *(check.column for check in table_checks),
            ]
        )
        df = batches[name].select(*columns).distinct()
        if count_exprs := {
            check: f"count_if({check.violation})"
            for check in table_checks
            if isinstance(check, RowCheck)
        }:
            reports.append(check_report(df, count_exprs, per=[BATCH_COLUMN]))
        reports += [
            _check_batch_references(baseline, batches, df, check)
            for check in table_checks
            if isinstance(check, Relationship)
        ]
    return union_all(reports)


def _check_batch_references(
    baseline: Tables, batches: Tables, children: DataFrame, check: Relationship
) -> DataFrame:
    parent_id = F.col(check.parent_key).alias(check.column)
    parent_first_batches = (
        batches[check.parent]
        .groupBy(parent_id)
        .agg(F.min(BATCH_COLUMN).alias("arrived_in"))
    )
    references = (
        children.groupBy(check.column, BATCH_COLUMN)
        .count()
        .join(
            baseline[check.parent].select(parent_id, F.lit(True).alias("at_start")),
            check.column,
            "left",
        )
        .join(parent_first_batches, check.column, "left")
    )
    is_valid = f"`{check.column}` IS NULL OR at_start OR arrived_in <= {BATCH_COLUMN}"
    return check_report(
        references, {check: f"sum(if({is_valid}, 0, count))"}, per=[BATCH_COLUMN]
    )


def measure_distribution_shifts(
    baseline: Tables, batches: Tables, min_shift: float = 0.05
) -> DataFrame:
    """Measure distribution drift from ``baseline`` per batch and measure, such as that caused by a recalibration.

    ``shift`` is the signed Kolmogorov-Smirnov distance, positive if the batch values tend to be higher.
    ``has_drifted`` is true if the distance is statistically significant and its magnitude is at least
    ``min_shift``, since with enough rows any difference is significant.

    The distance is exact. It is computed from blockwise cumulative counts of all distinct values.
    """
    measurements = union_all(
        unpivot_measures(df, table.measures, id_columns)
        for table in READING_TABLES
        for df, id_columns in (
            (baseline[table.name], []),
            (
                batches[table.name]
                .select(table.key, BATCH_COLUMN, *table.measures)
                .distinct(),
                [BATCH_COLUMN],
            ),
        )
    )
    baseline_count = F.when(F.isnull(BATCH_COLUMN), F.col("count")).otherwise(0)
    value_counts = materialize(
        measurements.groupBy("measure", BATCH_COLUMN, "measured_value")
        .count()
        .withColumn(
            "earlier_equal",
            F.sum(baseline_count).over(Window.partitionBy("measure", "measured_value")),
        )
    )
    cumulative_counts = running_totals(
        value_counts,
        ["measure"],
        ["measured_value", BATCH_COLUMN],
        {"earlier_up_to": baseline_count},
    )
    cumulative_counts = running_totals(
        cumulative_counts.where(F.isnotnull(BATCH_COLUMN)),
        ["measure", BATCH_COLUMN],
        ["measured_value"],
        {"up_to": "count"},
    )
    sample_sizes = value_counts.groupBy("measure", BATCH_COLUMN).agg(
        F.sum("count").alias("count")
    )
    sample_sizes = sample_sizes.withColumn(
        "earlier_count", F.sum(baseline_count).over(Window.partitionBy("measure"))
    )
    # The largest gap between the two empirical CDFs occurs just before or just after one of the batch's values.
    cdf_gaps = (
        cumulative_counts.join(
            sample_sizes.withColumnRenamed("count", "value_count").where(
                "earlier_count > 0"
            ),
            ["measure", BATCH_COLUMN],
        )
        .groupBy("measure", BATCH_COLUMN, "value_count", "earlier_count")
        .agg(
            F.expr(
                "max((earlier_up_to - earlier_equal) / earlier_count - (up_to - count) / value_count) AS higher"
            ),
            F.expr("max(up_to / value_count - earlier_up_to / earlier_count) AS lower"),
        )
    )
    critical_value = F.sqrt(
        math.log(2 / SIGNIFICANCE_LEVEL)
        / 2
        * F.expr("1 / value_count + 1 / earlier_count")
    )
    return (
        cdf_gaps.withColumn("shift", F.expr("if(lower > higher, -lower, higher)"))
        .withColumn(
            "has_drifted",
            (F.abs("shift") > critical_value) & (F.abs("shift") >= min_shift),
        )
        .drop("higher", "lower")
    )


def daily_volumes(raw: Tables, as_of: date) -> DataFrame:
    """Return the row count and verdict per table for each day up to ``as_of`` with actual or expected rows.

    The expected count is the median for that weekday over the previous ``LOOKBACK_WEEKS`` weeks, so a stalled
    feed appears as 'low' days with zero rows. A day is 'low' or 'high' if it deviates by more than a factor of
    two and by more than four standard deviations, assuming a Poisson count (whose square root has a standard
    deviation of 0.5). Until a table has a full lookback window of history, the expected count is null and the
    verdict is 'no_history'.
    """
    entry_dates = union_all(
        raw[name].select(
            F.lit(name).alias("table_name"), F.to_date("created_at").alias("day")
        )
        for name in SOURCE_TABLES
    )
    weeks_ago = F.col("weeks_ago")
    counts = [
        F.sum(F.when(weeks_ago == lag, F.col("count")).otherwise(0))
        for lag in range(LOOKBACK_WEEKS + 1)
    ]
    lookback_counts = F.sort_array(F.array(*counts[1:]))
    median = (
        lookback_counts[(LOOKBACK_WEEKS - 1) // 2]
        + lookback_counts[LOOKBACK_WEEKS // 2]
    ) / 2
    has_history = F.datediff("day", "first_day") >= 7 * LOOKBACK_WEEKS
    verdict = (
        F.when(F.isnull("expected_rows"), "no_history")
        .when(F.expr("abs(sqrt(row_count) - sqrt(expected_rows)) <= 2"), "normal")
        .when(F.expr("row_count * 2 < expected_rows"), "low")
        .when(F.expr("row_count > expected_rows * 2"), "high")
        .otherwise("normal")
    )
    return (
        entry_dates.groupBy("table_name", "day")
        .count()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("table_name")))
        .withColumn("weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_WEEKS))))
        .groupBy("table_name", F.date_add("day", weeks_ago * 7).alias("day"))
        .agg(
            counts[0].alias("row_count"),
            median.alias("median"),
            F.min("first_day").alias("first_day"),
        )
        .select(
            "table_name",
            "day",
            "row_count",
            F.when(has_history, F.col("median")).alias("expected_rows"),
        )
        .where(f"day <= DATE '{as_of}' AND (row_count > 0 OR expected_rows > 0)")
        .withColumn("verdict", verdict)
    )
