"""Time series analysis of each customer's blood pressure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.keyed import latest_per_key
from vitalake.operators.ordered import with_previous_value, trailing_totals
from vitalake.plans.staging import stage_readings
from vitalake.plans.visits import customer_checkups, dated_checkups, join_checkups
from vitalake.tables import PRESSURE, Tables

HIGH_SYSTOLIC, HIGH_DIASTOLIC = 140, 90


def _get_timestamped_pressures(raw: Tables) -> DataFrame:
    readings = raw[PRESSURE.name].select(
        "reading_id",
        "checkup_id",
        "measurement_time",
        "systolic_pressure",
        "diastolic_pressure",
    )
    return join_checkups(
        readings.dropna(), customer_checkups(raw).select("checkup_id", "customer_id")
    )


def count_category_transitions(raw: Tables) -> DataFrame:
    """Count blood pressure category transitions between each customer's consecutive checkups."""
    readings = stage_readings(
        PRESSURE, raw[PRESSURE.name], "checkup_id", "reading_id", "bp_category"
    )
    categories = latest_per_key(readings, ["checkup_id"], "reading_id").selectExpr(
        "checkup_id", "bp_category AS to_category"
    )
    visits = dated_checkups(raw).join(categories, "checkup_id")
    transitions = with_previous_value(
        visits,
        ["customer_id"],
        ["checkup_date", "checkup_id"],
        "to_category",
        "from_category",
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_category"))
    return (
        transitions.where("from_category IS NOT NULL")
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("share", F.col("transition_count") / outgoing_total)
    )


def find_hypertension_episodes(raw: Tables, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive measured days with high mean blood pressure.

    Readings are aggregated by day before windowing, so the date range bounds the rows a task sorts per customer.
    """
    daily_pressures = (
        _get_timestamped_pressures(raw)
        .groupBy("customer_id", F.expr("date(measurement_time) AS day"))
        .agg(
            F.expr("max(systolic_pressure) AS peak"),
            F.expr(
                f"avg(systolic_pressure) >= {HIGH_SYSTOLIC} OR avg(diastolic_pressure) >= {HIGH_DIASTOLIC} AS is_high"
            ),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    run_cols = {
        "run": F.count_if(~F.col("is_high")).over(window),
        "is_last": F.isnull(F.lead("day").over(window)),
    }
    return (
        daily_pressures.withColumns(run_cols)
        .where("is_high")
        .groupBy("customer_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("measured_days"),
            F.max("peak").alias("peak_systolic"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .where(f"measured_days >= {min_days}")
        .drop("run")
    )


def compute_rolling_means(raw: Tables, window_days: int = 90) -> DataFrame:
    """Compute the customer's mean pressures over the ``window_days`` up to and including each reading's timestamp."""
    sum_exprs = {
        "window_readings": "1",
        "systolic_total": "systolic_pressure",
        "diastolic_total": "diastolic_pressure",
    }
    totals = trailing_totals(
        _get_timestamped_pressures(raw),
        ["customer_id"],
        "measurement_time",
        "reading_id",
        window_days,
        sum_exprs,
    )
    return totals.selectExpr(
        "reading_id",
        "customer_id",
        "measurement_time",
        "window_readings",
        "systolic_total / window_readings AS mean_systolic",
        "diastolic_total / window_readings AS mean_diastolic",
    )
