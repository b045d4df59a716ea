"""Longitudinal analysis of lab results: prior readings, follow-ups and disease progression."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import glucose, lipids, sodium
from vitalake.operators.frames import alias_columns, union_all
from vitalake.operators.ordered import as_of_join
from vitalake.plans.staging import stage_readings
from vitalake.plans.visits import customer_checkups, dated_checkups, join_checkups
from vitalake.tables import GLUCOSE, LIPIDS, SODIUM, Tables

# Minimum, target and maximum number of days from baseline to an LDL follow-up.
FOLLOW_UP_DAYS = (90, 365, 730)


def _with_customer_id(raw: Tables, readings: DataFrame) -> DataFrame:
    return join_checkups(
        readings, customer_checkups(raw).select("checkup_id", "customer_id")
    ).drop("checkup_id")


def estimate_time_to_diabetes(raw: Tables) -> DataFrame:
    """Compute the Kaplan-Meier curve for days from a customer's first prediabetic result to their first diabetic one.

    The curve has one row per distinct duration in days, so the date range bounds the unpartitioned windows.
    """
    readings = stage_readings(
        GLUCOSE,
        raw[GLUCOSE.name],
        "checkup_id",
        "indicates_prediabetes",
        "indicates_diabetes",
    )
    cohort = (
        readings.distinct()
        .join(dated_checkups(raw), "checkup_id")
        .groupBy("customer_id")
        .agg(
            F.expr("date(min(if(indicates_prediabetes, checkup_date, NULL))) AS entry"),
            F.expr("date(min(if(indicates_diabetes, checkup_date, NULL))) AS onset"),
            F.expr("date(max(checkup_date)) AS last_seen"),
        )
        .where("entry IS NOT NULL AND (onset IS NULL OR onset > entry)")
    )
    outcome_counts = cohort.groupBy(
        F.expr("datediff(coalesce(onset, last_seen), entry) AS days_since_entry")
    ).agg(
        F.expr("count(onset) AS progressed"),
        F.expr("count_if(onset IS NULL) AS censored"),
    )
    at_risk = F.expr("sum(progressed + censored)").over(
        Window.orderBy(F.desc("days_since_entry"))
    )
    survival = F.product(F.expr("1 - progressed / at_risk")).over(
        Window.orderBy("days_since_entry")
    )
    return outcome_counts.withColumn("at_risk", at_risk).select(
        "days_since_entry",
        "at_risk",
        "progressed",
        "censored",
        survival.alias("survival"),
    )


def join_prior_fasting_glucose(raw: Tables, lookback_days: int = 365) -> DataFrame:
    """As-of join each lipid panel to the customer's latest fasting glucose within ``lookback_days``."""
    common_cols = ["checkup_id", "reading_id", "measurement_time"]
    fasting = raw[GLUCOSE.name].where(
        f"glucose_level IS NOT NULL AND measurement_type = '{glucose.FASTING}'"
    )
    timeline = _with_customer_id(
        raw,
        union_all(
            [
                raw[LIPIDS.name].select(common_cols),
                fasting.select(*common_cols, "glucose_level"),
            ]
        ),
    )
    is_glucose = F.isnotnull("glucose_level")
    is_recent = (
        f"match.measurement_time >= measurement_time - INTERVAL {lookback_days} DAYS"
    )
    return (
        as_of_join(
            timeline,
            ~is_glucose,
            is_glucose,
            ["customer_id"],
            "measurement_time",
            "reading_id",
        )
        .withColumn("match", F.expr(f"if({is_recent}, match, NULL)"))
        .selectExpr(
            "reading_id",
            "customer_id",
            "measurement_time",
            "match.reading_id AS glucose_reading_id",
            "match.glucose_level",
            "match.measurement_time AS glucose_time",
        )
    )


def check_sodium_retests(raw: Tables) -> DataFrame:
    """Return each sodium reading that requires a retest, with the next reading and whether it was on time."""
    non_null_readings = raw[SODIUM.name].where(
        "sodium_level IS NOT NULL AND measurement_time IS NOT NULL"
    )
    readings = _with_customer_id(
        raw,
        non_null_readings.select(
            "checkup_id", "reading_id", "measurement_time", "sodium_level"
        ),
    )
    due_hours = sodium.retest_hours(F.col("sodium_level"))
    outcome = (
        F.when(F.isnull("match"), "none")
        .when(
            F.expr(
                "match.measurement_time <= measurement_time + make_dt_interval(0, due_hours)"
            ),
            "on_time",
        )
        .otherwise("late")
    )
    retests = as_of_join(
        readings,
        due_hours.isNotNull(),
        F.lit(True),
        ["customer_id"],
        "measurement_time",
        "reading_id",
        forward=True,
    )
    return retests.select(
        "reading_id",
        "customer_id",
        "sodium_level",
        due_hours.alias("due_hours"),
        F.expr("match.reading_id AS next_reading_id"),
        F.expr("match.sodium_level AS next_level"),
        outcome.alias("outcome"),
    )


def compute_ldl_response(raw: Tables) -> DataFrame:
    """Compare each customer's first LDL at or above the statin threshold with their LDL about a year later.

    Panels are aggregated to one row per checkup before the join and to one row per customer and day after it,
    so the date range bounds the size of each window partition.
    """
    min_days, target_days, max_days = FOLLOW_UP_DAYS
    panels = stage_readings(
        LIPIDS, raw[LIPIDS.name], "checkup_id", "reading_id", "ldl_cholesterol"
    ).selectExpr(
        "checkup_id",
        "reading_id",
        "ldl_cholesterol AS ldl",
        f"if(ldl_cholesterol >= {lipids.STATIN_LDL}, reading_id, NULL) AS high_id",
        "ldl_cholesterol AS high_ldl",
    )
    latest_panel_aggs = alias_columns(
        {
            "reading_id": F.max("reading_id"),
            "ldl": F.max_by("ldl", "reading_id"),
            "high_id": F.max("high_id"),
            "high_ldl": F.max_by("high_ldl", "high_id"),
        }
    )
    daily_panels = (
        panels.groupBy("checkup_id")
        .agg(*latest_panel_aggs)
        .join(dated_checkups(raw), "checkup_id")
        .groupBy("customer_id", F.to_date("checkup_date").alias("day"))
        .agg(*latest_panel_aggs)
    )
    baseline_day = F.expr("min(if(high_ldl IS NULL, NULL, day))").over(
        Window.partitionBy("customer_id")
    )
    return (
        daily_panels.withColumn("baseline_day", baseline_day)
        .withColumn("gap", F.datediff("day", "baseline_day"))
        .where(f"gap = 0 OR gap BETWEEN {min_days} AND {max_days}")
        .groupBy("customer_id", "baseline_day")
        .agg(
            F.expr("min_by(high_ldl, gap) AS baseline_ldl"),
            F.expr(
                f"min(if(gap = 0, NULL, struct(abs(gap - {target_days}) AS miss, day, ldl))) AS later"
            ),
        )
        .selectExpr(
            "customer_id",
            "baseline_day",
            "baseline_ldl",
            "later.day AS follow_up_day",
            "later.ldl AS follow_up_ldl",
            "double(later.ldl) / double(baseline_ldl) AS ldl_ratio",
        )
    )
