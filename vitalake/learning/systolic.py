"""Forecasting the systolic pressure at a customer's next checkup.

Training examples are built around an earlier cutoff, using only visits before the forecast cutoff. The model predicts
the change from the customer's baseline (a recency-weighted mean), so without training data it returns that baseline.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.pressure import PLAUSIBLE_SYSTOLIC
from vitalake.operators.moments import LinearModel, Moments
from vitalake.plans.visits import dated_checkups, filter_known_customers
from vitalake.tables import PRESSURE, Tables

TRAINING_HORIZON = timedelta(days=365)

_LOOKBACK_DAYS = 1095
_TYPICAL_SYSTOLIC = 125

_FEATURES = {
    "last_deviation": "previous_systolic - usual",
    "level": f"usual - {_TYPICAL_SYSTOLIC}",
    "uncertain_level": f"(usual - {_TYPICAL_SYSTOLIC}) / visits",
    "years_ahead": "least(datediff(next_date, previous_date) / 365D, 10)",
}


def compute_visit_means(raw: Tables) -> DataFrame:
    """Return dated checkups that have plausible systolic readings, with the mean of those as ``systolic``."""
    valid_readings = raw[PRESSURE.name].where(
        F.col("systolic_pressure").between(*PLAUSIBLE_SYSTOLIC)
    )
    means = valid_readings.groupBy("checkup_id").agg(
        F.avg("systolic_pressure").alias("systolic")
    )
    return dated_checkups(raw).join(means, "checkup_id")


def _cases(visits: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's first visit on or after ``cutoff``, with features computed from earlier visits."""
    return (
        visits.selectExpr(
            "customer_id",
            "systolic",
            "struct(checkup_date, checkup_id, systolic) AS visit",
            f"checkup_date < '{cutoff}' AS is_earlier",
            f"exp(-abs(datediff(DATE '{cutoff}', checkup_date)) / {_LOOKBACK_DAYS}) AS weight",
        )
        .groupBy("customer_id")
        .agg(
            F.expr("min(visit) FILTER (WHERE NOT is_earlier) AS next"),
            F.expr("max(visit) FILTER (WHERE is_earlier) AS previous"),
            F.expr(
                "sum(weight * systolic) FILTER (WHERE is_earlier) AS weighted_total"
            ),
            F.expr("sum(weight) FILTER (WHERE is_earlier) AS total_weight"),
            F.expr("count_if(is_earlier) AS visits"),
        )
        .where("next IS NOT NULL AND previous IS NOT NULL")
        .selectExpr(
            "customer_id",
            "visits",
            "next.checkup_id",
            "next.checkup_date AS next_date",
            "next.systolic AS actual_systolic",
            "previous.checkup_date AS previous_date",
            "previous.systolic AS previous_systolic",
            "coalesce(try_divide(weighted_total, total_weight), previous.systolic) AS usual",
        )
        .selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in _FEATURES.items())
        )
    )


def fit_forecast(visits: DataFrame, cutoff: date) -> LinearModel:
    """Fit a least-squares model of the change from baseline, using visits before ``cutoff``."""
    examples = _cases(
        visits.where(f"checkup_date < '{cutoff}'"), cutoff - TRAINING_HORIZON
    )
    training_data = examples.withColumn("change", F.expr("actual_systolic - usual"))
    return Moments.of(training_data, [*_FEATURES, "change"]).shortest_least_squares()


def forecast(
    raw: Tables, visits: DataFrame, cutoff: date, model: LinearModel
) -> DataFrame:
    """Return predicted and actual pressure for each known customer's first visit on or after ``cutoff``."""
    return (
        filter_known_customers(raw, _cases(visits, cutoff))
        .withColumn("predicted_systolic", F.col("usual") + model.value())
        .select(
            "customer_id",
            "checkup_id",
            "previous_systolic",
            "actual_systolic",
            "predicted_systolic",
        )
    )
