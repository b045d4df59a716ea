"""LDL imputation and multivariate anomaly detection for lipid panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions import lipids
from vitalake.operators.moments import LinearModel, Moments
from vitalake.plans.staging import stage_readings
from vitalake.tables import LIPIDS

# 99.9th percentile score for normally distributed panels (chi-squared, four degrees of freedom).
ANOMALY_THRESHOLD = 18.47

_LDL_PREDICTORS = {
    "total_cholesterol": lipids.PLAUSIBLE_TOTAL,
    "hdl_cholesterol": lipids.PLAUSIBLE_HDL,
    "triglycerides": lipids.PLAUSIBLE_TRIGLYCERIDES,
}


def _stage_panels(readings: DataFrame) -> DataFrame:
    return stage_readings(
        LIPIDS, readings, "reading_id", "data_quality_flag", *LIPIDS.measures
    )


def compute_panel_moments(readings: DataFrame) -> Moments:
    """Compute the moments of complete, plausible panels. LDL comes last, so ``least_squares`` predicts it."""
    valid_panels = _stage_panels(readings).where("NOT data_quality_flag")
    return Moments.of(valid_panels, [*_LDL_PREDICTORS, "ldl_cholesterol"])


def estimate_missing_ldl(readings: DataFrame, model: LinearModel | None) -> DataFrame:
    """Predict LDL for panels where it is null and all three predictors are plausible."""
    plausible_filter = " AND ".join(
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in _LDL_PREDICTORS.items()
    )
    estimate = model.value() if model else F.lit(None).cast("double")
    return readings.where(f"ldl_cholesterol IS NULL AND {plausible_filter}").select(
        "reading_id", "checkup_id", estimate.alias("estimated_ldl")
    )


def score_panel_anomalies(readings: DataFrame, baseline: Moments) -> DataFrame:
    """Score each complete panel by its squared Mahalanobis distance from ``baseline`` and flag anomalies."""
    score = baseline.squared_mahalanobis().alias("anomaly_score")
    scored = _stage_panels(readings).select("reading_id", "data_quality_flag", score)
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)
