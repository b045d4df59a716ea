"""Analytics jobs that read from a warehouse's raw layer or a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalake.analytics import (
    attendance,
    clipping,
    flags,
    labs,
    measures,
    pressure,
    risk,
    screening,
    weight,
)
from vitalake.operators.sampling import stratified_sample
from vitalake.plans.affected import get_affected_snapshots
from vitalake.plans.risk_profile import risk_profile
from vitalake.plans.staging import stage_readings
from vitalake.sources.extracts import Extracts
from vitalake.sources.warehouse import Warehouse, read_raw_tables
from vitalake.tables import PRESSURE, REPORTING_DATE, SOURCE_TABLES


def risk_by_demographics(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare clinical risk across age groups and genders."""
    return risk.summarize_by_demographics(read_raw_tables(spark, data_dir), as_of)


def outreach_worklist(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List the top 100 overdue customers to contact for each care programme."""
    return risk.rank_overdue_by_programme(read_raw_tables(spark, data_dir), as_of)


def risk_flag_cooccurrence(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute pairwise co-occurrence of the lifetime risk flags."""
    return flags.compute_flag_cooccurrence(read_raw_tables(spark, data_dir), as_of)


def risk_flag_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and recency of findings supporting each customer's lifetime flags."""
    return flags.summarize_flag_evidence(read_raw_tables(spark, data_dir))


def risk_flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crude and age-standardized yearly prevalence of each risk flag."""
    return flags.compute_yearly_prevalence(read_raw_tables(spark, data_dir))


def care_priority_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Backtest whether a higher care priority at ``cutoff`` predicted more severe subsequent readings."""
    return risk.backtest_care_priority(read_raw_tables(spark, data_dir), cutoff)


def risk_score_changes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report changes in customer risk scores and care priorities caused by the incremental extracts."""
    extracts = Extracts(spark, data_dir)
    before, after = get_affected_snapshots(
        extracts, extracts.declared_batches(SOURCE_TABLES.values())
    )
    return risk.compute_score_changes(
        risk_profile(before, as_of), risk_profile(after, as_of)
    )


def understated_risk_audit(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List customers whose risk may be understated because of a known gap in the scoring rules."""
    return risk.find_scoring_gaps(read_raw_tables(spark, data_dir), as_of)


def suspect_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose score depends on an implausible reading, showing the score with and without it."""
    return risk.compute_suspect_reading_impact(read_raw_tables(spark, data_dir))


def quarterly_risk_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Store a snapshot of each customer's score as of the end of every past quarter."""
    snapshots = risk.compute_quarter_end_scores(read_raw_tables(spark, data_dir), as_of)
    return Warehouse(spark, output).store("quarterly_risk_snapshots", snapshots)


def care_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List overdue tests for customers with a history of high blood pressure, glucose or lipids."""
    return screening.find_overdue_tests(read_raw_tables(spark, data_dir), as_of)


def metabolic_syndrome_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify metabolic syndrome as present, absent or requiring more tests for each customer."""
    return screening.screen_metabolic_syndrome(read_raw_tables(spark, data_dir))


def monthly_measurement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean and standard deviation of every measure."""
    return measures.compute_monthly_trends(read_raw_tables(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly percentiles of every measure for population charts."""
    return measures.estimate_yearly_percentiles(read_raw_tables(spark, data_dir))


def peer_percentile_ranks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute peer percentile ranks for each customer's latest BMI, systolic pressure, glucose and LDL."""
    return measures.compute_peer_percentile_ranks(
        read_raw_tables(spark, data_dir), as_of
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures taken at the same checkup."""
    return measures.compute_correlations(read_raw_tables(spark, data_dir))


def clipped_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's reference interval, using sigma clipping to exclude data entry errors."""
    return clipping.compute_sigma_clipped_stats(read_raw_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each quarterly cohort of new customers."""
    return attendance.compute_cohort_retention(read_raw_tables(spark, data_dir))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers seen in each month and trailing year."""
    return attendance.estimate_active_patients(read_raw_tables(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's checkups into 30-day episodes of care."""
    return attendance.build_care_episodes(read_raw_tables(spark, data_dir))


def bp_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blood pressure category transitions between consecutive checkups."""
    return pressure.count_category_transitions(read_raw_tables(spark, data_dir))


def hypertension_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of high blood pressure lasting three or more consecutive measured days."""
    return pressure.find_hypertension_episodes(read_raw_tables(spark, data_dir))


def rolling_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's 90-day rolling average at each blood pressure reading."""
    return pressure.compute_rolling_means(read_raw_tables(spark, data_dir))


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of readings, stratified by blood pressure category, for manual review."""
    readings = stage_readings(
        PRESSURE,
        read_raw_tables(spark, data_dir)[PRESSURE.name],
        "bp_category",
        "reading_id",
    )
    return stratified_sample(readings, "bp_category", "reading_id", size, seed)


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's weight trend in kilograms per year."""
    return weight.compute_weight_slopes(read_raw_tables(spark, data_dir))


def personal_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each customer's weight history, such as pounds entered as kilograms."""
    return weight.find_weight_outliers(read_raw_tables(spark, data_dir))


def prediabetes_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate diabetes-free survival after a prediabetic reading."""
    return labs.estimate_time_to_diabetes(read_raw_tables(spark, data_dir))


def lipid_with_prior_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lipid panel to the customer's latest fasting glucose from the preceding year, for clinical context."""
    return labs.join_prior_fasting_glucose(read_raw_tables(spark, data_dir))


def sodium_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether abnormal sodium levels were retested within the recommended interval."""
    return labs.check_sodium_retests(read_raw_tables(spark, data_dir))


def ldl_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how LDL changed in the year after a statin was first recommended."""
    return labs.compute_ldl_response(read_raw_tables(spark, data_dir))
