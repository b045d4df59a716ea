"""Data quality jobs for a warehouse's raw layer or a directory of extracts, and for the downstream models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.sodium import TEST_TYPES
from vitalake.loading.batches import preview_merge
from vitalake.operators.frames import MaterializationScope, materialize, union_all
from vitalake.plans.build import MARTS, mart_table, build_staging_models, store_mart
from vitalake.plans.customers import DIMENSION
from vitalake.quality.checks import AcceptedValues, Check, compare_reports, run_checks
from vitalake.quality.duplicates import (
    cluster_customers,
    build_master_records,
    find_duplicate_readings,
    find_duplicate_emails,
    find_similar_names,
)
from vitalake.quality.findings import (
    find_missing_values,
    find_orphans,
    find_out_of_range_values,
    find_unaccepted_values,
)
from vitalake.quality.monitoring import (
    check_batches,
    daily_volumes,
    measure_distribution_shifts,
)
from vitalake.quality.profile import (
    profile_columns,
    summarize_entry_delays,
    find_skewed_foreign_keys,
)
from vitalake.quality.quarantine import quarantine_invalid_readings
from vitalake.quality.repairs import propose_repairs
from vitalake.quality.suites import (
    DIMENSION_CHECKS,
    MART_CHECKS,
    RAW_CHECKS,
    RISK_PROFILE_CHECKS,
    STAGING_CHECKS,
)
from vitalake.session import run_concurrently
from vitalake.sources.extracts import Extracts
from vitalake.sources.warehouse import Warehouse, read_raw_tables
from vitalake.tables import (
    CUSTOMERS,
    READING_TABLES,
    REPORTING_DATE,
    SODIUM,
    SOURCE_TABLES,
    ReadingTable,
)


def raw_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the six source tables."""
    return run_checks(read_raw_tables(spark, data_dir), RAW_CHECKS)


def staging_quality_suite(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the declared checks on the six staging models."""
    return run_checks(
        build_staging_models(read_raw_tables(spark, data_dir), as_of), STAGING_CHECKS
    )


def _check_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    marts: Sequence[str],
    checks: Sequence[Check],
) -> DataFrame:
    """Run ``checks`` on the marts. Missing marts are written to scratch storage so they are built only once."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    scratch = Warehouse(spark)

    def read_or_build_mart(name: str) -> DataFrame:
        table = mart_table(warehouse, name)
        return table.read() if table.exists() else store_mart(name, raw, scratch, as_of)

    return run_checks(
        dict(zip(marts, run_concurrently(spark, read_or_build_mart, marts))), checks
    )


def dimension_quality_suite(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the customer mart and run its declared checks."""
    return _check_marts(spark, data_dir, as_of, [DIMENSION], DIMENSION_CHECKS)


def risk_profile_quality_suite(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build both marts and run the risk mart's declared checks, one of which references the customer mart."""
    return _check_marts(spark, data_dir, as_of, list(MARTS), RISK_PROFILE_CHECKS)


def mart_quality_suite(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build both marts and run all their declared checks."""
    return _check_marts(spark, data_dir, as_of, list(MARTS), MART_CHECKS)


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null in a required source column."""
    return find_missing_values(read_raw_tables(spark, data_dir), RAW_CHECKS)


def unaccepted_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows whose gender, glucose measurement type or sodium test type is not a known code."""
    checks = [*RAW_CHECKS, AcceptedValues(SODIUM.name, "test_type", TEST_TYPES)]
    return find_unaccepted_values(read_raw_tables(spark, data_dir), checks)


def out_of_range_rows(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List every staged value that lies outside its declared range."""
    return find_out_of_range_values(
        build_staging_models(read_raw_tables(spark, data_dir), as_of), STAGING_CHECKS
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checkups and readings excluded from the marts because their parent row is missing or dropped."""
    return find_orphans(read_raw_tables(spark, data_dir))


def quarantine_suspect_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all readings as accepted or quarantined, and list the quarantined ones with their reason."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse(spark, output)

    def quarantine_readings(table: ReadingTable) -> DataFrame:
        quarantined = quarantine_invalid_readings(raw, table, warehouse).quarantined
        return quarantined.selectExpr(
            f"'{table.name}' AS table_name", "reading_id", "checkup_id", "reason"
        )

    return union_all(run_concurrently(spark, quarantine_readings, READING_TABLES))


def unit_slip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a correction for each value that seems to be in mmol/L or to have its decimal point misplaced."""
    return propose_repairs(read_raw_tables(spark, data_dir))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incremental batch separately before it is merged."""
    extracts = Extracts(spark, data_dir)
    return check_batches(
        extracts, extracts.declared_batches(SOURCE_TABLES.values()), RAW_CHECKS
    )


def check_failure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging the incremental batches would change the failure counts of the raw checks."""
    extracts = Extracts(spark, data_dir)
    merged = preview_merge(extracts, extracts.declared_batches(SOURCE_TABLES.values()))
    with MaterializationScope() as scope:

        def materialize_checked_columns(name: str) -> DataFrame:
            return scope.save(
                merged[name].select(
                    *{check.column for check in RAW_CHECKS if check.table == name}
                )
            )

        materialized = dict(
            zip(merged, run_concurrently(spark, materialize_checked_columns, merged))
        )
        return materialize(
            compare_reports(
                run_checks(extracts, RAW_CHECKS), run_checks(materialized, RAW_CHECKS)
            )
        )


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each incremental batch for distribution drift against the initial extract."""
    extracts = Extracts(spark, data_dir)
    return measure_distribution_shifts(
        extracts, extracts.declared_batches(READING_TABLES)
    )


def daily_row_volumes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare daily row counts with the same weekday in prior weeks to detect stalled feeds and bulk re-entries."""
    return daily_volumes(read_raw_tables(spark, data_dir), as_of)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for nulls, distinct values, skew and text length."""
    return union_all(
        profile_columns(name, df)
        for name, df in read_raw_tables(spark, data_dir).items()
    )


def approx_heavy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed foreign keys: customers and checkups referenced by at least 1% of a table's rows."""
    return find_skewed_foreign_keys(read_raw_tables(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of readings, which determines the lookback window for reloads."""
    return summarize_entry_delays(read_raw_tables(spark, data_dir))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emails shared by multiple customers, ignoring case and surrounding spaces."""
    return find_duplicate_emails(read_raw_tables(spark, data_dir)[CUSTOMERS.name])


def double_entered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate readings saved under a different ID, each with the ID of the reading to keep."""
    raw = read_raw_tables(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            lambda table: find_duplicate_readings(table, raw[table.name]),
            READING_TABLES,
        )
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of possible duplicate customers found by fuzzy name matching."""
    return find_similar_names(read_raw_tables(spark, data_dir)[CUSTOMERS.name])


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster of registrations that belong to the same person."""
    return cluster_customers(read_raw_tables(spark, data_dir)[CUSTOMERS.name])


def master_customer_records(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Merge each person's registrations into one master record with the latest valid value of each attribute."""
    return build_master_records(read_raw_tables(spark, data_dir)[CUSTOMERS.name], as_of)
