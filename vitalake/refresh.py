"""End-to-end warehouse jobs, from loading new extracts to validating and publishing marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalake.loading.extract import (
    LatestBatchRows,
    Mode,
    Source,
    load_and_record,
    init_raw_layer,
)
from vitalake.loading.jobs import ensure_merged_warehouse
from vitalake.loading.removal import erase_customers
from vitalake.operators.frames import create_small_df
from vitalake.plans.build import MARTS, build_models, mart_table
from vitalake.plans.customers import DIMENSION
from vitalake.plans.dictionary import published_columns, published_sizes
from vitalake.plans.risk_profile import RISK_PROFILE
from vitalake.quality.checks import compare_reports, run_checks
from vitalake.quality.suites import ALL_CHECKS
from vitalake.session import make_temp_path
from vitalake.sources.extracts import Extracts, Snapshots
from vitalake.sources.warehouse import CHECK_REPORT, QUALITY, Warehouse
from vitalake.tables import CUSTOMERS, REPORTING_DATE, Tables


def check_warehouse(warehouse: Warehouse, models: Tables) -> DataFrame:
    """Run all data quality checks on the raw layer and the eight ``models``, and store the report."""
    return warehouse.store(
        CHECK_REPORT,
        run_checks({**warehouse.raw_tables(), **models}, ALL_CHECKS),
        QUALITY,
    )


def find_check_regressions(warehouse: Warehouse, models: Tables) -> DataFrame:
    """Run ``check_warehouse`` and return the checks with more failures than in the previous report."""
    report_table = warehouse.table(QUALITY, CHECK_REPORT)
    previous_df = report_table.read() if report_table.exists() else None
    report_df = check_warehouse(warehouse, models)
    return compare_reports(
        report_df.limit(0) if previous_df is None else previous_df, report_df
    ).where("worsened")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Merge the incremental extracts, rebuild every model, store the check report, and summarize each customer.

    Every stage is idempotent, so an interrupted run can simply be restarted. Failed checks are recorded in the
    ``check_report`` table and do not drop any rows.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    init_raw_layer(extracts, warehouse)
    load_and_record(LatestBatchRows(extracts), warehouse)
    # Models and checks read each raw table several times, so compact the changes once up front.
    warehouse.compact_raw_tables()

    models = build_models(warehouse, as_of)
    check_warehouse(warehouse, models)

    customers_df = models[DIMENSION].select(
        "customer_id",
        "email",
        "total_checkups",
        "engagement_status",
        "total_risk_flags",
    )
    risk_profile_df = models[RISK_PROFILE].select(
        "customer_id",
        "latest_checkup_date",
        "composite_risk_score",
        "primary_clinical_recommendation",
        "care_priority",
    )
    return customers_df.join(risk_profile_df, "customer_id")


def build_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish all three layers with their descriptions, and list each column with its type and declared checks."""
    warehouse = Warehouse(spark, output or make_temp_path(spark, "warehouse"))
    init_raw_layer(Extracts(spark, data_dir), warehouse)
    build_models(warehouse, as_of)
    return published_columns(spark)


def demo_layer_publishing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Update a warehouse to a newer source snapshot, reporting what other sessions see in the catalog after each run.

    The four runs are an initial load and model build, a snapshot merge, a full refresh from the snapshot, and a
    model rebuild. They share no state other than the warehouse directory.
    """
    extracts = Extracts(spark, data_dir)
    warehouse_dir = output or make_temp_path(spark, "warehouse")
    relation_stats = []

    def run_step(
        run_no: int,
        source: Source | None,
        mode: Mode = Mode.MERGE,
        rebuild: bool = False,
    ) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        if source is not None:
            load_and_record(source, warehouse, mode=mode)
        if rebuild:
            build_models(warehouse, as_of)
        relation_stats.extend(
            (run_no, *row) for row in published_sizes(spark.newSession()).collect()
        )

    run_step(1, extracts, rebuild=True)
    run_step(2, Snapshots(extracts))
    run_step(3, Snapshots(extracts), Mode.REPLACE)
    run_step(4, None, rebuild=True)
    return create_small_df(
        spark,
        relation_stats,
        "run_no int, layer string, relation_name string, row_count long, null_cells long",
    )


def run_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
    customer_ids: DataFrame | None = None,
) -> DataFrame:
    """Permanently delete customers from every layer, defaulting to those missing from the source snapshot."""
    extracts = Extracts(spark, data_dir)
    warehouse = ensure_merged_warehouse(extracts, output)
    marts = [mart_table(warehouse, name) for name in MARTS]
    if not all(mart.exists() for mart in marts):
        build_models(warehouse, as_of)
    if customer_ids is None:
        snapshot_df = Snapshots(extracts).read(CUSTOMERS.name)
        customer_ids = (
            warehouse.raw(CUSTOMERS.name)
            .read()
            .join(snapshot_df, CUSTOMERS.key, "left_anti")
        )
    return erase_customers(warehouse, customer_ids, marts)
