"""Job entry points that build models from a warehouse's raw layer or a directory of extracts.

Jobs that write a table take the warehouse directory as ``output`` and create a new warehouse if it is omitted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalake.plans.build import (
    build_models,
    describe_models,
    mart_table,
    publish_staging_view,
    store_mart,
)
from vitalake.plans.customers import DIMENSION, DIMENSION_INPUTS, checkup_metrics
from vitalake.plans.facts import measurement_fact_table, panel_summary
from vitalake.plans.incremental import refresh_dimension, refresh_risk_profile
from vitalake.plans.latest import latest_checkups, latest_readings, with_latest_values
from vitalake.plans.research import build_research_table, derive_secret
from vitalake.plans.risk_profile import RISK_PROFILE
from vitalake.plans.staging import RUN_TIMESTAMP, stage_readings
from vitalake.sources.extracts import Extracts
from vitalake.sources.warehouse import Warehouse, read_raw_tables
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    GLUCOSE,
    LIPIDS,
    PRESSURE,
    REPORTING_DATE,
    SODIUM,
    SOURCE_TABLES,
    SourceTable,
)


def _staging_view(
    spark: SparkSession, data_dir: str, table: SourceTable, as_of: date = REPORTING_DATE
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    raw = warehouse if warehouse.has_raw_layer() else Extracts(spark, data_dir)
    return publish_staging_view(table, raw, as_of).drop(RUN_TIMESTAMP)


def stg_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish customers with cleaned names and email, age and age group."""
    return _staging_view(spark, data_dir, CUSTOMERS, as_of)


def stg_medical_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish checkups that have a height and weight, with BMI, BMI category and risk level."""
    return _staging_view(spark, data_dir, CHECKUPS)


def stg_blood_pressure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete blood pressure readings with stage, heart rate category, risk and data quality flag."""
    return _staging_view(spark, data_dir, PRESSURE)


def stg_blood_sugar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete glucose readings with category, risk, diabetes indicators and data quality flag."""
    return _staging_view(spark, data_dir, GLUCOSE)


def stg_cholesterol_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete lipid panels with categories, ratios, risk, treatment recommendation and data quality flag."""
    return _staging_view(spark, data_dir, LIPIDS)


def stg_sodium_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sodium readings with category, severity, risk, care guidance and data quality flag."""
    return _staging_view(spark, data_dir, SODIUM)


def lipid_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize the four measures and the fasting status of each complete lipid panel."""
    category_columns = [f"{measure}_category" for measure in LIPIDS.measures]
    return stage_readings(
        LIPIDS,
        read_raw_tables(spark, data_dir)[LIPIDS.name],
        "reading_id",
        *category_columns,
        "fasting_status",
    )


def lipid_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total/HDL and LDL/HDL ratios and the total/HDL risk category for each complete lipid panel."""
    ratio_columns = ["total_hdl_ratio", "ldl_hdl_ratio", "ratio_risk_category"]
    return stage_readings(
        LIPIDS,
        read_raw_tables(spark, data_dir)[LIPIDS.name],
        "reading_id",
        *ratio_columns,
    )


def sodium_care_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatment urgency, potential causes and monitoring recommendation for each sodium reading."""
    guidance_columns = [
        "treatment_urgency",
        "potential_causes",
        "monitoring_recommendation",
    ]
    return stage_readings(
        SODIUM,
        read_raw_tables(spark, data_dir)[SODIUM.name],
        "reading_id",
        *guidance_columns,
    )


def customer_checkup_metrics(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize each customer's checkups: count, date range, recency and average BMI."""
    return checkup_metrics(read_raw_tables(spark, data_dir), as_of)


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with the latest checkup and the latest reading of each type."""
    raw = read_raw_tables(spark, data_dir)
    return with_latest_values(raw, raw[CUSTOMERS.name].select("customer_id"))


def latest_checkup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged columns of the latest checkup for each customer who has one."""
    return latest_checkups(read_raw_tables(spark, data_dir))


def latest_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blood pressure reading used in each customer's risk profile, with its ID and derived columns."""
    return latest_readings(read_raw_tables(spark, data_dir), PRESSURE)


def latest_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the glucose reading used in each customer's risk profile, with its ID and derived columns."""
    return latest_readings(read_raw_tables(spark, data_dir), GLUCOSE)


def latest_cholesterol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lipid panel used in each customer's risk profile, with its ID and derived columns."""
    return latest_readings(read_raw_tables(spark, data_dir), LIPIDS)


def latest_sodium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sodium reading used in each customer's risk profile, with its ID and derived columns."""
    return latest_readings(read_raw_tables(spark, data_dir), SODIUM)


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the customer mart: demographics, engagement and lifetime risk flags."""
    return store_mart(
        DIMENSION, read_raw_tables(spark, data_dir), Warehouse(spark, output), as_of
    ).drop(RUN_TIMESTAMP)


def clinical_risk_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the risk mart: latest measurements, risk scores, recommendation and care priority."""
    return store_mart(
        RISK_PROFILE, read_raw_tables(spark, data_dir), Warehouse(spark, output), as_of
    ).drop(RUN_TIMESTAMP)


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the six staging views and both marts, and report their sizes. Warehouses build in place by default."""
    source = Warehouse(spark, data_dir)
    if source.has_raw_layer():
        models = build_models(Warehouse(spark, output or data_dir), as_of, source)
    else:
        models = build_models(
            Warehouse(spark, output), as_of, Extracts(spark, data_dir)
        )
    return describe_models(read_raw_tables(spark, data_dir), models)


def measurement_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a long-format fact table of all measured values, each with its checkup and customer."""
    return Warehouse(spark, output).store(
        "measurement_facts", measurement_fact_table(read_raw_tables(spark, data_dir))
    )


def checkup_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the panels taken at each checkup and their main measures."""
    return panel_summary(read_raw_tables(spark, data_dir))


def pseudonymized_checkups(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    secret: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write checkups for research, without IDs or dates. Stable pseudonyms across loads require a ``secret``."""
    raw = read_raw_tables(spark, data_dir)
    checkups = build_research_table(
        raw, as_of, secret or derive_secret(raw[CUSTOMERS.name])
    )
    return Warehouse(spark, output).store("pseudonymized_checkups", checkups)


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Build the customer mart if it does not exist, then upsert only the affected customers for each batch."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    mart = mart_table(warehouse, DIMENSION)
    if not mart.exists():
        store_mart(DIMENSION, extracts, warehouse, as_of)
    refresh_dimension(
        mart, extracts, extracts.declared_batches(DIMENSION_INPUTS), as_of
    )
    return mart.read().select(
        "customer_id",
        "email",
        "total_checkups",
        "latest_checkup_date",
        "engagement_status",
        "avg_bmi",
        "total_risk_flags",
        "overall_risk_category",
    )


def incremental_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Build the risk mart if it does not exist, then rescore only the customers affected by incremental extracts."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    mart = mart_table(warehouse, RISK_PROFILE)
    if not mart.exists():
        store_mart(RISK_PROFILE, extracts, warehouse, as_of)
    refresh_risk_profile(
        mart, extracts, extracts.declared_batches(SOURCE_TABLES.values()), as_of
    )
    return mart.read().drop(RUN_TIMESTAMP)
