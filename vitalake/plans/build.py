"""Publish the staging views and write the two marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import create_small_df, union_all
from vitalake.plans.customers import DIMENSION, customer_dimension
from vitalake.plans.risk_profile import RISK_PROFILE, risk_profile
from vitalake.plans.staging import stage, staging_sql, view_name, with_run_timestamp
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import ANALYTICS, RAW, STAGING, Warehouse
from vitalake.tables import CUSTOMERS, SOURCE_TABLES, SourceTable, Tables

MARTS = {DIMENSION: customer_dimension, RISK_PROFILE: risk_profile}


def build_staging_models(raw: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return the six staging models keyed by view name, without publishing them."""
    return {
        view_name(table): stage(table, raw[name], as_of)
        for name, table in SOURCE_TABLES.items()
    }


def publish_staging_view(
    table: SourceTable, raw: Tables | Warehouse, as_of: date
) -> DataFrame:
    """Register a table's staging model as a view, recomputed on every read, and return its current rows.

    A view over a warehouse reflects subsequent loads from any job. A view over a folder of extracts is
    session-scoped, and picks up new files after ``REFRESH TABLE``.
    """
    is_warehouse = isinstance(raw, Warehouse)
    raw_df = raw.publish_raw(table.name) if is_warehouse else raw[table.name]
    model = with_run_timestamp(stage(table, raw_df, as_of))
    if is_warehouse:
        query = staging_sql(table, raw_df, raw.published_name(RAW, table.name), as_of)
        raw.publish_query(STAGING, view_name(table), query, model.columns)
    else:
        model.createOrReplaceTempView(view_name(table))
    return model


def mart_table(warehouse: Warehouse, name: str) -> StoredTable:
    return warehouse.table(ANALYTICS, name, [CUSTOMERS.key])


def publish_mart(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.publish(ANALYTICS, name, [CUSTOMERS.key])


def store_mart(name: str, raw: Tables, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run a full refresh of one of ``MARTS``, overwriting any previous build, and return the stored rows."""
    mart_table(warehouse, name).replace(with_run_timestamp(MARTS[name](raw, as_of)))
    return publish_mart(warehouse, name)


def build_models(
    warehouse: Warehouse, as_of: date, raw: Tables | Warehouse | None = None
) -> dict[str, DataFrame]:
    """Build and publish all eight models by name, reading from the warehouse's raw layer unless ``raw`` is given.

    The dimension is written before the risk profile, so readers never see a profile for an unknown customer.
    """
    raw = warehouse if raw is None else raw
    models = {
        view_name(table): publish_staging_view(table, raw, as_of)
        for table in SOURCE_TABLES.values()
    }
    tables = raw.raw_tables() if isinstance(raw, Warehouse) else raw
    return models | {name: store_mart(name, tables, warehouse, as_of) for name in MARTS}


def open_models(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Register models built by another session so they can be queried by name, without rebuilding them."""
    views = {
        view_name(table): publish_staging_view(table, warehouse, as_of)
        for table in SOURCE_TABLES.values()
    }
    return views | {name: publish_mart(warehouse, name) for name in MARTS}


def describe_models(raw: Tables, models: Tables) -> DataFrame:
    """Return one summary row per model with counts of its rows, dropped raw rows and flagged readings."""
    sources = {
        view_name(table): table for table in SOURCE_TABLES.values()
    } | dict.fromkeys(MARTS, CUSTOMERS)
    metadata, count_inputs = [], []
    for name, source in sources.items():
        has_flag = "data_quality_flag" in models[name].columns
        metadata.append(
            (
                name,
                *(("analytics", "table") if name in MARTS else ("staging", "view")),
                has_flag,
            )
        )
        flag_sql = "data_quality_flag" if has_flag else "false"
        count_inputs.append(
            models[name].selectExpr(
                f"'{name}' AS model_name", "1 AS published", f"{flag_sql} AS flagged"
            )
        )
        count_inputs.append(
            raw[source.name].selectExpr(f"'{name}' AS model_name", "1 AS loaded")
        )
    counts = (
        union_all(count_inputs)
        .groupBy("model_name")
        .agg(
            F.expr("count(published) AS row_count"),
            F.expr("count(loaded) - count(published) AS dropped_rows"),
            F.expr("count_if(flagged) AS flagged_rows"),
        )
    )
    schema = "model_name string, layer string, materialization string, has_flag boolean"
    summary = (
        create_small_df(counts.sparkSession, metadata, schema)
        .join(counts, "model_name", "left")
        .fillna(0)
    )
    return summary.withColumn(
        "flagged_rows", F.expr("if(has_flag, flagged_rows, NULL)")
    ).drop("has_flag")
