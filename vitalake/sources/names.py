"""Spark catalog views that expose a warehouse to SQL queries.

They are shared by all sessions of an application and, if the catalog has a metastore, by all applications.
"""

import threading

from pyspark.sql import SparkSession

from vitalake.descriptions import RELATION_DESCRIPTIONS, describe_column
from vitalake.functions.text import sql_literal
from vitalake.sources.folders import HadoopPath

_OWNER_PROPERTY = "vitalake.warehouse"

# Spark replaces a view by dropping and recreating it, which is not thread-safe.
_view_replace_lock = threading.Lock()


def define_view(
    warehouse_dir: HadoopPath, layer: str, name: str, query: str, columns: list[str]
) -> None:
    """Create or replace the view ``layer.name`` from ``query``, with relation and column descriptions as comments."""
    columns_ddl = ", ".join(
        f"`{column}` COMMENT {sql_literal(describe_column(name, column))}"
        for column in columns
    )
    with _view_replace_lock:
        warehouse_dir.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {sql_literal(f'{warehouse_dir.path}/_{layer}')}"
        )
        warehouse_dir.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{name} ({columns_ddl}) COMMENT {sql_literal(RELATION_DESCRIPTIONS[name])} "
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {sql_literal(warehouse_dir.uri())}) AS {query}"
        )


def is_view_owned_by(warehouse_dir: HadoopPath, layer: str, name: str) -> bool:
    """Return whether the view ``layer.name`` exists and belongs to the given warehouse."""
    return _get_view_owner(warehouse_dir.spark, layer, name) == warehouse_dir.uri()


def _get_view_owner(spark: SparkSession, layer: str, name: str) -> str | None:
    # SHOW TBLPROPERTIES would resolve the view first, and fail if its underlying files have been deleted.
    catalog = spark._jsparkSession.sharedState().externalCatalog()
    if not (catalog.databaseExists(layer) and catalog.tableExists(layer, name)):
        return None
    owner = catalog.getTable(layer, name).properties().get(_OWNER_PROPERTY)
    return owner.get() if owner.isDefined() else None
