"""Data dictionary for the published relations, queried through the catalog and plain SQL only."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.frames import create_small_df, union_all
from vitalake.plans.build import MARTS
from vitalake.plans.staging import RUN_TIMESTAMP, view_name
from vitalake.quality.suites import ALL_CHECKS
from vitalake.sources.warehouse import ANALYTICS, RAW, STAGING
from vitalake.tables import SOURCE_TABLES

_LAYER_BY_RELATION = {
    **dict.fromkeys(SOURCE_TABLES, RAW),
    **dict.fromkeys(map(view_name, SOURCE_TABLES.values()), STAGING),
    **dict.fromkeys(MARTS, ANALYTICS),
}

_DICTIONARY_SCHEMA = (
    "layer string, relation_name string, column_name string, column_position int, data_type string, checks string, "
    "relation_description string, column_description string"
)


def published_columns(spark: SparkSession) -> DataFrame:
    """List the declared columns of each published relation with their types, quality checks and catalog comments."""
    checks_by_column = defaultdict(list)
    for check in ALL_CHECKS:
        checks_by_column[check.table, check.column].append(check.name)
    rows = []
    for name, layer in _LAYER_BY_RELATION.items():
        relation_comment = spark.catalog.getTable(f"{layer}.{name}").description
        fields = [
            field
            for field in spark.table(f"{layer}.{name}").schema
            if _is_declared(name, field.name)
        ]
        for position, field in enumerate(fields, 1):
            type_and_checks = (
                field.dataType.simpleString(),
                ",".join(sorted(checks_by_column[name, field.name])) or None,
            )
            rows.append(
                (
                    layer,
                    name,
                    field.name,
                    position,
                    *type_and_checks,
                    relation_comment,
                    field.metadata["comment"],
                )
            )
    return create_small_df(spark, rows, _DICTIONARY_SCHEMA)


def published_sizes(spark: SparkSession) -> DataFrame:
    """Return each published relation's row count and total null count across its declared columns."""

    def count_rows_and_nulls(name: str, layer: str) -> DataFrame:
        df = spark.table(f"{layer}.{name}")
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)"
            for column in df.columns
            if _is_declared(name, column)
        )
        name_exprs = (f"'{layer}' AS layer", f"'{name}' AS relation_name")
        return df.selectExpr(
            *name_exprs, "count(*) AS row_count", f"{null_count_expr} AS null_cells"
        )

    return union_all(
        count_rows_and_nulls(name, layer) for name, layer in _LAYER_BY_RELATION.items()
    )


def _is_declared(relation: str, column: str) -> bool:
    return (
        column in SOURCE_TABLES[relation].columns
        if relation in SOURCE_TABLES
        else column != RUN_TIMESTAMP
    )
