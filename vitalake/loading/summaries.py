"""Summaries and previews of loaded or exported tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all
from vitalake.sources.exports import LOAD_ID
from vitalake.tables import CHECKUPS, CUSTOMERS, READING_TABLES, SOURCE_TABLES, Tables

# The text column and numeric column to spot-check for each table.
_SPOT_CHECK_COLUMNS = {
    CUSTOMERS.name: ("last_name", "NULL"),
    CHECKUPS.name: ("notes", "weight_kg"),
    **{table.name: ("notes", table.measures[0]) for table in READING_TABLES},
}


def summarize_tables(tables: Tables) -> DataFrame:
    """Return the row count, column count, null count and key range of each table."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            " + ".join(f"count_if(`{column}` IS NULL)" for column in df.columns)
            + " AS null_cells",
            f"min({SOURCE_TABLES[name].key}) AS min_key",
            f"max({SOURCE_TABLES[name].key}) AS max_key",
        )
        for name, df in tables.items()
    )


def preview_tables(tables: Tables, num_rows: int = 3) -> DataFrame:
    """Return each table's row count and first ``num_rows`` rows by key as JSON; an empty table yields one row."""
    count_dfs, sample_dfs = [], []
    for name, df in tables.items():
        key = SOURCE_TABLES[name].key
        name_expr = f"'{name}' AS table_name"
        json_expr = "to_json(struct(*), map('ignoreNullFields', 'false')) AS row_text"
        count_dfs.append(df.selectExpr(name_expr, "count(*) AS total_rows"))
        sample_dfs.append(
            df.orderBy(key)
            .limit(num_rows)
            .selectExpr(name_expr, f"{key} AS row_id", json_expr)
        )
    preview_df = union_all(count_dfs).join(union_all(sample_dfs), "table_name", "left")
    return preview_df.select("table_name", "row_id", "total_rows", "row_text")


def summarize_loads(exported_tables: Tables) -> DataFrame:
    """Return the row count, distinct key count and key range for each table and load in an export."""
    keys_df = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", LOAD_ID, f"{SOURCE_TABLES[name].key} AS key"
        )
        for name, df in exported_tables.items()
    )
    return keys_df.groupBy("table_name", LOAD_ID).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )


def spot_check(tables: Tables) -> DataFrame:
    """Select a string, a number and a timestamp from every row, since text formats tend to corrupt these types."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{SOURCE_TABLES[name].key} AS row_id",
            f"{_SPOT_CHECK_COLUMNS[name][0]} AS text_value",
            f"CAST({_SPOT_CHECK_COLUMNS[name][1]} AS decimal(12,2)) AS number_value",
            "created_at",
        )
        for name, df in tables.items()
    )
