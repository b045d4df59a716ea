"""Raw data profiling: column statistics, foreign key skew and entry delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all
from vitalake.operators.frequent import find_frequent_values
from vitalake.operators.quantiles import exact_percentiles
from vitalake.tables import CHILD_TABLES, READING_TABLES, Tables

SECONDS_PER_DAY = 86_400

# The cast alone would round a negative delay up.
_DELAY_SECONDS_FLOOR_SQL = (
    "bigint(delay) - int(delay < CAST(bigint(delay) AS INTERVAL SECOND))"
)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, top value frequency and maximum string length.

    Each column is its own grouping set, so the table is scanned once and values keep their types.
    """
    columns = df.columns
    column_name_cases = " ".join(
        f"WHEN grouping(`{column}`) = 0 THEN '{column}'" for column in columns
    )
    is_null = " AND ".join(f"`{column}` IS NULL" for column in columns)
    length_exprs = [
        f"length(`{column}`)"
        for column, data_type in df.dtypes
        if data_type == "string"
    ]
    value_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        F.expr(f"CASE {column_name_cases} END AS column_name"),
        F.expr("count(*) AS _rows"),
    )
    value_stats = value_counts.selectExpr(
        "column_name",
        "_rows",
        f"{is_null} AS _is_null",
        f"coalesce({', '.join([*length_exprs, 'int(NULL)'])}) AS _length",
    )
    empty_table_defaults = df.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name"),
        F.expr("0L AS _rows"),
        F.expr("true AS _is_null"),
    )
    return (
        union_all([value_stats, empty_table_defaults])
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.expr("sum(_rows) AS row_count"),
            F.expr("sum(if(_is_null, _rows, 0)) AS null_count"),
            F.expr("count_if(NOT _is_null) AS distinct_count"),
            F.expr("max(if(_is_null, 0, _rows)) AS top_value_count"),
            F.expr("max(_length) AS max_length"),
        )
    )


def find_skewed_foreign_keys(raw: Tables, min_percent: int = 1) -> DataFrame:
    """Return the customer and checkup IDs referenced by at least ``min_percent`` percent of a child table's rows."""
    foreign_keys = union_all(
        raw[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.parent.key} AS parent_id"
        )
        for table in CHILD_TABLES
    )
    skewed_keys = find_frequent_values(
        foreign_keys, "table_name", "parent_id", min_percent
    )
    return skewed_keys.selectExpr(
        "table_name", "parent_id", "count AS estimated_rows", "total AS total_rows"
    )


def summarize_entry_delays(raw: Tables) -> DataFrame:
    """Summarize the delay in seconds from measurement to entry, per reading table and entry month."""
    lags = union_all(
        raw[table.name]
        .where("measurement_time IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "trunc(date(created_at), 'month') AS month_start",
            "created_at - measurement_time AS delay",
        )
        for table in READING_TABLES
    ).selectExpr("table_name", "month_start", f"{_DELAY_SECONDS_FLOOR_SQL} AS lag")
    return exact_percentiles(
        lags,
        ["table_name", "month_start"],
        "lag",
        {"median_lag_seconds": 50, "p99_lag_seconds": 99, "max_lag_seconds": 100},
        counts={
            "reading_count": "true",
            "negative_count": "lag < 0",
            "late_count": f"lag > {SECONDS_PER_DAY}",
        },
    )
