"""Sessionization of blood-pressure readings.

Spark's ``session_window`` emits a session only once a watermark has closed it, and sorts all of a key's
readings in one task. Here a late reading can still merge two sessions, and each task pre-aggregates its
readings by checkup and 30-minute bucket, so the sort for a checkup covers only the micro-batch's buckets and
the adjacent stored sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalake.operators.frames import union_all
from vitalake.operators.narrowing import apply_bloom_filter
from vitalake.sources.stored import StoredTable
from vitalake.sources.warehouse import ANALYTICS, Warehouse
from vitalake.streaming.runner import build_foreach_batch_writer

GAP_MINUTES = 30
MAX_GAP = f"{GAP_MINUTES} minutes"

_TOTAL_COLUMNS = ("reading_count", "systolic_total", "diastolic_total")
_SCHEMA = (
    "checkup_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    + ", ".join(f"{column} bigint" for column in _TOTAL_COLUMNS)
)


def get_session_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        ANALYTICS, "pressure_sessions", ["checkup_id", "session_start"]
    )


def session_means(warehouse: Warehouse) -> DataFrame:
    """Return the stored sessions with their mean pressures."""
    return (
        get_session_table(warehouse)
        .read()
        .selectExpr(
            "checkup_id",
            "session_start",
            "session_end",
            "reading_count",
            "systolic_total / reading_count AS mean_systolic",
            "diastolic_total / reading_count AS mean_diastolic",
        )
    )


def build_session_writer(
    readings_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that groups each checkup's readings into sessions with gaps of at most ``MAX_GAP``."""
    session_table = get_session_table(warehouse)
    session_table.create_if_absent(_SCHEMA)

    def upsert_sessions(batch_df: DataFrame, label: str) -> None:
        if not session_table.holds(label):
            intervals_df = _aggregate_by_time_bucket(batch_df)
            merged_df = _merge_sessions(
                union_all(
                    [
                        intervals_df,
                        _find_adjacent_sessions(session_table.read(), intervals_df),
                    ]
                )
            )
            session_table.upsert(
                merged_df, label, remove_where=F.isnull("reading_count")
            )

    valid_df = readings_df.select(
        "checkup_id", "measurement_time", "systolic_pressure", "diastolic_pressure"
    ).dropna()
    return build_foreach_batch_writer(
        valid_df, warehouse, "pressure_sessions", upsert_sessions
    )


def _aggregate_by_time_bucket(readings_df: DataFrame) -> DataFrame:
    """Pre-aggregate by checkup and ``MAX_GAP`` time bucket, since readings in one bucket always share a session."""
    return (
        readings_df.groupBy("checkup_id", F.window("measurement_time", MAX_GAP))
        .agg(
            F.min("measurement_time").alias("session_start"),
            F.max("measurement_time").alias("session_end"),
            F.count("*").alias("reading_count"),
            F.sum("systolic_pressure").alias("systolic_total"),
            F.sum("diastolic_pressure").alias("diastolic_total"),
            F.lit(True).alias("is_new"),
        )
        .drop("window")
    )


def _find_adjacent_sessions(
    sessions_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Return the stored sessions that overlap a new interval's time bucket or an adjacent bucket."""

    def explode_buckets(df: DataFrame, margin: int) -> DataFrame:
        first_bucket, last_bucket = (
            f"floor((unix_date(date({column})) * 1440L + hour({column}) * 60 + minute({column})) / {GAP_MINUTES})"
            for column in ("session_start", "session_end")
        )
        return df.withColumn(
            "slot",
            F.expr(
                f"explode(sequence({first_bucket} - {margin}, {last_bucket} + {margin}))"
            ),
        )

    join_keys = ["checkup_id", "slot"]
    buckets_df = explode_buckets(intervals_df, margin=1).select(*join_keys)
    return (
        apply_bloom_filter(
            explode_buckets(sessions_df, margin=0), buckets_df, join_keys
        )
        .join(buckets_df, join_keys, "left_semi")
        .drop("slot")
        .distinct()
    )


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Return new or updated sessions, plus a tombstone (null totals) for each stored session merged into them."""
    ordered_window = Window.partitionBy("checkup_id").orderBy("session_start", "is_new")
    session_window = Window.partitionBy("checkup_id", "sitting")
    max_prior_end = F.max("session_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # The first interval of a session carries the aggregates for the whole session.
    needs_upsert = F.col("opens") & F.bool_or("is_new").over(session_window)
    needs_delete = ~F.col("opens") & ~F.col("is_new")
    return (
        intervals_df.fillna(False, ["is_new"])
        .withColumn("reach", max_prior_end)
        .withColumn(
            "opens",
            F.expr(f"reach IS NULL OR session_start > reach + INTERVAL {MAX_GAP}"),
        )
        .withColumn("sitting", F.count_if("opens").over(ordered_window))
        .select(
            "checkup_id",
            "session_start",
            F.max("session_end").over(session_window).alias("session_end"),
            *(
                F.when(F.col("opens"), F.sum(column).over(session_window)).alias(column)
                for column in _TOTAL_COLUMNS
            ),
            (needs_upsert | needs_delete).alias("changes"),
        )
        .where("changes")
        .drop("changes")
    )
