"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.keyed import join_null_safe

BIN_BITS = 16


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute nearest-rank ``percentiles`` of the integer ``value_col`` per group, at rank ceiling(p * n / 100).

    ``counts`` adds the number of values that satisfy each SQL condition. Spark's built-in ``percentile`` collects
    all distinct values of a group in one task. This builds a histogram and accumulates its counts at two levels:
    within bins of 65,536 consecutive integers, and across the bin totals.
    """
    group_window = Window.partitionBy(*group_cols)
    bin_window = Window.partitionBy(*group_cols, "_bin").orderBy(value_col)
    histogram = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_count"))
        .withColumn("_bin", F.shiftright(value_col, BIN_BITS))
    )
    bins = (
        histogram.groupBy(*group_cols, "_bin")
        .agg(F.sum("_count").alias("_size"))
        .select(
            *group_cols,
            "_bin",
            (F.sum("_size").over(group_window.orderBy("_bin")) - F.col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(group_window).alias("_total"),
        )
    )
    rank = F.col("_before") + F.sum("_count").over(bin_window)
    ranked = join_null_safe(histogram, bins, [*group_cols, "_bin"], "inner").withColumn(
        "_rank", rank
    )
    return ranked.groupBy(*group_cols).agg(
        *(
            F.expr(f"sum(if({condition}, _count, 0)) AS {name}")
            for name, condition in (counts or {}).items()
        ),
        *(
            F.expr(f"min(if(_rank * 100 >= _total * {p}, {value_col}, NULL)) AS {name}")
            for name, p in percentiles.items()
        ),
    )
