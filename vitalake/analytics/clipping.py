"""Reference intervals for each measure, computed by iterative outlier removal (sigma clipping)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.numeric import to_hundredths
from vitalake.operators.frames import materialize, create_small_df
from vitalake.plans.facts import measured_values
from vitalake.tables import MEASURES, Tables

_UNBOUNDED = (-(2**63), 2**63 - 1)


def compute_sigma_clipped_stats(raw: Tables, num_stddevs: int = 3) -> DataFrame:
    """Compute statistics after iteratively removing values beyond ``num_stddevs`` standard deviations from the mean.

    The tables are scanned once to build a histogram of distinct values. Each iteration aggregates the histogram
    within the current bounds using integer hundredths, so rounding errors cannot affect which values are kept.
    """
    value_counts = measured_values(raw).groupBy("measure", "measured_value").count()
    histogram = materialize(
        value_counts.withColumn("x", to_hundredths(F.col("measured_value")))
    )

    def join_bounds(bounds: dict[str, tuple]) -> DataFrame:
        rows = [
            (measure, *measure_bounds) for measure, measure_bounds in bounds.items()
        ]
        bounds_df = create_small_df(
            histogram.sparkSession,
            rows,
            "measure string, low bigint, high bigint, cuts int",
        )
        return histogram.join(F.broadcast(bounds_df), "measure")

    bounds = {measure: (*_UNBOUNDED, 0) for measure in MEASURES}
    unconverged_bounds = bounds
    while unconverged_bounds := _compute_narrowed_bounds(
        join_bounds(unconverged_bounds), num_stddevs
    ):
        bounds |= unconverged_bounds

    return _aggregate_within_bounds(join_bounds(bounds)).selectExpr(
        "measure",
        "value_count",
        "kept AS kept_count",
        "cuts AS rounds",
        "double(total) / kept / 100 AS mean_value",
        "sqrt(double(kept * squares - total * total)) / kept / 100 AS stddev_value",
        "CAST(lowest * 0.01 AS decimal(12,2)) AS min_kept",
        "CAST(highest * 0.01 AS decimal(12,2)) AS max_kept",
    )


def _aggregate_within_bounds(histogram_with_bounds: DataFrame) -> DataFrame:
    agg_exprs = {
        "kept": "sum(count)",
        "total": "sum(CAST(x AS decimal(38,0)) * count)",
        "squares": "sum(CAST(x AS decimal(38,0)) * x * count)",
        "lowest": "min(x)",
        "highest": "max(x)",
    }
    return histogram_with_bounds.groupBy("measure", "cuts").agg(
        F.expr("sum(count) AS value_count"),
        *(
            F.expr(f"{expr} FILTER (WHERE x >= low AND x <= high) AS {name}")
            for name, expr in agg_exprs.items()
        ),
    )


def _compute_narrowed_bounds(
    histogram_with_bounds: DataFrame, num_stddevs: int
) -> dict[str, tuple[int, int, int]]:
    """Return the updated bounds and iteration count for each measure with values clipped in this iteration."""
    bounds = {}
    for stats in _aggregate_within_bounds(histogram_with_bounds).collect():
        n, total = stats.kept, int(stats.total)
        # A value x is kept if |n * x - total| <= threshold.
        threshold = math.isqrt(num_stddevs**2 * (n * int(stats.squares) - total**2))
        low = max(stats.lowest, -((threshold - total) // n))
        high = min(stats.highest, (total + threshold) // n)
        if (low, high) != (stats.lowest, stats.highest):
            bounds[stats.measure] = (low, high, stats.cuts + 1)
    return bounds
