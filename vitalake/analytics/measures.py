"""Population statistics of the nine measures."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.numeric import exact_mean
from vitalake.operators.frames import materialize, alias_columns, create_small_df
from vitalake.operators.lookup import lookup_join
from vitalake.plans.facts import measured_values, unpivot_measures, plausible_means
from vitalake.plans.latest import with_latest_values
from vitalake.plans.staging import stage_customers
from vitalake.tables import CUSTOMERS, MEASURES, Tables

CHART_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RANKED_MEASURES = ("bmi", "systolic_pressure", "glucose_level", "ldl_cholesterol")
_SKETCH_ACCURACY = 1000


def compute_monthly_trends(raw: Tables) -> DataFrame:
    """Compute each measure's monthly count, mean, standard deviation and year-over-year ratio of means."""
    prior_year_window = (
        Window.partitionBy("measure")
        .orderBy(F.expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-12, -12)
    )
    return (
        _get_timestamped_values(raw)
        .groupBy(
            "measure", F.expr("trunc(date(measurement_time), 'month') AS month_start")
        )
        .agg(
            F.count("*").alias("value_count"),
            exact_mean(F.col("measured_value")).alias("mean_value"),
            F.stddev_samp("measured_value").alias("stddev_value"),
        )
        .withColumn(
            "year_ratio",
            F.try_divide("mean_value", F.max("mean_value").over(prior_year_window)),
        )
    )


def estimate_yearly_percentiles(raw: Tables) -> DataFrame:
    """Estimate ``CHART_PERCENTILES`` per measure and year using a mergeable sketch with a rank error of 0.1%."""
    fractions = [percentile / 100 for percentile in CHART_PERCENTILES]
    return (
        _get_timestamped_values(raw)
        .groupBy("measure", F.year("measurement_time").alias("measurement_year"))
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(CHART_PERCENTILES)).alias("percentile_no"),
            F.percentile_approx(
                F.expr("double(measured_value)"), fractions, _SKETCH_ACCURACY
            ).alias("estimate"),
        )
        .select(
            "measure",
            "measurement_year",
            "value_count",
            F.inline(F.arrays_zip("percentile_no", "estimate")),
        )
        .select(
            "measure", "measurement_year", "percentile_no", "value_count", "estimate"
        )
    )


def _get_timestamped_values(raw: Tables) -> DataFrame:
    return measured_values(raw, "measurement_time").where(
        "measurement_time IS NOT NULL"
    )


def compute_peer_percentile_ranks(raw: Tables, as_of: date) -> DataFrame:
    """Compute the share of customers at or below each customer's latest values, within their age group and overall.

    Cumulative sums run over counts per distinct value. Values have two decimal places, which keeps cardinality
    low, so no task has to sort all customers for a measure.
    """
    customers = stage_customers(raw[CUSTOMERS.name], as_of, "customer_id", "age_group")
    latest_df = materialize(with_latest_values(raw, customers, *RANKED_MEASURES))
    values = unpivot_measures(latest_df, RANKED_MEASURES, customers.columns)
    join_keys = ["measure", "age_group", "measured_value"]

    def cumulative_share(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.sum("count").over(window.orderBy("measured_value")) / F.sum(
            "count"
        ).over(window)

    shares = {
        "peer_share": cumulative_share("measure", "age_group"),
        "overall_share": cumulative_share("measure"),
    }
    return lookup_join(
        values,
        values.groupBy(*join_keys).count().select(*join_keys, *alias_columns(shares)),
        join_keys,
    ).selectExpr(
        "customer_id", "measure", "measured_value AS latest_value", "age_group", *shares
    )


def compute_correlations(raw: Tables) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures, using per-checkup means of plausible readings."""
    means = plausible_means(raw)
    pairs = list(combinations(sorted(MEASURES), 2))
    stack_args = ", ".join(
        f"{pair_id}, {a}, {b}" for pair_id, (a, b) in enumerate(pairs)
    )
    points = means.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    ).dropna()
    pair_stats = points.groupBy("pair").agg(
        F.expr("count(*) AS checkups"),
        F.expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        F.expr(
            "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS coefficient"
        ),
    )
    pair_rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    return (
        create_small_df(
            means.sparkSession,
            pair_rows,
            "pair int, measure_a string, measure_b string",
        )
        .join(pair_stats, "pair", "left")
        .selectExpr(
            "measure_a",
            "measure_b",
            "coalesce(checkups, 0) AS checkup_count",
            "if(both_vary, coefficient, NULL) AS correlation",
        )
    )
