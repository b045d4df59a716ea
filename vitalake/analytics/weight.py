"""Per-customer weight trends and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.numeric import to_hundredths
from vitalake.operators.lookup import lookup_join
from vitalake.plans.visits import customer_checkups, dated_checkups
from vitalake.tables import Tables

DAYS_PER_YEAR = 365.25


def compute_weight_slopes(raw: Tables, min_days: int = 3) -> DataFrame:
    """Compute the least-squares weight trend for customers with checkups on at least ``min_days`` distinct days."""
    weights_df = dated_checkups(raw, "weight_kg").selectExpr(
        "customer_id",
        "weight_kg",
        "unix_date(date(checkup_date)) AS day",
        "struct(checkup_date, checkup_id) AS place",
    )
    return (
        weights_df.groupBy("customer_id")
        .agg(
            F.expr("count(*) AS checkup_count"),
            F.expr("min_by(weight_kg, place) AS first_weight_kg"),
            F.expr("max_by(weight_kg, place) AS last_weight_kg"),
            F.expr(f"regr_slope(weight_kg, day) * {DAYS_PER_YEAR}D AS kg_per_year"),
            F.expr("count(DISTINCT day) AS days"),
        )
        .where(f"days >= {min_days}")
        .drop("days")
    )


def find_weight_outliers(
    raw: Tables, min_checkups: int = 5, mad_multiplier: int = 5, min_kg: int = 10
) -> DataFrame:
    """Return weights that differ from the customer's median by more than both ``min_kg`` and ``mad_multiplier`` MADs.

    The median and MAD (median absolute deviation) use distinct weights and their frequencies; the column type limits
    these to under 100,000 regardless of checkup count. Midpoints of integer hundredths are exact as doubles.
    """
    checkups_df = customer_checkups(raw, "weight_kg").select(
        "checkup_id", "customer_id", "weight_kg"
    )
    customer_window = Window.partitionBy("customer_id")
    outliers_df = (
        checkups_df.groupBy("customer_id", "weight_kg")
        .count()
        .withColumn("weight", to_hundredths(F.col("weight_kg")))
        .withColumn("checkups", F.sum("count").over(customer_window))
        .where(f"checkups >= {min_checkups}")
        .withColumn(
            "median", F.percentile("weight", 0.5, F.col("count")).over(customer_window)
        )
        .withColumn("distance", F.expr("abs(weight - median)"))
        .withColumn(
            "mad", F.percentile("distance", 0.5, F.col("count")).over(customer_window)
        )
        .where(f"distance > {mad_multiplier} * mad AND distance > {min_kg * 100}")
        .selectExpr(
            "customer_id",
            "weight_kg",
            "median / 100 AS median_kg",
            "mad / 100 AS mad_kg",
        )
    )
    return lookup_join(checkups_df, outliers_df, ["customer_id", "weight_kg"]).select(
        *checkups_df.columns, "median_kg", "mad_kg"
    )
