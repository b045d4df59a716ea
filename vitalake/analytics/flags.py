"""Supporting evidence, co-occurrence and yearly prevalence of the lifetime risk flags."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import demographics
from vitalake.plans.customers import (
    RISK_FLAGS,
    checkups_with_flags,
    customer_dimension,
    any_flag_aggregates,
)
from vitalake.plans.visits import filter_known_customers
from vitalake.tables import CUSTOMERS, Tables


def summarize_flag_evidence(raw: Tables) -> DataFrame:
    """Return the counts and dates of checkups that tested and raised a flag, per customer and raised flag.

    Flags are never cleared. A ``last_tested_at`` later than ``last_raised_at`` indicates the customer has recovered.
    """
    raised_at = F.when(F.col("is_raised"), F.col("checkup_date"))
    evidence = (
        _unpivot_flags(checkups_with_flags(raw), "customer_id", "checkup_date")
        .groupBy("customer_id", "flag")
        .agg(
            F.count("*").alias("times_tested"),
            F.count_if("is_raised").alias("times_raised"),
            F.min(raised_at).alias("first_raised_at"),
            F.max(raised_at).alias("last_raised_at"),
            F.max("checkup_date").alias("last_tested_at"),
        )
    )
    return filter_known_customers(raw, evidence.where("times_raised > 0"))


def compute_flag_cooccurrence(raw: Tables, as_of: date) -> DataFrame:
    """Compute individual counts, joint count and lift for each pair of lifetime flags among customers with checkups."""
    pair_structs = ", ".join(
        f"struct('{a}' AS flag_a, '{b}' AS flag_b, count_if({a} = 1) AS count_a, count_if({b} = 1) AS count_b, "
        f"count_if({a} + {b} = 2) AS count_both)"
        for a, b in combinations(sorted(RISK_FLAGS), 2)
    )
    return (
        customer_dimension(raw, as_of)
        .where("total_checkups > 0")
        .selectExpr("count(*) AS customers", f"array({pair_structs}) AS pairs")
        .selectExpr("customers", "inline(pairs)")
        .withColumn(
            "lift",
            F.expr(
                "try_divide(double(count_both) * customers, double(count_a) * count_b)"
            ),
        )
        .drop("customers")
    )


def compute_yearly_prevalence(raw: Tables) -> DataFrame:
    """Compute each flag's prevalence per calendar year among the customers tested that year.

    Population ageing alone would increase ``crude_share``. To adjust for this, ``standardized_share`` weights
    the age groups present in each year by their size across all years.
    """
    customer_years = (
        checkups_with_flags(raw)
        .where("checkup_date IS NOT NULL")
        .groupBy("customer_id", F.year("checkup_date").alias("checkup_year"))
        .agg(*any_flag_aggregates(RISK_FLAGS))
        .join(raw[CUSTOMERS.name], "customer_id")
        .withColumn(
            "age_group",
            demographics.age_group(F.col("checkup_year") - F.year("date_of_birth")),
        )
    )
    return (
        _unpivot_flags(customer_years, "checkup_year", "age_group")
        .groupBy("flag", "checkup_year", "age_group")
        .agg(F.count("*").alias("tested"), F.count_if("is_raised").alias("raised"))
        .withColumn(
            "weight", F.sum("tested").over(Window.partitionBy("flag", "age_group"))
        )
        .groupBy("flag", "checkup_year")
        .agg(
            F.expr("sum(tested) AS tested_customers"),
            F.expr("sum(raised) / sum(tested) AS crude_share"),
            F.expr("sum(raised / tested * weight) / sum(weight) AS standardized_share"),
        )
    )


def _unpivot_flags(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(RISK_FLAGS), "flag", "is_raised").where(
        "is_raised IS NOT NULL"
    )
