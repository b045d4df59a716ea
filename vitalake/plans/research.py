"""A pseudonymized table of checkups for research.

IDs, names, notes and dates are excluded. Someone with prior knowledge of a patient can still re-identify them
from their measurements, so the table is less sensitive than the marts but is not anonymous.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.demographics import normalize_gender
from vitalake.operators.frames import materialize
from vitalake.operators.lookup import lookup_join
from vitalake.plans.facts import plausible_means
from vitalake.plans.staging import stage_customers
from vitalake.plans.visits import customer_checkups
from vitalake.tables import CUSTOMERS, MEASURES, Tables

WITHHELD = "Withheld"


def build_research_table(
    raw: Tables, as_of: date, secret: str, min_group_size: int = 11
) -> DataFrame:
    """Return one row per usable checkup of a known customer, with the means of its plausible readings.

    ``patient`` is a hash of the customer ID and ``secret``, so only tables built with the same secret can be
    linked. The secret is visible in Spark query plans. ``study_day`` counts from the patient's first checkup.
    Gender, then age group, is suppressed for groups with fewer than ``min_group_size`` patients.
    """
    checkups = customer_checkups(raw, "bmi")
    first_checkup_dates = checkups.groupBy("customer_id").agg(
        F.min("checkup_date").alias("first_checkup")
    )
    patients = materialize(
        stage_customers(
            raw[CUSTOMERS.name], as_of, "customer_id", "age_group", "gender"
        )
        .withColumn("gender", normalize_gender(F.col("gender")))
        .withColumn(
            "patient", F.sha2(F.concat_ws(":", "customer_id", F.lit(secret)), 256)
        )
        .join(first_checkup_dates, "customer_id")
    )
    patient_demographics = patients.join(
        F.broadcast(_anonymize_demographics(patients, min_group_size)),
        ["age_group", "gender"],
    )
    checkups_with_means = checkups.join(plausible_means(raw), "checkup_id", "left")
    return lookup_join(
        checkups_with_means, patient_demographics, ["customer_id"], probe=checkups
    ).select(
        "patient",
        F.col("shown_age_group").alias("age_group"),
        F.col("shown_gender").alias("gender"),
        F.datediff("checkup_date", "first_checkup").alias("study_day"),
        "bmi",
        *MEASURES,
    )


def derive_secret(customers: DataFrame) -> str:
    """Derive a secret that is reproducible only from the full customer table and changes when any row changes."""
    digest = F.sha2(F.to_json(F.struct("*")), 256)
    parts = [
        F.bit_xor(F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint"))
        for start in (1, 16, 31)
    ]
    return "-".join(map(str, customers.agg(*parts).first()))


def _anonymize_demographics(patients: DataFrame, min_group_size: int) -> DataFrame:
    """Map each age group and gender to its published values after small-cell suppression (at most 30 rows)."""

    def suppress_small_groups(column: str, group_size: Column) -> Column:
        return F.when(group_size >= min_group_size, F.col(column)).otherwise(WITHHELD)

    merged_group_size = F.sum("count").over(
        Window.partitionBy("age_group", "shown_gender")
    )
    return (
        patients.groupBy("age_group", "gender")
        .count()
        .withColumn("shown_gender", suppress_small_groups("gender", F.col("count")))
        .withColumn(
            "shown_age_group", suppress_small_groups("age_group", merged_group_size)
        )
    )
