"""Helpers for joining readings to customers, always through a usable checkup."""

from pyspark.sql import DataFrame

from vitalake.operators.lookup import lookup_join
from vitalake.plans.staging import stage_checkups
from vitalake.tables import CHECKUPS, CUSTOMERS, Tables


def usable_checkups(raw: Tables, *columns: str) -> DataFrame:
    """Return the ID, customer ID and date of every staged checkup, plus any additional staged ``columns``."""
    return stage_checkups(
        raw[CHECKUPS.name], "checkup_id", "customer_id", "checkup_date", *columns
    )


def customer_checkups(raw: Tables, *columns: str) -> DataFrame:
    """Return usable checkups with a non-null customer ID."""
    return usable_checkups(raw, *columns).where("customer_id IS NOT NULL")


def dated_checkups(raw: Tables, *columns: str) -> DataFrame:
    """Return usable checkups with a non-null customer ID and checkup date."""
    return usable_checkups(raw, *columns).where(
        "customer_id IS NOT NULL AND checkup_date IS NOT NULL"
    )


def join_checkups(readings: DataFrame, checkups: DataFrame) -> DataFrame:
    """Join readings to ``checkups`` on ``checkup_id``, dropping unmatched readings.

    The join is salted to handle skew: self-service devices record years of readings under a single checkup.
    A plain join is enough for readings already aggregated to one row per checkup.
    """
    return lookup_join(readings, checkups, ["checkup_id"])


def filter_known_customers(raw: Tables, df: DataFrame) -> DataFrame:
    """Keep rows whose customer exists. ``df`` must already be reduced to a few rows per customer."""
    return df.join(raw[CUSTOMERS.name], "customer_id", "left_semi")
