"""Duplicate detection for customer registrations and readings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.demographics import GENDERS, PLACEHOLDER_BIRTH_DATE
from vitalake.functions.text import normalize
from vitalake.operators.components import connected_components
from vitalake.operators.frames import materialize, union_all
from vitalake.operators.lookup import lookup_join
from vitalake.operators.spelling import find_similar_pairs
from vitalake.plans.staging import stage_customers
from vitalake.tables import ReadingTable

_DEDUP_IGNORED_COLUMNS = ("reading_id", "notes", "created_at")


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return normalized emails shared by multiple customers, with the number of distinct raw spellings."""
    return (
        customers.where("email IS NOT NULL")
        .groupBy(F.col("email").alias("spelling"))
        .agg(F.count("*").alias("customers"), F.min("customer_id").alias("customer_id"))
        .groupBy(normalize(F.col("spelling")).alias("email"))
        .agg(
            F.sum("customers").alias("customer_count"),
            F.count("*").alias("raw_spellings"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .where("customer_count > 1")
    )


def find_duplicate_readings(table: ReadingTable, readings: DataFrame) -> DataFrame:
    """Return readings with the same checkup, measurement time and values as a reading with a lower ID."""
    dedup_key = F.struct(
        *(column for column in table.columns if column not in _DEDUP_IGNORED_COLUMNS)
    )
    candidates = readings.where(
        "checkup_id IS NOT NULL AND measurement_time IS NOT NULL"
    )
    return _find_duplicate_rows(candidates, "reading_id", dedup_key).selectExpr(
        f"'{table.name}' AS table_name",
        "reading_id",
        "first_id AS kept_reading_id",
        "copy_count",
    )


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same birth date and full names within an edit distance of two."""
    full_name = F.concat(
        _normalize_match_key("first_name"),
        F.lit(" "),
        _normalize_match_key("last_name"),
    )
    candidates = customers.select("customer_id", "date_of_birth", full_name).toDF(
        "id", "block", "text"
    )
    return find_similar_pairs(materialize(candidates).dropna()).toDF(
        "customer_id_a", "customer_id_b", "edit_distance"
    )


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers that match transitively on email, or on name and birth date."""
    duplicates = _find_duplicate_customers(customers)
    clusters = duplicates.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    cluster_roots = clusters.withColumn("customer_id", F.col("cluster_id"))
    members = union_all(
        [cluster_roots, lookup_join(duplicates, clusters, ["cluster_id"])]
    )
    return customers.join(members, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def build_master_records(customers: DataFrame, as_of: date) -> DataFrame:
    """Merge the registrations in each cluster (see ``cluster_customers``) into one master record.

    Each attribute comes from the most recently updated registration with a valid value, or is null if there is none.
    """
    validity_rules = {
        "first_name": F.col("first_name") != "",
        "last_name": F.col("last_name") != "",
        "email": F.col("email").like("_%@_%"),
        "date_of_birth": (F.col("date_of_birth") > PLACEHOLDER_BIRTH_DATE)
        & (F.col("date_of_birth") <= as_of),
        "gender": F.col("gender").isin(*GENDERS),
    }
    recency = F.struct(F.coalesce("updated_at", "created_at"), "customer_id")
    return (
        stage_customers(customers, as_of)
        .join(_find_duplicate_customers(customers), "customer_id", "left")
        .groupBy(F.coalesce("cluster_id", "customer_id").alias("cluster_id"))
        .agg(
            F.count("*").alias("registrations"),
            F.min("created_at").alias("first_registered_at"),
            *(
                F.max_by(column, F.when(is_valid, recency)).alias(column)
                for column, is_valid in validity_rules.items()
            ),
        )
    )


def _find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate customer to its ``cluster_id``, the cluster's lowest customer ID, which is itself omitted.

    Customers sharing a match key are linked to the lowest ID rather than pairwise, so the edge count stays
    linear in the number of customers even if a third of them share one email address.
    """
    normalized_columns = [
        _normalize_match_key(name).alias(name)
        for name in ("email", "first_name", "last_name")
    ]
    normalized_df = materialize(
        customers.select("customer_id", "date_of_birth", *normalized_columns)
    )
    edges = union_all(
        _find_duplicate_rows(
            normalized_df.dropna(subset=match_columns),
            "customer_id",
            F.struct(*match_columns),
        )
        for match_columns in (["email"], ["first_name", "last_name", "date_of_birth"])
    )
    return connected_components(edges.select("customer_id", "first_id")).toDF(
        "customer_id", "cluster_id"
    )


def _normalize_match_key(column: str) -> Column:
    """Normalize a name or email for matching. Empty strings become null so that they never match."""
    return F.nullif(normalize(F.col(column)), F.lit(""))


def _find_duplicate_rows(df: DataFrame, id_column: str, dedup_key: Column) -> DataFrame:
    """Return all but the lowest ID per ``dedup_key``, with that lowest ID (``first_id``) and the ``copy_count``."""
    keyed_df = df.select(id_column, dedup_key.alias("content"))
    groups = keyed_df.groupBy("content").agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("copy_count")
    )
    return (
        lookup_join(keyed_df, groups.where("copy_count > 1"), ["content"])
        .where(f"{id_column} != first_id")
        .drop("content")
    )
