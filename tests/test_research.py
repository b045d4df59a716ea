"""Test that the pseudonymized table preserves clinical values without exposing identifying information."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows, run_sql
from vitalake.plain_sql import plain_sql
from vitalake.plans.jobs import pseudonymized_checkups
from vitalake.plans.research import WITHHELD, derive_secret
from vitalake.sources.extracts import Extracts
from vitalake.tables import READING_TABLES

# Dummy secret used only in these tests.
SECRET = "not-a-real-secret"
PSEUDONYM_SQL = f"sha256(customer_id || ':{SECRET}') AS patient"


def test_preserves_measurements_and_days_since_first_checkup(
    spark, awkward_dir, as_if_large
):
    avg_joins_sql = "".join(f"""LEFT JOIN (
            SELECT checkup_id, avg(COLUMNS({list(table.measures)}))
            FROM ({plain_sql(f"stg_{table.name}")}) WHERE NOT data_quality_flag GROUP BY 1
        ) USING (checkup_id)""" for table in READING_TABLES)
    expected_sql = f"""
        SELECT * EXCLUDE (checkup_id) FROM (
            SELECT checkup_id, {PSEUDONYM_SQL},
                (checkup_date::DATE - min(checkup_date::DATE) OVER (PARTITION BY customer_id))::INT AS study_day, bmi
            FROM ({plain_sql("stg_medical_checkups")}) SEMI JOIN customers USING (customer_id)
        ) {avg_joins_sql}"""
    actual_df = pseudonymized_checkups(spark, awkward_dir, secret=SECRET)
    assert_same_rows(
        actual_df.drop("age_group", "gender"), run_sql(awkward_dir, expected_sql)
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_demographics_match_source_and_are_suppressed_for_groups_under_eleven(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(
        data_dir,
        f"SELECT {PSEUDONYM_SQL}, age_group, gender FROM ({plain_sql('stg_customers')})",
    )
    customers = {row["patient"]: row for row in expected.to_pylist()}
    demographics_df = pseudonymized_checkups(spark, data_dir, secret=SECRET).select(
        "patient", "age_group", "gender"
    )
    patients = demographics_df.distinct().collect()
    for patient, age_group, gender in patients:
        assert age_group in (customers[patient]["age_group"], WITHHELD)
        assert gender in (customers[patient]["gender"], "Unknown", WITHHELD)
    group_sizes = Counter(row[1:] for row in patients)
    assert 0 < group_sizes.pop((WITHHELD, WITHHELD)) < len(patients) / 3
    assert min(group_sizes.values()) >= 11


def test_different_secrets_produce_disjoint_pseudonyms(spark, small_dir):
    dfs = (
        pseudonymized_checkups(spark, small_dir, secret=secret)
        for secret in (SECRET, None)
    )
    first, second = (set(df.select("patient").collect()) for df in dfs)
    assert len(first) == len(second) > 0
    assert not first & second


def test_derived_secret_depends_on_all_customers_but_not_row_order(spark, small_dir):
    customers_df = Extracts(spark, small_dir)["customers"]
    secret = derive_secret(customers_df)
    assert derive_secret(customers_df.repartition(5)) == secret
    assert derive_secret(customers_df.orderBy("customer_id").offset(1)) != secret
