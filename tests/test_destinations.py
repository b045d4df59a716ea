"""Round-trip tests for file exports and an embedded database."""

import gzip
import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.made_up import write_tables
from vitalake.loading import jobs
from vitalake.loading.selection import SortOrder, Selection
from vitalake.operators.frames import MaterializationScope, create_small_df
from vitalake.sources.database import create_embedded_database
from vitalake.sources.exports import LOAD_ID, FileExport
from vitalake.tables import CUSTOMERS


@pytest.fixture(scope="module")
def database(spark):
    return create_embedded_database(spark)


def test_jsonl_export_is_gzipped_and_limits_records_per_file(spark, tmp_path):
    df = spark.range(500_001, numPartitions=1).selectExpr(
        "id AS reading_id", "string(NULL) AS notes"
    )
    assert FileExport(spark, str(tmp_path), "jsonl").write("readings", df, 0) == 500_001
    compressed_parts = [
        path.read_bytes() for path in sorted(tmp_path.glob("readings/load_id=0/part-*"))
    ]
    first, second = map(gzip.decompress, compressed_parts)
    assert (first.count(b"\n"), json.loads(second)) == (
        500_000,
        {"reading_id": 500_000, "notes": None},
    )
    assert len(compressed_parts[0]) < len(first) / 5


def test_uncompressed_jsonl_is_readable_alongside_new_loads(spark, tmp_path):
    export = FileExport(spark, str(tmp_path), "jsonl")
    spark.range(2).write.json(f"{tmp_path}/numbers/load_id=0")
    export.write("numbers", spark.range(2, 3), export.next_load_id())
    assert sorted(export.read("numbers", "id bigint").collect()) == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]


def test_export_is_idempotent_and_preserves_existing_partitions(spark, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    export = FileExport(spark, str(tmp_path))
    df = spark.range(6).withColumn(LOAD_ID, F.expr("int(id % 3)"))
    export.write_many("numbers", df.where("load_id < 2"))
    mtimes_before = get_file_mtimes()
    export.write("numbers", df.where("load_id = 0").drop(LOAD_ID), 0)
    export.write_many("numbers", df)
    assert mtimes_before.items() <= get_file_mtimes().items()
    assert sorted(path.name for path in (tmp_path / "numbers").iterdir()) == [
        "load_id=0",
        "load_id=1",
        "load_id=2",
    ]
    assert_same_rows(export.read("numbers", "id bigint"), df)


def write_customers(data_dir, *customer_ids: int) -> str:
    data_dir.mkdir()
    return write_tables(
        data_dir,
        customers=[{"customer_id": customer_id} for customer_id in customer_ids],
    )


def test_export_rejects_different_rows_for_existing_load_id(spark, tmp_path):
    export = FileExport(spark, str(tmp_path))
    export.write_many("numbers", spark.range(3).withColumn(LOAD_ID, F.lit(0)))
    with pytest.raises(FileExistsError, match="load_id=0"):
        export.write_many("numbers", spark.range(1, 4).withColumn(LOAD_ID, F.lit(0)))


def test_initial_load_includes_new_column_from_batch_zero(spark, tmp_path):
    batch_row = {"reading_id": 2, "specimen": "serum", "batch_no": 0}
    data_dir = write_tables(
        tmp_path,
        sodium_readings=[{"reading_id": 1}],
        sodium_readings_batches=[batch_row],
    )
    jobs.export_parquet(spark, data_dir, str(tmp_path / "export"))
    initial_load_df = spark.read.parquet(f"{tmp_path}/export/sodium_readings/load_id=0")
    assert dict(initial_load_df.select("reading_id", "specimen").collect()) == {
        1: None,
        2: "serum",
    }


def test_export_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        FileExport(spark, str(tmp_path), "xlsx")


def test_skewed_keys_are_read_into_balanced_partitions(spark, database):
    keys = [None, -(2**63), *range(-500, 500), *range(10**12, 10**12 + 600), 2**63 - 1]
    source_df = create_small_df(spark, [(key,) for key in keys], "id bigint")
    database.replace("uneven", source_df, "id")
    result_df = database.read("uneven", "id")
    assert_same_rows(result_df, source_df)
    assert (
        max(
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(keys) / 5
    )


def test_write_is_retried_when_row_count_shows_duplicates(spark, database, monkeypatch):
    row_counts = iter([4, 3])
    monkeypatch.setattr(database, "row_count", lambda name: next(row_counts))
    database.replace("retried", spark.range(3), "id")
    assert next(row_counts, None) is None
    assert database.read("retried", "id").count() == 3


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_database_write_leaves_table_unchanged(spark, database, write):
    database.replace("guarded", spark.range(3), "id")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        getattr(database, write)(
            "guarded", spark.range(4).selectExpr("id div 2 AS id"), "id"
        )
    assert_same_rows(database.read("guarded", "id"), spark.range(3))
    tables = (
        spark.read.jdbc(database.url, "sys.systables").select("TABLENAME").collect()
    )
    assert not [name for (name,) in tables if name.startswith("INCOMING")]


def test_database_reads_return_only_selected_rows(spark, database):
    rows = [
        (1, "b", 1),
        (2, None, 1),
        (3, "a", None),
        (4, "a", 5),
        (5, "a", 5),
        (6, "a", 9),
        (7, "a", 0),
    ]
    database.replace(
        "customers",
        create_small_df(spark, rows, "customer_id long, name string, n int"),
        "customer_id",
    )
    selection = Selection(order=[SortOrder("name"), SortOrder("n", descending=True)])
    df = database.read("customers")
    top_df = database.first_rows(
        "customers", df.where("customer_id < 7"), selection.descending(CUSTOMERS), 5
    )
    assert [row.customer_id for row in top_df.collect()] == [6, 4, 5, 3, 1]
    non_pushdown_selection = Selection(
        "hash(customer_id) = hash(4L)", SortOrder("n"), limit=1
    )
    assert [
        row.customer_id
        for row in non_pushdown_selection.apply(CUSTOMERS, df, database).collect()
    ] == [4]
    with MaterializationScope() as scope:
        matched_df = database.rows_with_keys(
            "customers", spark.range(6, 9).toDF("customer_id"), "customer_id", scope
        )
        assert sorted(matched_df.collect()) == rows[5:]


def test_timestamp_filter_is_pushed_down_with_limit(spark, database):
    days_df = spark.range(9).selectExpr(
        "id", "TIMESTAMP_NTZ '2019-12-29' + make_dt_interval(id) AS day"
    )
    database.replace("days", days_df, "id")
    recent_df = database.read("days", "id").where("day >= '2020-01-01'")
    assert [
        row.id
        for row in database.first_rows(
            "days", recent_df, {"day": False}, limit=2
        ).collect()
    ] == [3, 4]
