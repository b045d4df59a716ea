"""Tests for loading data into the warehouse."""

import json
from datetime import datetime
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import make_df, write_tables
from tests.sessions import count_shuffled_rows
from vitalake.loading import jobs
from vitalake.loading.cursor import filter_by_watermark
from vitalake.loading.extract import LoadError, Mode, load_and_record, load_tables
from vitalake.loading.log import read_load_log
from vitalake.loading.merge import merge_batch_by_batch, merge_rows
from vitalake.loading.selection import SortOrder, Selection
from vitalake.plain_sql import plain_sql
from vitalake.sources.extracts import Extracts, Snapshots
from vitalake.sources.stored import MAX_CHANGE_SETS
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import CUSTOMERS, PRESSURE, SOURCE_TABLES


def make_customer_source(spark, data_dir, **updated_days):
    """Create a customer source. Each keyword (c1, c2, ...) sets that customer's ``updated_at`` day in August 2024."""
    data_dir.mkdir()
    rows = [
        {
            "customer_id": int(key[1:]),
            "updated_at": day and datetime(2024, 8, day),
            "first_name": data_dir.name,
        }
        for key, day in updated_days.items()
    ]
    return Extracts(spark, write_tables(data_dir, customers=rows))


def test_load_is_idempotent_and_matches_source(spark, awkward_dir, tmp_path):
    first_result = jobs.extract_all_tables(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        jobs.extract_all_tables(spark, awkward_dir, str(tmp_path)), first_result
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert sorted(warehouse.raw_tables()) == sorted(SOURCE_TABLES)
    for name, stored_df in warehouse.raw_tables().items():
        assert_same_rows(stored_df, run_sql(awkward_dir, f"FROM {name}"))
        assert spark.table(f"raw_{name}").inputFiles() == stored_df.inputFiles()
    assert read_load_log(warehouse).select("load_id").distinct().count() == 2


@pytest.mark.parametrize(
    ("mode", "origins"),
    [
        (Mode.MERGE, {1: "old", 2: "new", 3: "new", 4: "new", 5: "new"}),
        (Mode.REPLACE, {2: "new", 3: "new", 4: "new", 5: "new"}),
        (Mode.INCREMENTAL, {1: "old", 2: "old", 3: "new", 4: "new"}),
    ],
)
def test_load_modes(spark, tmp_path, mode, origins):
    warehouse = Warehouse(spark)
    old_source = make_customer_source(spark, tmp_path / "old", c1=None, c2=1, c3=5)
    new_source = make_customer_source(
        spark, tmp_path / "new", c2=4, c3=5, c4=6, c5=None
    )
    for source in (old_source, new_source):
        [result] = load_tables(source, warehouse, ["customers"], mode)
    assert (
        dict(
            warehouse.raw("customers")
            .read()
            .select("customer_id", "first_name")
            .collect()
        )
        == origins
    )
    assert result.row_count == len(origins)


def test_merge_writes_only_inserted_and_updated_rows(spark):
    table = Warehouse(spark).raw("customers")
    initial_df = spark.range(100).selectExpr("id AS customer_id", "'old' AS first_name")
    incoming_df = spark.range(1, 101).selectExpr(
        "id AS customer_id", "if(id = 7, NULL, 'old') AS first_name"
    )
    merge_rows("customers", table, initial_df)
    initial_files = set(table.read().inputFiles())
    for inserted, updated, expected_changes in (
        (1, 1, [(7, None), (100, "old")]),
        (0, 0, []),
    ):
        result = merge_rows("customers", table, incoming_df)
        assert (result.row_count, result.inserted, result.updated) == (
            101,
            inserted,
            updated,
        )
        assert sorted(table.last_changes().collect()) == expected_changes
    assert initial_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(), incoming_df.union(initial_df.where("customer_id = 0"))
    )


def test_lab_snapshot_is_deduplicated_without_full_shuffle(spark, tmp_path):
    def make_readings(df, key="id", notes="first"):
        return df.selectExpr(
            "'sodium_readings' AS table_name",
            f"bigint({key}) AS reading_id",
            f"'{notes}' AS notes",
        )

    overlap_df = spark.range(-2, 2)
    labs_df = (
        make_readings(spark.range(-10, 40_000))
        .union(make_readings(overlap_df))
        .union(make_readings(overlap_df, notes="other"))
    )
    labs_df = labs_df.union(make_readings(overlap_df, key="NULL"))
    labs_df.write.parquet(f"{tmp_path}/lab_readings_snapshot.parquet")
    snapshot_df = Snapshots(Extracts(spark, str(tmp_path))).read("sodium_readings")
    assert 0 < count_shuffled_rows(snapshot_df) < 4000
    assert_same_rows(snapshot_df, labs_df.drop("table_name").distinct())


def test_watermark_filter_keeps_all_rows_without_watermark(spark):
    df = make_df(
        spark,
        "customers",
        [{"customer_id": 1}, {"customer_id": 2, "updated_at": datetime(2024, 1, 1)}],
    )
    assert filter_by_watermark(CUSTOMERS, df.where("customer_id = 1"), df).count() == 2


def test_table_errors_are_logged_without_blocking_other_tables(
    spark, small_dir, tmp_path
):
    # Synthetic file that is deliberately not valid Parquet.
    (tmp_path / "damaged.parquet").write_text("not a table")
    locations = {
        "medical_checkups": str(tmp_path / "absent"),
        "sodium_readings": str(tmp_path / "damaged.parquet"),
    }
    source = Extracts(spark, small_dir, locations)
    warehouse = Warehouse(spark)
    with pytest.raises(LoadError, match="medical_checkups"):
        load_and_record(
            source,
            warehouse,
            ["Customers", "medical_checkups", "sodium_readings", "customers"],
        )
    assert {
        entry.table_name: (entry.status, bool(entry.error))
        for entry in read_load_log(warehouse).collect()
    } == {
        "Customers": ("skipped", True),
        "medical_checkups": ("failed", True),
        "sodium_readings": ("failed", True),
        "customers": ("loaded", False),
    }
    assert list(warehouse.raw_tables()) == ["customers"]


def test_interrupted_merge_resumes_from_uncommitted_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    extracts = Extracts(spark, awkward_dir)
    table = Warehouse(spark, str(tmp_path)).raw(PRESSURE.name)
    batches_df = extracts.batches(PRESSURE.name)
    table.replace(extracts[PRESSURE.name])
    assert merge_batch_by_batch(table, batches_df.where("batch_no < 3")) == [0, 2]
    committed_rows = table.read().toArrow()

    monkeypatch.setattr(table, "commit", Mock(side_effect=KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        merge_batch_by_batch(table, batches_df)

    resumed_table = Warehouse(spark, str(tmp_path)).raw(PRESSURE.name)
    assert len(resumed_table.superseded()) == 1
    assert_same_rows(resumed_table.read(), committed_rows)
    assert merge_batch_by_batch(resumed_table, batches_df) == [3, 7]
    assert_same_rows(
        resumed_table.read(),
        run_sql(awkward_dir, plain_sql("merged_pressure_readings")),
    )


def test_large_backlog_is_merged_in_order_and_scanned_only_twice(spark):
    table = Warehouse(spark).raw(CUSTOMERS.name)
    num_batches = MAX_CHANGE_SETS + 4
    table.replace(
        spark.range(5).selectExpr("id AS customer_id", "'start' AS first_name")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    df = spark.range(num_batches).selectExpr(
        "id % 3 AS customer_id", "string(id) AS first_name", "int(id) AS batch_no"
    )
    assert merge_batch_by_batch(table, df.mapInArrow(count_rows, df.schema)) == list(
        range(num_batches)
    )
    assert rows_read.value == 2 * num_batches
    latest_names = {batch_no % 3: str(batch_no) for batch_no in range(num_batches)}
    assert dict(table.read().collect()) == {**latest_names, 3: "start", 4: "start"}
    assert merge_batch_by_batch(table, df) == []


def test_incremental_load_matches_report_and_resumes_from_watermark(spark, tmp_path):
    def make_change(customer_id, day, **extra_fields):
        return {
            "customer_id": customer_id,
            "updated_at": datetime(2024, 8, day),
            **extra_fields,
        }

    batch_rows = [
        make_change(2, 9, batch_no=1),
        make_change(3, 4, batch_no=1),
        make_change(1, 7, batch_no=2),
        make_change(4, 9, batch_no=2),
    ]
    data_dir = write_tables(
        tmp_path, customers=[make_change(1, 5)], customers_batches=batch_rows
    )
    warehouse_dir = str(tmp_path / "warehouse")

    def run_load():
        rows = sorted(
            jobs.incremental_cursor_load(spark, data_dir, warehouse_dir).collect()
        )
        return [
            (row.mark.day, row.rows_taken, row.rows_skipped, row.rows_after)
            for row in rows
        ]

    assert run_load() == [(5, 1, 1, 2), (9, 1, 1, 3)]
    assert run_load() == [(9, 1, 1, 3), (9, 1, 1, 3)]
    stored_rows = Warehouse(spark, warehouse_dir).raw("customers").read().collect()
    assert {row.customer_id: row.updated_at.day for row in stored_rows} == {
        1: 5,
        2: 9,
        4: 9,
    }


def test_selection_filters_then_sorts_then_limits(spark, tmp_path):
    customers_df = make_customer_source(
        spark, tmp_path / "source", c1=None, c2=3, c3=9, c4=3, c5=1
    )["customers"]

    def select_ids(selection):
        return [
            row.customer_id
            for row in selection.apply(CUSTOMERS, customers_df).collect()
        ]

    assert select_ids(Selection(order=SortOrder())) == [5, 2, 4, 3, 1]
    assert select_ids(
        Selection("customer_id != 3", SortOrder(descending=True), limit=3)
    ) == [2, 4, 5]
    assert select_ids(
        Selection(order=SortOrder("customer_id", descending=True), limit=1)
    ) == [5]
    assert select_ids(Selection(limit=0)) == []


def test_ordered_extract_preserves_sort_order_across_files(
    spark, awkward_dir, tmp_path, as_if_large
):
    positions_df = jobs.ordered_extract(spark, awkward_dir, str(tmp_path)).where(
        f"table_name = '{PRESSURE.name}'"
    )
    files = sorted(
        Warehouse(spark, str(tmp_path)).raw(PRESSURE.name).read().inputFiles()
    )
    stored_keys = [
        key
        for file in files
        for key in pq.read_table(urlparse(file).path)["reading_id"].to_pylist()
    ]
    assert len(files) > 1
    assert stored_keys == [
        row.row_id for row in positions_df.orderBy("row_position").collect()
    ]


def test_preview_shows_lowest_keys_and_empty_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, customers=[{"customer_id": key} for key in (9, 2, -4, 5)]
    )
    preview_rows = jobs.raw_table_preview(spark, data_dir).collect()
    customer_rows = sorted(row for row in preview_rows if row.table_name == "customers")
    assert [(row.row_id, row.total_rows) for row in customer_rows] == [
        (-4, 4),
        (2, 4),
        (5, 4),
    ]
    assert list(json.loads(customer_rows[0].row_text)) == list(CUSTOMERS.columns)
    assert [row[1:] for row in preview_rows if row not in customer_rows] == [
        (None, 0, None)
    ] * 5
