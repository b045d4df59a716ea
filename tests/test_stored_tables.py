"""Tests for stored tables and their storage directories."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.sessions import count_shuffled_rows
from vitalake.operators.frames import materialize, create_small_df
from vitalake.session import run_concurrently, get_shared_dir
from vitalake.sources import stored
from vitalake.sources.folders import HadoopPath, ManagedDirectory
from vitalake.sources.stored import StoredTable, WriteConflictError


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a new instance of the same table, simulating a later run."""
    return lambda keys=("k",): StoredTable(HadoopPath(spark, tmp_path / "table"), keys)


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_df(spark, values.items(), "k string, v int")


def read_as_dict(table: StoredTable) -> dict:
    records = table.read().collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_upsert_keeps_latest_values_and_applies_deletes(reopen, rows):
    reopen().upsert(rows(a=1, b=1, c=1))
    reopen().upsert(rows(a=2, b=-1, d=2), remove_where=F.col("v") < 0)
    reopen().upsert(rows(a=None, e=3))
    assert read_as_dict(reopen()) == {"a": None, "c": 1, "d": 2, "e": 3}


def test_null_delete_condition_removes_no_rows(reopen, rows):
    reopen().upsert(rows(a=1))
    reopen().upsert(rows(a=None), remove_where=F.col("v") < 0)
    assert read_as_dict(reopen()) == {"a": None}


def test_failed_write_leaves_table_unchanged(spark, reopen, rows):
    reopen().replace(rows(a=1))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "string(id) AS k", "int(10 div (7 - id)) AS v"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        reopen().upsert(failing_df, "second")
    assert read_as_dict(reopen()) == {"a": 1}
    assert not reopen().holds("second")


def test_read_snapshot_is_isolated_from_later_writes(reopen, rows):
    table = reopen()
    table.replace(rows(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert (snapshot_df.first().v, table.read().first().v) == (1, 2)


def test_labels_are_preserved_by_compaction_and_cleared_by_replace(
    reopen, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    table = reopen()
    for batch_no in range(3):
        table.upsert(rows(a=batch_no), f"step-{batch_no}")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert read_as_dict(table) == {"a": 2}
    assert reopen().holds("step-1")
    table.replace(rows())
    assert read_as_dict(reopen()) == {}
    assert not reopen().holds("step-1")


def test_small_change_sets_are_compacted_without_rewriting_base_files(
    spark, reopen, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    filler_df = spark.range(20_000).selectExpr("md5(string(id)) AS k", "0 AS v")
    reopen().replace(filler_df.union(rows(a=1, b=1, c=1)))
    base_files = set(reopen().read().inputFiles())
    for batch_no, changes_df in enumerate(
        [rows(a=2, b=-1), rows(a=3, c=-1), rows(c=4, d=4)]
    ):
        reopen().upsert(changes_df, f"step-{batch_no}", remove_where=F.col("v") < 0)

    table = reopen()
    files = set(table.read().inputFiles())
    assert base_files < files and len({Path(file).parent for file in files}) == 2
    assert sorted(table.read().exceptAll(filler_df).collect()) == [
        ("a", 3),
        ("c", 4),
        ("d", 4),
    ]
    assert sorted(table.last_changes().collect()) == [("c", 4), ("d", 4)]
    assert table.holds("step-0")


def test_compacting_appends_preserves_duplicates(spark, reopen, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    table = reopen(keys=())
    table.append(spark.range(20_000).selectExpr("md5(string(id)) AS k", "0 AS v"))
    for _ in range(3):
        table.append(rows(a=1))
    assert tuple(table.read().selectExpr("count(*)", "sum(v)").first()) == (20_003, 3)
    assert not any(".full." in name for name in table.superseded())


def inject_concurrent_write(
    table: StoredTable, concurrent_write: Callable[[], None]
) -> StoredTable:
    """Patch the table to run ``concurrent_write`` just before each commit."""
    original_commit = table.commit
    table.commit = lambda subfolder: (concurrent_write(), original_commit(subfolder))
    return table


def test_concurrent_compaction_and_upsert_conflict_without_data_loss(reopen, rows):
    reopen().upsert(rows(a=1))
    reopen().upsert(rows(b=1))
    with pytest.raises(WriteConflictError):
        inject_concurrent_write(reopen(), lambda: reopen().upsert(rows(c=1))).compact()
    with pytest.raises(WriteConflictError):
        inject_concurrent_write(reopen(), reopen().compact).upsert(rows(d=1))
    assert read_as_dict(reopen()) == {"a": 1, "b": 1, "c": 1}


def test_concurrent_appends_do_not_conflict(reopen, rows):
    reopen(keys=()).append(rows(a=1))
    inject_concurrent_write(
        reopen(keys=()), lambda: reopen(keys=()).append(rows(b=1))
    ).append(rows(c=1))
    assert read_as_dict(reopen(keys=())) == {"a": 1, "b": 1, "c": 1}


def test_discard_superseded_only_deletes_directories_from_current_run(
    reopen, rows, monkeypatch
):
    reopen().replace(rows(a=1), "earlier-run")
    # Simulate a new application, which has no record of the directories written by earlier runs.
    monkeypatch.setattr(stored, "_own_folders", {})
    table = reopen()
    table.replace(rows(a=2))
    table.replace(rows(a=3))
    table.discard_superseded()
    assert [name.endswith("earlier-run") for name in table.superseded()] == [True]
    assert read_as_dict(table) == {"a": 3}


def test_append_requires_unkeyed_table_and_upsert_requires_keys(reopen, rows):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    with pytest.raises(ValueError):
        reopen().append(rows(a=1))
    with pytest.raises(ValueError):
        reopen(keys=()).upsert(rows(a=1))
    for _ in range(2):
        reopen(keys=()).append(rows(a=1))
    assert reopen(keys=()).read().count() == 2


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        ManagedDirectory(HadoopPath(spark, tmp_path), "theirs")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_concurrent_jobs_inherit_local_properties(spark):
    spark.sparkContext.setLocalProperty("owner", "caller")
    results = run_concurrently(
        spark, lambda i: (i, spark.sparkContext.getLocalProperty("owner")), range(3)
    )
    assert results == [(0, "caller"), (1, "caller"), (2, "caller")]


def test_as_sql_returns_current_table_contents(spark, reopen, rows):
    table = reopen()
    table.replace(rows(a=1, b=1, c=1))
    table.upsert(rows(a=2, d=2).withColumn("added", F.lit("x")))
    table.remove(rows(b=None, d=None))
    assert sorted(spark.sql(table.as_sql()).collect()) == [
        ("a", 2, "x"),
        ("c", 1, None),
    ]


def test_as_sql_shuffles_only_rows_with_changed_keys(spark, reopen, as_if_large):
    table = reopen()
    table.replace(
        spark.range(20_000).selectExpr("nullif(id div 2, 0) AS k", "'old' AS v")
    )
    table.upsert(
        spark.range(0, 10_100, 100).selectExpr("int(nullif(id, 0)) AS k", "'new' AS v")
    )
    table.remove(spark.range(99, 102).toDF("k"))
    assert_same_rows(spark.sql(table.as_sql()), table.read())
    assert 0 < count_shuffled_rows(spark.sql(table.as_sql())) < 1000
