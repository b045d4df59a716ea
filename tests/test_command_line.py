"""Tests for the CLI commands, run in sequence as a scheduler would run them."""

import json

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import make_arrow_table, write_tables
from vitalake.catalog import discover_jobs
from vitalake.cli import main
from vitalake.plain_sql import plain_sql
from vitalake.sources.database import create_embedded_database
from vitalake.sources.warehouse import Warehouse
from vitalake.streaming.alerts import get_alert_table


def test_load_build_and_check(spark, small_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert main(["load", "--source", small_dir, *warehouse_args]) == 0
    assert (
        main(
            [
                "load",
                "--source",
                small_dir,
                *warehouse_args,
                "--mode",
                "incremental",
                "--tables",
                "customers",
                "x",
            ]
        )
        == 1
    )
    assert main(["build", *warehouse_args, "--as-of", "2024-08-31"]) == 0
    assert main(["check", *warehouse_args]) == 1
    stdout = capsys.readouterr().out
    assert "table_name=x, status=skipped" in stdout
    assert "clinical_risk_profile.indicates_diabetes" in stdout


def test_check_only_worse_tolerates_known_failures_until_they_increase(
    spark, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    def load_reading(row: dict, *options: str) -> None:
        assert (
            main(
                [
                    "load",
                    "--source",
                    write_tables(tmp_path, sodium_readings=[row]),
                    *warehouse_args,
                    *options,
                ]
            )
            == 0
        )

    load_reading({"reading_id": 1})
    assert main(["build", *warehouse_args]) == 0
    assert [main(["check", "--only-worse", *warehouse_args]) for _ in range(2)] == [
        1,
        0,
    ]
    load_reading({"reading_id": 2, "checkup_id": 9}, "--tables", "sodium_readings")
    capsys.readouterr()
    assert main(["check", "--only-worse", *warehouse_args]) == 1
    assert capsys.readouterr().out.splitlines() == [
        "sodium_readings.checkup_id: 1 fail relationships",
        "sodium_readings.measurement_time: 2 fail not_null",
        "sodium_readings.sodium_level: 2 fail not_null",
    ]


def test_compact_lists_superseded_directories(spark, small_dir, tmp_path, capsys):
    merged_df = discover_jobs()["merge_with_new_column"](
        spark, small_dir, str(tmp_path)
    )
    assert main(["compact", "--warehouse", str(tmp_path)]) == 0
    superseded_dirs = capsys.readouterr().out.splitlines()
    compacted_df = Warehouse(spark, str(tmp_path)).raw("sodium_readings").read()
    assert len(superseded_dirs) == 2
    assert not any(
        directory in file
        for directory in superseded_dirs
        for file in compacted_df.inputFiles()
    )
    assert_same_rows(compacted_df, merged_df)


def test_build_before_load_reports_missing_table(spark, tmp_path, capsys):
    assert main(["build", "--warehouse", str(tmp_path)]) == 1
    assert "raw/customers" in capsys.readouterr().err


def test_export(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "export",
                "--source",
                small_dir,
                "--output",
                str(tmp_path),
                "--load-id",
                "3",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("*/load_id=3/*.csv"))) == 6


def test_run_job_with_custom_as_of_date(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    args = ["--data-dir", small_dir, "--as-of", "2040-01-01", "--save", result_path]
    assert main(["run", "customer_checkup_metrics", *args]) == 0
    assert {
        row.engagement_status for row in spark.read.parquet(result_path).collect()
    } == {"Never", "Inactive"}


def test_job_returns_same_rows_from_warehouse_and_extracts(
    spark, small_dir, tmp_path, capsys
):
    warehouse_dir = str(tmp_path / "warehouse")
    result_path = str(tmp_path / "result")
    assert main(["show", "--warehouse", warehouse_dir]) == 1
    assert main(["load", "--source", small_dir, "--warehouse", warehouse_dir]) == 0
    assert main(["show", "--warehouse", warehouse_dir]) == 0
    assert capsys.readouterr().out.count('{"reading_id":') == 12
    assert (
        main(["run", "orphan_rows", "--data-dir", warehouse_dir, "--save", result_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(result_path), run_sql(small_dir, plain_sql("orphan_rows"))
    )


def test_selected_rows_round_trip_through_database(spark, small_dir, tmp_path):
    config_path = tmp_path / "selections.json"
    url = create_embedded_database(spark).url
    selection = {
        "where": "gender = 'Female'",
        "order": {"column": "created_at", "descending": True},
        "limit": 7,
    }
    config_path.write_text(json.dumps({"customers": selection}))
    table_args = ["--tables", "customers"]
    assert (
        main(
            [
                "push",
                "--source",
                small_dir,
                "--selections",
                str(config_path),
                "--to",
                url,
                *table_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "load",
                "--source",
                url,
                "--connections",
                "2",
                "--warehouse",
                str(tmp_path),
                *table_args,
            ]
        )
        == 0
    )
    expected = run_sql(
        small_dir,
        "FROM customers WHERE gender = 'Female' ORDER BY created_at DESC LIMIT 7",
    )
    assert_same_rows(Warehouse(spark, str(tmp_path)).raw("customers").read(), expected)


@pytest.mark.parametrize(
    "mistaken", [{"users": {"limit": 1}}, {"customers": {"filter": "true"}}]
)
def test_load_rejects_invalid_selections(small_dir, tmp_path, mistaken):
    config_path = tmp_path / "selections.json"
    config_path.write_text(json.dumps(mistaken))
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "--source",
                small_dir,
                "--selections",
                str(config_path),
                "--warehouse",
                str(tmp_path),
            ]
        )


def test_reconcile_detects_and_repairs_differences_including_deletes(
    spark, tmp_path, capsys
):
    def prepare_source_args(subdir: str, **names: str) -> list[str]:
        (tmp_path / subdir).mkdir()
        rows = [
            {"customer_id": int(key[1:]), "first_name": name}
            for key, name in names.items()
        ]
        return [
            "--source",
            write_tables(tmp_path / subdir, customers=rows),
            "--warehouse",
            str(tmp_path),
        ]

    assert (
        main(
            [
                "load",
                *prepare_source_args("then", c1="kept", c2="deleted", c3="old"),
                "--tables",
                "customers",
            ]
        )
        == 0
    )
    current_args = prepare_source_args("now", c1="kept", c3="edited", c4="added")
    assert main(["reconcile", *current_args]) == 1
    assert (
        "status=out_of_step, inserted=1, updated=1, removed=1"
        in capsys.readouterr().out
    )
    assert main(["reconcile", *current_args, "--repair"]) == 0
    assert main(["reconcile", *current_args]) == 0
    assert main(["reconcile", *current_args, "--tables", "customers", "users"]) == 1
    stored_df = Warehouse(spark, str(tmp_path)).raw("customers").read()
    assert_same_rows(stored_df, run_sql(tmp_path / "now", "FROM customers"))


def test_live_stream_continues_after_repeated_backfill(spark, small_dir, tmp_path):
    warehouse_dir = str(tmp_path)
    assert (
        main(
            [
                "load",
                "--source",
                small_dir,
                "--warehouse",
                warehouse_dir,
                "--tables",
                "medical_checkups",
            ]
        )
        == 0
    )
    for _ in range(2):
        assert (
            main(
                [
                    "run",
                    "stream_critical_alerts",
                    "--data-dir",
                    small_dir,
                    "--output",
                    warehouse_dir,
                ]
            )
            == 0
        )
    live_readings = make_arrow_table(
        "sodium_readings", [{"reading_id": -1, "sodium_level": 110}]
    )
    landing_dir = tmp_path / "streams" / "critical_alerts_landing" / "sodium_readings"
    landing_dir.mkdir(parents=True)
    pq.write_table(live_readings, landing_dir / "live.parquet")
    assert (
        main(
            [
                "stream",
                "critical_alerts",
                "--warehouse",
                warehouse_dir,
                "--max-files",
                "1",
            ]
        )
        == 0
    )

    alerts_df = get_alert_table(Warehouse(spark, warehouse_dir)).read()
    assert alerts_df.where("reading_id = -1").count() == 1
    assert_same_rows(
        alerts_df.where("reading_id != -1"),
        run_sql(small_dir, plain_sql("critical_alerts")),
    )


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
