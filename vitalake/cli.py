"""The commands. Each returns whether all went well, which becomes the exit status for a scheduler."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from vitalake.catalog import discover_jobs
from vitalake.loading.destinations import export_tables, load_into_database
from vitalake.loading.extract import Mode, Source, load_tables
from vitalake.loading.log import LOADED, TableLoad, record_load
from vitalake.loading.reconcile import IN_STEP, REPAIRED, reconcile_tables
from vitalake.loading.removal import ErasureIncomplete, erase_customers
from vitalake.loading.selection import Selection, parse_selections
from vitalake.loading.summaries import preview_tables
from vitalake.plans.build import (
    MARTS,
    build_models,
    describe_models,
    mart_table,
    open_models,
)
from vitalake.refresh import check_warehouse, find_check_regressions
from vitalake.session import build_session
from vitalake.sources.database import Database
from vitalake.sources.exports import FORMATS, FileExport
from vitalake.sources.extracts import Extracts
from vitalake.sources.landing import Landing
from vitalake.sources.warehouse import Warehouse
from vitalake.streaming.live import LIVE_JOBS, get_landing_dir
from vitalake.streaming.runner import run_until_caught_up


def load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load source tables into a warehouse's raw layer, and publish them."""
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = load_tables(
        _build_source(spark, options),
        warehouse,
        options.tables,
        options.mode,
        options.selections,
    )
    record_load(warehouse, outcomes)
    warehouse.publish_raw_tables()
    return _report_outcomes(outcomes)


def export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write source tables to files, as one numbered load."""
    files = FileExport(spark, options.output, options.format)
    exported = export_tables(
        _build_source(spark, options),
        files,
        options.load_id,
        options.tables,
        options.selections,
    )
    print(f"load_id={exported.load_id}")
    return _report_outcomes(exported.outcomes)


def push(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load source tables into a relational database."""
    source = _build_source(spark, options)
    database = Database(
        spark, options.to, options.to_options, options.to_schema, options.connections
    )
    return _report_outcomes(
        load_into_database(
            source, database, options.tables, options.mode, options.selections
        )
    )


def show(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show the size and the first rows of each raw table."""
    tables = Warehouse(spark, options.warehouse).raw_tables()
    if tables:
        preview_tables(tables).orderBy("table_name", "row_id").show(truncate=160)
    else:
        print(f"{options.warehouse} holds no raw tables.")
    return bool(tables)


def reconcile(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compare raw tables with their source, and store the keys on which they disagree."""
    source = _build_source(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = reconcile_tables(
        source, warehouse, options.tables, options.selections, options.repair
    )
    record_load(warehouse, outcomes)
    return _report_outcomes(outcomes, good=(IN_STEP, REPAIRED))


def erase(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Erase customers with their checkups and readings, and keep later loads from bringing them back."""
    warehouse = Warehouse(spark, options.warehouse)
    marts = [mart for name in MARTS if (mart := mart_table(warehouse, name)).exists()]
    erase_customers(warehouse, spark.read.parquet(options.customers), marts).show()
    return True


def compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Fold the raw tables' changes into complete copies, and print the folders that are no longer read."""
    for folder in Warehouse(spark, options.warehouse).compact_raw_tables():
        print(folder)
    return True


def build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild a warehouse's marts from its raw layer."""
    warehouse = Warehouse(spark, options.warehouse)
    describe_models(
        warehouse.raw_tables(), build_models(warehouse, options.as_of)
    ).show(truncate=False)
    return True


def check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all declared checks on a built warehouse, store the report and show the failures."""
    warehouse = Warehouse(spark, options.warehouse)
    models = open_models(warehouse, options.as_of)
    report = (
        find_check_regressions(warehouse, models)
        if options.only_worse
        else check_warehouse(warehouse, models)
    )
    failed = (
        report.where("failures > 0")
        .select("table_name", "column_name", "check_name", "failures")
        .collect()
    )
    for table, column, check_name, failures in sorted(failed):
        print(f"{table}.{column}: {failures} fail {check_name}")
    return not failed


def stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job on the files that have landed since its last run."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = Landing(
        spark,
        options.landing or get_landing_dir(warehouse, options.job),
        options.max_files,
    )
    writer = LIVE_JOBS[options.job](landing, warehouse.raw_tables(), warehouse)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_until_caught_up(writer)
    return True


def run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made job."""
    job = discover_jobs()[options.job]
    offered = {"as_of": options.as_of, "output": options.output}
    accepted = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(job).parameters
    }
    result = job(spark, options.data_dir, **accepted)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()
    return True


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.source.startswith("jdbc:"):
        return Database(
            spark,
            options.source,
            options.jdbc_options,
            options.schema,
            options.connections,
        )
    return Extracts(spark, options.source)


def _report_outcomes(
    outcomes: list[TableLoad], good: Sequence[str] = (LOADED,)
) -> bool:
    for outcome in outcomes:
        print(
            ", ".join(
                f"{field}={value}"
                for field, value in outcome._asdict().items()
                if value is not None
            )
        )
    return all(outcome.status in good for outcome in outcomes)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _selections_file(path: str) -> dict[str, Selection]:
    try:
        return parse_selections(_json_file(path))
    except (TypeError, ValueError) as mistake:
        raise argparse.ArgumentTypeError(str(mistake)) from mistake


def _build_parser() -> argparse.ArgumentParser:
    source, selected, merging, warehouse, dated = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--source", required=True, help="a folder of Parquet extracts, or a JDBC URL"
    )
    source.add_argument(
        "--jdbc-options",
        type=_json_file,
        help="a JSON file of JDBC options, such as the password",
    )
    source.add_argument("--schema", help="the database schema that holds the tables")
    source.add_argument(
        "--connections",
        type=int,
        default=8,
        help="database connections per table; default: 8",
    )
    source.add_argument("--tables", nargs="*", help="default: all six")
    selected.add_argument(
        "--selections",
        type=_selections_file,
        help="a JSON file of per-table where, order and limit",
    )
    merging.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.MERGE)
    warehouse.add_argument("--warehouse", required=True, help="the warehouse folder")
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )

    parser = argparse.ArgumentParser(prog="vitalake")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[..., bool], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, parents=shared
        )
        arguments.set_defaults(command=command)
        return arguments

    add(load, source, selected, merging, warehouse)

    exporting = add(export, source, selected)
    exporting.add_argument("--output", required=True, help="the export folder")
    exporting.add_argument(
        "--load-id", type=int, help="default: one above the highest in the folder"
    )
    exporting.add_argument("--format", choices=list(FORMATS), default="parquet")

    pushing = add(push, source, selected, merging)
    pushing.add_argument("--to", required=True, help="the JDBC URL of the destination")
    pushing.add_argument(
        "--to-options", type=_json_file, help="a JSON file of its JDBC options"
    )
    pushing.add_argument("--to-schema", help="its schema")

    add(show, warehouse)
    reconciling = add(reconcile, source, selected, warehouse)
    reconciling.add_argument(
        "--repair",
        action="store_true",
        help="take over the source's state, deletions included",
    )
    add(erase, warehouse).add_argument(
        "--customers", required=True, help="a Parquet table with their customer_id"
    )
    add(compact, warehouse)
    add(build, warehouse, dated)
    checking = add(check, warehouse, dated)
    checking.add_argument(
        "--only-worse",
        action="store_true",
        help="fail only if a check fails more than last time",
    )

    streaming = add(stream, warehouse)
    streaming.add_argument("job", choices=list(LIVE_JOBS))
    streaming.add_argument(
        "--landing",
        help="where files arrive; default: streams/<job>_landing in the warehouse",
    )
    streaming.add_argument(
        "--max-files",
        type=int,
        help="files per table and micro-batch; default: 8 GB of them",
    )
    streaming.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: stop",
    )

    running = add(run, dated)
    running.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="one of %(choices)s"
    )
    running.add_argument(
        "--data-dir",
        required=True,
        help="a folder of extracts; for most jobs also a warehouse",
    )
    running.add_argument(
        "--output", help="the warehouse or export folder of a job that stores tables"
    )
    running.add_argument(
        "--save",
        help="write the job's result to this new Parquet folder instead of showing it",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a table is missing, not loaded or out of step, or fails a check."""
    options = _build_parser().parse_args(arguments)
    try:
        return 0 if options.command(build_session(), options) else 1
    except (FileNotFoundError, ErasureIncomplete) as problem:
        print(problem, file=sys.stderr)
        return 1
