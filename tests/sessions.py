"""Helpers for simulating large-table execution and running jobs concurrently."""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

# Force small tables to use the same execution paths as large ones, in a time zone with daylight saving time.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and sum the shuffle row counts in its final plan, each accurate to three significant digits."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future[pa.Table]]:
    """Run the ``job`` of every selected test that uses the calling fixture; each failure surfaces in its own test.

    Jobs on small tables spend most of their time in single-threaded query planning, so they are run concurrently.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }
