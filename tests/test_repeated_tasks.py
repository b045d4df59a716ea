"""Test that results stay correct when tasks fail partway and are retried, as happens on executor loss."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from vitalake.loading.extract import load_tables
from vitalake.operators.ordered import running_totals
from vitalake.sources.extracts import Extracts
from vitalake.sources.warehouse import Warehouse
from vitalake.tables import CHECKUPS

pytestmark = pytest.mark.usefixtures("as_if_large")


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, with each task failing its first attempt after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    return df.repartition(3, df.columns[0]).mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def checkups(spark, small_dir):
    return Extracts(spark, small_dir)[CHECKUPS.name]


@pytest.fixture
def source(checkups):
    return SimpleNamespace(read=lambda name: fail_first_attempt(checkups))


def test_load_writes_and_counts_each_row_once(spark, source, checkups):
    warehouse = Warehouse(spark)
    [result] = load_tables(source, warehouse, [CHECKUPS.name])
    assert result.row_count == checkups.count()
    assert_same_rows(warehouse.raw(CHECKUPS.name).read(), checkups)


def test_running_totals_count_each_row_once(spark):
    df = spark.range(2000).selectExpr("id", "id % 2 AS key")
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        running_totals(fail_first_attempt(df), ["key"], ["id"], {"total": "id"}),
        expected_df,
    )
