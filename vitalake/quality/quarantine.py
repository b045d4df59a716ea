"""Validation that splits readings into accepted and quarantined rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.lookup import lookup_join
from vitalake.plans.staging import staged_column
from vitalake.plans.visits import usable_checkups
from vitalake.sources.warehouse import QUALITY, Warehouse
from vitalake.tables import ReadingTable, Tables


class QuarantineResult(NamedTuple):
    """Accepted and quarantined readings, with values unchanged. Quarantined rows include a ``reason`` column."""

    accepted: DataFrame
    quarantined: DataFrame


def with_rejection_reason(raw: Tables, table: ReadingTable) -> DataFrame:
    """Return the raw readings with the first applicable rejection ``reason``, which is null for valid rows."""
    readings = raw[table.name]
    checkups = usable_checkups(raw).selectExpr("checkup_id", "true AS has_checkup")
    reason = (
        F.when(~F.expr(table.is_complete), "incomplete")
        .when(F.isnull("has_checkup"), "no_checkup")
        .when(staged_column(table, "data_quality_flag"), "implausible")
    )
    return lookup_join(readings, checkups, ["checkup_id"], "left").select(
        *readings.columns, reason.alias("reason")
    )


def quarantine_invalid_readings(
    raw: Tables, table: ReadingTable, warehouse: Warehouse
) -> QuarantineResult:
    """Write the readings split by verdict and register the views ``accepted_<table>`` and ``quarantined_<table>``.

    Both are partitions of a single write, so each reading is in exactly one of them even if the job is interrupted.
    """
    verdict = F.expr("if(reason IS NULL, 'accepted', 'quarantined')")
    output_table = warehouse.table(QUALITY, f"screened_{table.name}")
    output_table.replace(
        with_rejection_reason(raw, table).withColumn("verdict", verdict),
        partition_by=["verdict"],
    )
    df = output_table.read()
    accepted = df.where("verdict = 'accepted'").drop("verdict", "reason")
    quarantined = df.where("verdict = 'quarantined'").drop("verdict")
    accepted.createOrReplaceTempView(f"accepted_{table.name}")
    quarantined.createOrReplaceTempView(f"quarantined_{table.name}")
    return QuarantineResult(accepted, quarantined)
