"""Proposed corrections for unit and decimal point errors, for manual review. Source data is not modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.numeric import to_hundredths
from vitalake.functions.units import SENTINEL_VALUES, SCALES, is_plausible
from vitalake.operators.frames import materialize, create_small_df, union_all
from vitalake.operators.lookup import lookup_join
from vitalake.plans.facts import unpivot_measures
from vitalake.tables import CHECKUPS, MEASURES, READING_TABLES, ReadingTable, Tables


def propose_repairs(raw: Tables) -> DataFrame:
    """Return one row per implausible value that becomes plausible after correcting a known scale error.

    Several corrections may apply: a glucose of 6 could be 60 mg/dL, or 6 mmol/L (108 mg/dL). The proposal is the
    candidate closest to ``usual_value``: the mean of the customer's plausible values, falling back to the measure's
    typical value. The second closest, if any, is the ``alternative_value``. Sentinel values such as 999 are
    skipped, as are values that no candidate would bring closer to ``usual_value``.
    """
    checkup_customers = raw[CHECKUPS.name].select("checkup_id", "customer_id")
    implausible = materialize(
        union_all(
            _find_implausible_values(table, raw[table.name]) for table in READING_TABLES
        )
    )
    candidates = materialize(
        lookup_join(
            _generate_repair_candidates(implausible),
            checkup_customers,
            ["checkup_id"],
            "left",
        )
    )
    baselines = _compute_customer_baselines(raw, checkup_customers)
    joined_df = lookup_join(candidates, baselines, ["customer_id"], "left").withColumn(
        "usual_value", F.coalesce(F.col("levels")[F.col("measure")], "typical")
    )
    deviation = F.abs(F.col("proposed_value").cast("double") - F.col("usual_value"))
    return (
        joined_df.where(
            deviation
            < F.abs(F.col("measured_value").cast("double") - F.col("usual_value"))
        )
        .groupBy(
            "measure", "reading_id", "customer_id", "measured_value", "usual_value"
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct(deviation, "slip", "proposed_value"))
            ).alias("best_first")
        )
        .selectExpr(
            "* EXCEPT (best_first)",
            "best_first[0].slip AS slip",
            "best_first[0].proposed_value AS proposed_value",
            "get(best_first, 1).proposed_value AS alternative_value",
        )
    )


def _find_implausible_values(table: ReadingTable, readings: DataFrame) -> DataFrame:
    masked_df = readings.withColumns(
        {name: F.when(~is_plausible(name), F.col(name)) for name in table.measures}
    )
    implausible = masked_df.dropna(how="all", subset=list(table.measures))
    return unpivot_measures(implausible, table.measures, ["reading_id", "checkup_id"])


def _generate_repair_candidates(measurements: DataFrame) -> DataFrame:
    """Return one candidate row for each value and scale correction that would make it plausible."""
    correction_factors = create_small_df(
        measurements.sparkSession,
        [
            (measure, error_type, factor, *scale.plausible, scale.typical)
            for measure, scale in SCALES.items()
            for error_type, factor in scale.slips.items()
        ],
        "measure string, slip string, factor decimal(5,3), low int, high int, typical int",
    )
    return (
        measurements.where(~F.col("measured_value").isin(*SENTINEL_VALUES))
        .join(F.broadcast(correction_factors), "measure")
        .where("measured_value * factor BETWEEN low AND high")
        .withColumn(
            "proposed_value", F.expr("CAST(measured_value * factor AS decimal(12,2))")
        )
        .drop("factor", "low", "high")
    )


def _compute_customer_baselines(raw: Tables, checkup_customers: DataFrame) -> DataFrame:
    """Return a ``levels`` map per customer, from each measure to the mean of that customer's plausible values."""
    readings = union_all(
        raw[table.name].select("checkup_id", *table.measures)
        for table in READING_TABLES
    )
    plausible_values = {
        name: F.when(is_plausible(name), to_hundredths(F.col(name)))
        for name in MEASURES
    }
    checkup_totals = readings.groupBy("checkup_id").agg(
        *(
            F.sum(value).alias(f"{name}_total")
            for name, value in plausible_values.items()
        ),
        *(
            F.count(value).alias(f"{name}_count")
            for name, value in plausible_values.items()
        ),
    )
    means_sql = ", ".join(
        f"'{name}', try_divide(sum({name}_total), sum({name}_count) * 100)"
        for name in MEASURES
    )
    return (
        checkup_totals.join(checkup_customers, "checkup_id")
        .groupBy("customer_id")
        .agg(F.expr(f"map({means_sql}) AS levels"))
    )
