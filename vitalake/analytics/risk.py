"""Risk score analytics: outreach lists, demographic summaries and scoring audits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import demographics, pressure, risk
from vitalake.functions.rules import UNKNOWN
from vitalake.operators.frames import union_all
from vitalake.operators.keyed import top_per_key
from vitalake.plans.latest import latest_entries
from vitalake.plans.risk_profile import (
    BMI_SCORE,
    COMPOSITE_SCORE,
    READING_SCORES,
    SCORES,
    get_risk_points,
    risk_profile,
    scored_checkups,
    scored_readings,
)
from vitalake.plans.staging import staged_column
from vitalake.plans.visits import dated_checkups, filter_known_customers
from vitalake.tables import CHECKUPS, READING_TABLES, Tables

FIRST_SNAPSHOT = date(2018, 3, 31)


def summarize_by_demographics(raw: Tables, as_of: date) -> DataFrame:
    """Aggregate customer counts and risk scores by age group and gender, labelling subtotals 'All'."""
    grouped_df = (
        risk_profile(raw, as_of, "age_group")
        .groupBy(
            "age_group", demographics.normalize_gender(F.col("gender")).alias("gender")
        )
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count(bmi) AS examined"),
            F.expr(
                f"count_if({COMPOSITE_SCORE} >= {risk.HIGH_RISK_SCORE}) AS high_risk"
            ),
            F.expr(
                f"sum({COMPOSITE_SCORE}) FILTER (WHERE bmi IS NOT NULL) AS score_total"
            ),
        )
    )
    agg_exprs = [
        F.expr("zeroifnull(sum(customers)) AS customer_count"),
        F.expr("zeroifnull(sum(examined)) AS examined_count"),
        F.expr("zeroifnull(sum(high_risk)) AS high_risk_count"),
        F.expr("try_divide(double(sum(score_total)), sum(examined)) AS mean_score"),
    ]
    group_cols = ["age_group", "gender"]
    # A cube would omit the grand total when there are no customers.
    summary_dfs = [
        grouped_df.groupingSets(
            [group_cols, group_cols[:1], group_cols[1:]], *group_cols
        ).agg(*agg_exprs),
        grouped_df.agg(*agg_exprs),
    ]
    return union_all(summary_dfs).fillna("All", group_cols)


def rank_overdue_by_programme(raw: Tables, as_of: date, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` highest-risk customers per recommendation whose last checkup was over six months ago."""
    programme_col = "primary_clinical_recommendation"
    engagement = demographics.engagement_status(
        F.col("latest_checkup_date"), F.lit(as_of)
    )
    detail_cols = [
        "customer_id",
        "email",
        COMPOSITE_SCORE,
        "care_priority",
        "latest_checkup_date",
    ]
    overdue_df = (
        risk_profile(raw, as_of, "email")
        .where(
            engagement.isin("Overdue", "Inactive")
            & (F.col(programme_col) != risk.NO_RECOMMENDATION)
        )
        .select(programme_col, *detail_cols)
    )
    order_by = [F.desc(COMPOSITE_SCORE), "latest_checkup_date", "customer_id"]
    ranked_df = top_per_key(
        overdue_df, [programme_col], order_by, top_n, "list_position"
    )
    return ranked_df.select(programme_col, "list_position", *detail_cols)


def find_scoring_gaps(raw: Tables, as_of: date) -> DataFrame:
    """Return one row per customer and known scoring gap that understates their risk."""
    is_crisis = pressure.is_crisis(
        F.col("systolic_pressure"), F.col("diastolic_pressure")
    )
    has_missing_panel = " OR ".join(
        f"{table.measures[0]} IS NULL" for table in READING_TABLES
    )
    gap_conditions = {
        "masked_crisis": is_crisis & F.expr("bp_risk_level != 'Critical'"),
        "bmi_gap": F.expr(f"bmi_health_risk = '{UNKNOWN}'"),
        "glucose_unrated": F.expr(f"glucose_risk_level = '{UNKNOWN}'"),
        "low_glucose": F.expr("glucose_risk_level = 'Low'"),
        "never_examined": F.expr("bmi IS NULL"),
        "missing_panel": F.expr(f"bmi IS NOT NULL AND ({has_missing_panel})"),
    }
    findings = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in gap_conditions.items())
        )
    )
    findings_df = risk_profile(raw, as_of).select(
        "customer_id", findings.alias("finding"), COMPOSITE_SCORE, "care_priority"
    )
    return findings_df.where("finding IS NOT NULL")


def compute_suspect_reading_impact(raw: Tables) -> DataFrame:
    """Return customers whose score changes when suspect readings are excluded, computing both scores in one pass."""
    readings_df = union_all(
        scored_readings(
            table, raw[table.name], staged_column(table, "data_quality_flag")
        ).selectExpr(
            "checkup_id",
            score,
            f"if(data_quality_flag, NULL, {score}) AS screened_{score}",
        )
        for table, score in READING_SCORES.items()
    )
    reported_points = {score: get_risk_points(score) for score in SCORES}
    screened_points = reported_points | {
        score: get_risk_points(f"screened_{score}") for score in READING_SCORES.values()
    }
    return (
        filter_known_customers(raw, latest_entries(scored_checkups(raw), readings_df))
        .select(
            "customer_id",
            risk.composite_score(reported_points).alias("reported_score"),
            risk.composite_score(screened_points).alias("screened_score"),
        )
        .where("reported_score != screened_score")
        .withColumn("reported_priority", risk.care_priority(F.col("reported_score")))
        .withColumn("screened_priority", risk.care_priority(F.col("screened_score")))
    )


def compute_score_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return customers whose points differ between two risk profiles, with the names of the changed scores.

    Customers missing from ``previous_df`` are compared against zero points and get a null previous score and priority.
    """
    columns = (*SCORES, COMPOSITE_SCORE, "care_priority")
    previous_scores_df = previous_df.select(
        "customer_id", F.struct(*columns).alias("earlier")
    )
    change_exprs = [
        f"if({score} != coalesce(earlier.{score}, 0), '{score}', NULL)"
        for score in SCORES
    ]
    return (
        current_df.join(previous_scores_df, "customer_id", "left")
        .selectExpr(
            "customer_id",
            f"earlier.{COMPOSITE_SCORE} AS previous_score",
            COMPOSITE_SCORE,
            "earlier.care_priority AS previous_priority",
            "care_priority",
            f"concat_ws(',', {', '.join(change_exprs)}) AS changed_scores",
        )
        .where("changed_scores != ''")
    )


def backtest_care_priority(raw: Tables, cutoff: date) -> DataFrame:
    """Count customers who later had a maximum-points reading, grouped by their care priority as of ``cutoff``.

    Customers need checkups both before and on or after the cutoff. ``lift`` is the group rate over the overall rate.
    """
    pre_cutoff_tables = {
        **raw,
        CHECKUPS.name: raw[CHECKUPS.name].where(f"checkup_date < '{cutoff}'"),
    }
    critical_readings_df = union_all(
        scored_readings(table, raw[table.name])
        .where(f"{score}.points = {risk.MAX_POINTS}")
        .select("checkup_id")
        for table, score in READING_SCORES.items()
    )
    outcomes_df = (
        dated_checkups(raw)
        .where(f"checkup_date >= '{cutoff}'")
        .join(critical_readings_df.groupBy("checkup_id").count(), "checkup_id", "left")
        .groupBy("customer_id")
        .agg(F.bool_or(F.isnotnull("count")).alias("turned_critical"))
    )
    global_window = Window.partitionBy()
    overall_share = F.sum("critical_count").over(global_window) / F.sum(
        "customer_count"
    ).over(global_window)
    return (
        risk_profile(pre_cutoff_tables, cutoff)
        .where("latest_checkup_date IS NOT NULL")
        .join(outcomes_df, "customer_id")
        .groupBy("care_priority")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if("turned_critical").alias("critical_count"),
        )
        .withColumn("critical_share", F.col("critical_count") / F.col("customer_count"))
        .withColumn("lift", F.try_divide("critical_share", overall_share))
    )


def compute_quarter_end_scores(
    raw: Tables, as_of: date, start_date: date = FIRST_SNAPSHOT
) -> DataFrame:
    """Return each customer's quarter-end scores from ``start_date`` to ``as_of``, once they have a checkup.

    To avoid building one profile per quarter, this takes the latest records of each quarter with checkups,
    forward-fills missing scores, and repeats each result until the customer's next quarter with a checkup.
    """
    first_quarter = _quarter_number(F.lit(start_date))
    open_quarter = _quarter_number(F.date_add(F.lit(as_of), 1))
    checkups_df = (
        scored_checkups(raw)
        .where("checkup_date IS NOT NULL")
        .withColumn(
            "quarter", F.greatest(_quarter_number(F.col("checkup_date")), first_quarter)
        )
        .where(F.col("quarter") < open_quarter)
    )
    readings_df = union_all(
        scored_readings(table, raw[table.name]) for table in READING_TABLES
    )
    quarterly_latest_df = filter_known_customers(
        raw, latest_entries(checkups_df, readings_df, per=["customer_id", "quarter"])
    )

    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    filled_df = quarterly_latest_df.select(
        "customer_id",
        "quarter",
        F.coalesce(F.lead("quarter").over(customer_window), open_quarter).alias(
            "next_news"
        ),
        *(
            F.last(score, ignorenulls=True).over(customer_window).alias(score)
            for score in SCORES
        ),
    )
    scored_df = filled_df.withColumn(
        COMPOSITE_SCORE,
        risk.composite_score({score: get_risk_points(score) for score in SCORES}),
    )
    return (
        scored_df.withColumn(
            "change",
            F.col(COMPOSITE_SCORE) - F.lag(COMPOSITE_SCORE).over(customer_window),
        )
        .withColumn("snapshot", F.expr("explode(sequence(quarter, next_news - 1))"))
        .select(
            "customer_id",
            F.expr(
                "last_day(make_date(snapshot div 4, snapshot % 4 * 3 + 3, 1)) AS quarter_end"
            ),
            F.expr(f"{BMI_SCORE}.checkup_date AS latest_checkup_date"),
            COMPOSITE_SCORE,
            risk.care_priority(F.col(COMPOSITE_SCORE)).alias("care_priority"),
            F.expr(
                "CAST(if(snapshot = quarter, change, 0) AS decimal(3,2)) AS score_change"
            ),
        )
    )


def _quarter_number(date_col: Column) -> Column:
    return F.year(date_col) * 4 + F.quarter(date_col) - 1
