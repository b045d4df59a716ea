"""Serum sodium, in mEq/L."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.rules import Rule, above, below, holds, outside, within

DEFAULT_TEST_TYPE = "Standard"
TEST_TYPES = (
    DEFAULT_TEST_TYPE,
    "Basic Metabolic Panel",
    "Comprehensive Metabolic Panel",
    "Electrolyte Panel",
)

PLAUSIBLE_LEVEL = (100, 200)
NORMAL_LOW, OPTIMAL, NORMAL_HIGH = 135, 140, 145

# Nested ranges around the normal range; severity is set by the widest range a level falls outside.
_is_critical = outside(120, 170)
_is_severe = outside(125, 160)
_is_moderate = outside(130, 150)
_is_normal = within(NORMAL_LOW, NORMAL_HIGH)


def _is_mild(level: Column) -> Column:
    return level.between(130, 134) | level.between(146, 150)


sodium_category = Rule(
    (below(NORMAL_LOW), "Hyponatremia"),
    (_is_normal, "Normal"),
    (above(NORMAL_HIGH), "Hypernatremia"),
)

severity_category = Rule(
    (below(125), "Severe Hyponatremia"),
    (within(125, 134), "Mild-Moderate Hyponatremia"),
    (_is_normal, "Normal"),
    (within(146, 160), "Mild-Moderate Hypernatremia"),
    (above(160), "Severe Hypernatremia"),
)

sodium_risk_level = Rule(
    (_is_critical, "Critical"),
    (_is_severe, "High"),
    (_is_moderate, "Moderate"),
    (within(130, 150), "Low"),
)

# Care guidance messages.
treatment_urgency = Rule(
    (_is_critical, "Immediate Emergency Care"),
    (_is_severe, "Urgent Medical Attention"),
    (below(130), "Prompt Medical Evaluation"),
    (above(150), "Medical Evaluation Recommended"),
    (_is_normal, "Routine Monitoring"),
    otherwise="Medical Review Recommended",
)
potential_causes = Rule(
    (
        below(NORMAL_LOW),
        "Possible causes: Excessive water intake, SIADH, heart failure, kidney disease, medications",
    ),
    (
        above(NORMAL_HIGH),
        "Possible causes: Dehydration, excessive salt intake, diabetes insipidus, kidney disease",
    ),
    otherwise="Normal sodium balance",
)
monitoring_recommendation = Rule(
    (_is_severe, "Monitor every 2-4 hours until stable"),
    (_is_moderate, "Monitor daily until normalized"),
    (_is_mild, "Monitor every 2-3 days"),
    (_is_normal, "Routine monitoring as per schedule"),
    otherwise="Consult healthcare provider for monitoring frequency",
)

# Maximum retest interval, in hours, from the monitoring recommendation; null if it specifies none.
retest_hours = Rule((_is_severe, 4), (_is_moderate, 24), (_is_mild, 72), otherwise=None)


def in_normal_range(level: Column) -> Column:
    return holds(_is_normal(level))


def deviation_from_normal(level: Column) -> Column:
    """Return the distance to the normal range, or 0 for a level inside it."""
    return F.abs(
        level - F.least(F.greatest(level, F.lit(NORMAL_LOW)), F.lit(NORMAL_HIGH))
    )


def distance_from_optimal(level: Column) -> Column:
    return F.abs(level - OPTIMAL)


def normal_range_percentile(level: Column) -> Column:
    """Scale the level to 0-100 within the normal range; null outside it. This is not a population percentile."""
    return F.when(
        _is_normal(level), (level - NORMAL_LOW) * (100 // (NORMAL_HIGH - NORMAL_LOW))
    )


def is_suspect(level: Column, test_type: Column) -> Column:
    """Return whether the level is implausible or the raw test type is non-null and unrecognized."""
    return holds(~level.between(*PLAUSIBLE_LEVEL) | ~test_type.isin(*TEST_TYPES))
