"""Risk points, the weighted composite score, and derived categories and recommendations.

A missing or 'Unknown' level scores 0 and the weights are not rescaled, so a customer who was never examined
is classified as 'Low Risk'.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column

from vitalake.functions.rules import Rule, at_least, below, one_of, within

# Percentage weight of each component in the composite score.
WEIGHTS = {
    "bmi_risk_score": 15,
    "bp_risk_score": 25,
    "glucose_risk_score": 25,
    "cholesterol_risk_score": 25,
    "sodium_risk_score": 10,
}

MAX_POINTS = 3
HIGH_RISK_SCORE = 1.5
NO_RECOMMENDATION = "Continue Routine Monitoring"

# Maps any panel's risk level to points.
risk_points = Rule(
    (one_of("Moderate"), 1),
    (one_of("High"), 2),
    (one_of("Very High", "Critical", "Critical High", "Critical Low"), MAX_POINTS),
    otherwise=0,
)


def composite_score(scores: Mapping[str, Column]) -> Column:
    """Return the exact weighted sum of the five scores named in ``WEIGHTS``."""
    weighted_sum = reduce(
        add, (scores[name] * weight for name, weight in WEIGHTS.items())
    )
    return (weighted_sum * Decimal("0.01")).cast("decimal(3,2)")


# Buckets the composite score.
risk_category = Rule(
    (below(0.5), "Low Risk"),
    (below(HIGH_RISK_SCORE), "Moderate Risk"),
    (below(2.5), "High Risk"),
    otherwise="Critical Risk",
)
care_priority = risk_category.relabelled(
    "Routine Care", "Standard Care", "Priority Care", otherwise="Immediate Care"
)

# Looks up profile columns by name. Precedence is fixed: prediabetes outranks even a hypertensive crisis.
primary_recommendation = Rule(
    (lambda profile: profile["indicates_diabetes"], "Diabetes Management Required"),
    (
        lambda profile: profile["indicates_prediabetes"],
        "Prediabetes Monitoring Required",
    ),
    (lambda profile: profile["bp_risk_score"] >= 2, "Hypertension Management Required"),
    (
        lambda profile: profile["cholesterol_risk_score"] >= 2,
        "Cholesterol Management Required",
    ),
    (
        lambda profile: profile["sodium_risk_score"] >= 2,
        "Electrolyte Management Required",
    ),
    (lambda profile: profile["bmi_risk_score"] >= 2, "Weight Management Recommended"),
    otherwise=NO_RECOMMENDATION,
)

# Buckets the number of lifetime risk flags.
lifetime_risk_category = Rule(
    (below(1), "Low Risk"),
    (within(1, 2), "Moderate Risk"),
    (at_least(3), "High Risk"),
)
