"""Blood glucose (mg/dL) classification by measurement type.

Measurement types are matched exactly, without normalization: ``' Fasting '`` is treated as unknown.
"""

from pyspark.sql import Column

from vitalake.functions.rules import Rule, Test, at_least, below, holds, within

FASTING = "fasting"
POST_MEAL = "post_meal"
NON_FASTING = ("random", POST_MEAL, "oral_glucose_tolerance")
MEASUREMENT_TYPES = (FASTING, *NON_FASTING)

PLAUSIBLE_LEVEL = (20, 600)
LOW_LEVEL = 70
HIGH_FASTING_LEVEL = 126
HIGH_NON_FASTING_LEVEL = 200


def _by_measurement_type(fasting_predicate: Test, non_fasting_predicate: Test) -> Test:
    def predicate(level: Column, kind: Column) -> Column:
        return ((kind == FASTING) & fasting_predicate(level)) | (
            kind.isin(*NON_FASTING) & non_fasting_predicate(level)
        )

    return predicate


# Normal, elevated and high ranges for fasting and non-fasting tests.
_is_normal = _by_measurement_type(within(LOW_LEVEL, 99), below(140))
_is_elevated = _by_measurement_type(within(100, 125), within(140, 199))
_is_high = _by_measurement_type(
    at_least(HIGH_FASTING_LEVEL), at_least(HIGH_NON_FASTING_LEVEL)
)


def in_normal_range(level: Column, kind: Column) -> Column:
    """Check whether the level is normal. Non-fasting tests have no lower bound, so hypoglycemia counts as normal."""
    return holds(_is_normal(level, kind))


def indicates_prediabetes(level: Column, kind: Column) -> Column:
    """Flag elevated levels in diagnostic tests, which exclude post-meal readings."""
    return holds(_is_elevated(level, kind) & (kind != POST_MEAL))


def indicates_diabetes(level: Column, kind: Column) -> Column:
    """Flag high levels in diagnostic tests, which exclude post-meal readings."""
    return holds(_is_high(level, kind) & (kind != POST_MEAL))


glucose_category = Rule(
    (
        lambda level, kind: (level < LOW_LEVEL) & kind.isin(*MEASUREMENT_TYPES),
        "Hypoglycemia",
    ),
    (_is_normal, "Normal"),
    (indicates_prediabetes, "Prediabetes"),
    (indicates_diabetes, "Diabetes"),
    (_is_elevated, "Elevated"),
    (_is_high, "High"),
)

# Known measurement types match 'High' first, so only a reading of unknown type can be 'Critical High'.
glucose_risk_level = Rule(
    (lambda level, kind: level < 54, "Critical Low"),
    (lambda level, kind: level < LOW_LEVEL, "Low"),
    (_is_normal, "Normal"),
    (_is_elevated, "Moderate"),
    (_is_high, "High"),
    (lambda level, kind: level > 400, "Critical High"),
)


def is_suspect(level: Column, kind: Column) -> Column:
    """Flag readings with an implausible level or an unknown measurement type."""
    return holds(~(level.between(*PLAUSIBLE_LEVEL) & kind.isin(*MEASUREMENT_TYPES)))
