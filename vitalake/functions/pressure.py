"""Blood pressure (mmHg) and pulse (beats per minute)."""

from pyspark.sql import Column

from vitalake.functions.rules import (
    Rule,
    Test,
    above,
    at_least,
    below,
    holds,
    outside,
    within,
)

PLAUSIBLE_SYSTOLIC = (70, 300)
PLAUSIBLE_DIASTOLIC = (40, 200)
PLAUSIBLE_PULSE = (30, 250)


def _both(systolic_predicate: Test, diastolic_predicate: Test) -> Test:
    return lambda systolic, diastolic: systolic_predicate(
        systolic
    ) & diastolic_predicate(diastolic)


def _either(systolic_predicate: Test, diastolic_predicate: Test) -> Test:
    return lambda systolic, diastolic: systolic_predicate(
        systolic
    ) | diastolic_predicate(diastolic)


def _or_pulse(pressure_predicate: Test, pulse_predicate: Test) -> Test:
    return lambda systolic, diastolic, pulse: pressure_predicate(
        systolic, diastolic
    ) | pulse_predicate(pulse)


_is_normal = _both(below(120), below(80))
_is_resting = within(60, 100)
is_crisis = _either(at_least(180), at_least(120))

# Blood pressure stages, least severe first. The first match wins, so 185/85 is only stage 1.
bp_category = Rule(
    (_is_normal, "Normal"),
    (_both(within(120, 129), below(80)), "Elevated"),
    (_either(within(130, 139), within(80, 89)), "High Blood Pressure Stage 1"),
    (_either(within(140, 179), within(90, 119)), "High Blood Pressure Stage 2"),
    (is_crisis, "Hypertensive Crisis"),
)
bp_risk_level = bp_category.relabelled(
    "Low", "Low-Moderate", "Moderate", "High", "Critical"
)

heart_rate_category = Rule(
    (below(60), "Bradycardia"), (_is_resting, "Normal"), (above(100), "Tachycardia")
)

# Combined pressure and pulse risk, most severe first, so the worst value determines the level.
cardiovascular_risk = Rule(
    (_or_pulse(is_crisis, above(120)), "Critical"),
    (_or_pulse(_either(at_least(140), at_least(90)), outside(50, 110)), "High"),
    (_or_pulse(_either(at_least(130), at_least(80)), outside(55, 105)), "Moderate"),
    (_or_pulse(_both(at_least(120), below(80)), outside(60, 100)), "Low-Moderate"),
    (
        lambda systolic, diastolic, pulse: _is_normal(systolic, diastolic)
        & _is_resting(pulse),
        "Low",
    ),
)


def is_suspect(systolic: Column, diastolic: Column, pulse: Column) -> Column:
    """Return whether the pressures are swapped or any value is implausible."""
    plausible = (
        (systolic > diastolic)
        & systolic.between(*PLAUSIBLE_SYSTOLIC)
        & diastolic.between(*PLAUSIBLE_DIASTOLIC)
        & pulse.between(*PLAUSIBLE_PULSE)
    )
    return holds(~plausible)
