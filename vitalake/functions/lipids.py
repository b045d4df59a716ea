"""Lipid panel rules for total, LDL and HDL cholesterol and triglycerides, all in mg/dL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.rules import Rule, above, at_least, below, holds, within

PLAUSIBLE_TOTAL = (100, 500)
PLAUSIBLE_LDL = (40, 400)
PLAUSIBLE_HDL = (20, 150)
PLAUSIBLE_TRIGLYCERIDES = (30, 2000)
STATIN_LDL = 190

# Categories for the individual measurements.
total_category = Rule(
    (below(200), "Desirable"),
    (within(200, 239), "Borderline High"),
    (at_least(240), "High"),
)
ldl_category = Rule(
    (below(100), "Optimal"),
    (within(100, 129), "Near Optimal"),
    (within(130, 159), "Borderline High"),
    (within(160, 189), "High"),
    (at_least(190), "Very High"),
)
hdl_category = Rule(
    (below(40), "Low"), (within(40, 59), "Moderate"), (at_least(60), "High")
)
triglycerides_category = Rule(
    (below(150), "Normal"),
    (within(150, 199), "Borderline High"),
    (within(200, 499), "High"),
    (at_least(500), "Very High"),
)

# Fasting status by hours since the last meal.
fasting_status = Rule(
    (at_least(9), "Adequate Fasting"),
    (at_least(6), "Minimal Fasting"),
    (below(6), "Insufficient Fasting"),
    otherwise="Unknown Fasting Status",
)


def hdl_ratio(value: Column, hdl: Column) -> Column:
    """Return ``value / hdl`` as an unrounded double, or null if HDL is not positive."""
    return F.when(hdl > 0, value.cast("double") / hdl.cast("double"))


# Risk categories for the ratio of total cholesterol to HDL.
ratio_risk_category = Rule(
    (below(3.5), "Low Risk"), (within(3.5, 5), "Moderate Risk"), (above(5), "High Risk")
)


def _is_ideal(ldl: Column, hdl: Column, triglycerides: Column) -> Column:
    return (ldl < 100) & (hdl >= 60) & (triglycerides < 150)


# Any panel that is not ideal is rated at least 'Moderate'.
cardiovascular_risk = Rule(
    (
        lambda ldl, hdl, triglycerides: (ldl >= STATIN_LDL) | (triglycerides >= 500),
        "Very High",
    ),
    (
        lambda ldl, hdl, triglycerides: (ldl >= 160)
        | ((hdl < 40) & (triglycerides >= 200)),
        "High",
    ),
    (_is_ideal, "Low"),
    otherwise="Moderate",
)

treatment_recommendation = Rule(
    (lambda ldl, hdl, triglycerides: ldl >= STATIN_LDL, "Statin Recommended"),
    (
        lambda ldl, hdl, triglycerides: (ldl >= 160) & (hdl < 40),
        "Consider Statin + Lifestyle",
    ),
    (
        lambda ldl, hdl, triglycerides: (ldl >= 130) | (triglycerides >= 200),
        "Lifestyle Changes",
    ),
    (_is_ideal, "Continue Current Approach"),
    otherwise="Monitor",
)


def indicates_metabolic_syndrome(hdl: Column, triglycerides: Column) -> Column:
    """Flag panels with both low HDL and elevated triglycerides."""
    return holds((hdl < 40) & (triglycerides >= 150))


def is_suspect(
    total: Column, ldl: Column, hdl: Column, triglycerides: Column
) -> Column:
    """Flag panels where any value is implausible or LDL plus HDL exceeds total cholesterol."""
    is_plausible = (
        total.between(*PLAUSIBLE_TOTAL)
        & ldl.between(*PLAUSIBLE_LDL)
        & hdl.between(*PLAUSIBLE_HDL)
        & triglycerides.between(*PLAUSIBLE_TRIGLYCERIDES)
        & (ldl + hdl <= total)
    )
    return holds(~is_plausible)
