"""Body mass index (BMI) and its categories. Rules use the unrounded BMI, so 24.95 falls between two categories."""

from pyspark.sql import Column

from vitalake.functions.rules import Rule, at_least, below, within


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Compute BMI in kg/m^2 as an unrounded double."""
    height_m = height_cm.cast("double") / 100
    return weight_kg.cast("double") / (height_m * height_m)


# BMI categories for a single checkup, in kg/m^2.
bmi_category = Rule(
    (below(18.5), "Underweight"),
    (within(18.5, 24.9), "Normal weight"),
    (within(25, 29.9), "Overweight"),
    (within(30, 34.9), "Obesity Class I"),
    (within(35, 39.9), "Obesity Class II"),
    (at_least(40), "Obesity Class III"),
)

# Coarser categories for a customer's average BMI, and their risk levels.
average_bmi_category = Rule(
    (below(18.5), "Underweight"),
    (within(18.5, 24.9), "Normal weight"),
    (within(25, 29.9), "Overweight"),
    (at_least(30), "Obese"),
)
health_risk_level = average_bmi_category.relabelled("High", "Low", "Moderate", "High")
