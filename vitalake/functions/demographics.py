"""Column functions for customer age, engagement and tenure."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.rules import UNKNOWN, Rule, Test, at_least, below, within

GENDERS = ("Male", "Female", "Other", "Prefer not to say")
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def normalize_gender(gender: Column) -> Column:
    """Return the gender if it exactly matches a value in ``GENDERS``, otherwise 'Unknown'."""
    return F.when(gender.isin(*GENDERS), gender).otherwise(UNKNOWN)


def age_years(date_of_birth: Column, as_of: date) -> Column:
    """Compute age as the difference in calendar years, so it increments on 1 January."""
    return (as_of.year - F.year(date_of_birth)).cast("bigint")


# Age bands, in years.
age_group = Rule(
    (below(18), "Minor"),
    (within(18, 34), "Young Adult"),
    (within(35, 54), "Middle Age"),
    (within(55, 64), "Pre-Senior"),
    (at_least(65), "Senior"),
)


def _seen_within(months: int) -> Test:
    return lambda latest_checkup, as_of: latest_checkup.cast("date") >= F.add_months(
        as_of, -months
    )


# Engagement by calendar months since the latest checkup.
engagement_status = Rule(
    (lambda latest_checkup, as_of: latest_checkup.isNull(), "Never"),
    (_seen_within(3), "Recent"),
    (_seen_within(6), "Moderate"),
    (_seen_within(12), "Overdue"),
    otherwise="Inactive",
)


def days_as_patient(first_checkup: Column, latest_checkup: Column) -> Column:
    """Count calendar days between the first and latest checkups, ignoring the time of day."""
    return F.datediff(latest_checkup, first_checkup).cast("bigint")
