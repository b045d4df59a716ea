"""Deterministic rounding and averaging, independent of partitioning."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding this offset and truncating rounds half away from zero. Using 0.5 would round up the largest double below 0.5.
_JUST_UNDER_HALF = math.nextafter(0.5, 0.0)


def _round_to_hundredths(value: Column) -> Column:
    scaled = value * 100
    return (scaled + F.signum(scaled) * _JUST_UNDER_HALF).cast("bigint")


def round2(value: Column) -> Column:
    """Round a double to two decimal places using its binary value, so 41/40 gives 1.02.

    Spark's ``round`` uses the shortest decimal representation instead, which gives 1.03 and requires a string
    conversion for every row.
    """
    return _round_to_hundredths(value) / 100


def round2_decimal(value: Column) -> Column:
    """``round2`` as a decimal(5,2). A value that does not fit fails the job rather than vanishing."""
    return (_round_to_hundredths(value).cast("decimal(5,0)") * Decimal("0.01")).cast(
        "decimal(5,2)"
    )


def to_hundredths(value: Column) -> Column:
    """Convert an integer or scale-2 decimal to integer hundredths without losing precision."""
    return (value * F.lit(100).cast("bigint")).cast("bigint")


def exact_mean(value: Column) -> Column:
    """Aggregate scale-2 values to the double nearest their exact mean, or null if there are no values."""
    return F.try_divide(F.sum(to_hundredths(value)), F.count(value) * 100)
