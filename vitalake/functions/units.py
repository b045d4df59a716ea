"""Plausible ranges and typical values per measure, with correction factors for unit and decimal point errors."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions import glucose, lipids, pressure, sodium

# Placeholders entered when a measurement could not be taken.
SENTINEL_VALUES = (999, 9999)


class Scale(NamedTuple):
    """A measure's plausible range, typical adult value and, for lab values, mmol/L to mg/dL conversion factor."""

    plausible: tuple[int, int]
    typical: int
    per_mmol: Decimal | None = None

    @property
    def slips(self) -> dict[str, Decimal]:
        """The correction factor for each type of data entry error."""
        decimal_corrections = {
            "ten_times_too_high": Decimal("0.1"),
            "ten_times_too_low": Decimal(10),
        }
        return decimal_corrections | (
            {"mmol_per_litre": self.per_mmol} if self.per_mmol else {}
        )


SCALES = {
    "systolic_pressure": Scale(pressure.PLAUSIBLE_SYSTOLIC, 125),
    "diastolic_pressure": Scale(pressure.PLAUSIBLE_DIASTOLIC, 80),
    "heart_rate": Scale(pressure.PLAUSIBLE_PULSE, 72),
    "glucose_level": Scale(glucose.PLAUSIBLE_LEVEL, 100, Decimal("18.016")),
    "total_cholesterol": Scale(lipids.PLAUSIBLE_TOTAL, 195, Decimal("38.67")),
    "ldl_cholesterol": Scale(lipids.PLAUSIBLE_LDL, 115, Decimal("38.67")),
    "hdl_cholesterol": Scale(lipids.PLAUSIBLE_HDL, 53, Decimal("38.67")),
    "triglycerides": Scale(lipids.PLAUSIBLE_TRIGLYCERIDES, 130, Decimal("88.57")),
    "sodium_level": Scale(sodium.PLAUSIBLE_LEVEL, sodium.OPTIMAL),
}


def is_plausible(measure: str) -> Column:
    """Return whether the ``measure`` column is in its plausible range, regardless of the reading's other values."""
    return F.col(measure).between(*SCALES[measure].plausible)
