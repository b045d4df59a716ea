"""Ordered rule tables that map measurements to labels."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

Test = Callable[..., Column]


def below(threshold: float) -> Test:
    return lambda value: value < threshold


def above(threshold: float) -> Test:
    return lambda value: value > threshold


def at_least(threshold: float) -> Test:
    return lambda value: value >= threshold


def within(low: float, high: float) -> Test:
    """Return a range predicate with inclusive bounds."""
    return lambda value: value.between(low, high)


def outside(low: float, high: float) -> Test:
    return lambda value: ~value.between(low, high)


def one_of(*labels: str) -> Test:
    return lambda value: value.isin(*labels)


def holds(condition: Column) -> Column:
    """Return the condition as a boolean flag, treating null as false."""
    return F.coalesce(condition, F.lit(False))


class Rule:
    """A callable that maps columns to the label of the first matching predicate.

    Ranges may have gaps: 99.5 matches neither ``within(70, 99)`` nor ``within(100, 125)`` and gets the
    ``otherwise`` label, as does a null value.
    """

    def __init__(
        self, *cases: tuple[Test, str | int], otherwise: str | int | None = UNKNOWN
    ):
        self._cases = cases
        self._otherwise = otherwise

    def __call__(self, *values: Column) -> Column:
        (first_predicate, first_label), *remaining_cases = self._cases
        case_expr = F.when(first_predicate(*values), first_label)
        for predicate, label in remaining_cases:
            case_expr = case_expr.when(predicate(*values), label)
        return case_expr.otherwise(self._otherwise)

    @property
    def labels(self) -> tuple[str | int, ...]:
        """The distinct non-null labels the rule can return."""
        labels = [label for _, label in self._cases] + [self._otherwise]
        return tuple(label for label in dict.fromkeys(labels) if label is not None)

    def relabelled(
        self, *labels: str | int, otherwise: str | int | None = UNKNOWN
    ) -> "Rule":
        """Return a rule with the same ordered predicates and new labels."""
        predicates = [predicate for predicate, _ in self._cases]
        return Rule(*zip(predicates, labels, strict=True), otherwise=otherwise)
