"""Failure-rate expressions shared by debug output, alerts and reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert when more than 5% of decided payments (SUCCESS or FAILED) failed.
DEFAULT_THRESHOLD = Fraction(1, 20)

# Status values that count; any other text (case matters) counts in neither.
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def as_fraction(threshold) -> Fraction:
    """A threshold as an exact fraction, so 0.05 means exactly 1/20."""
    if isinstance(threshold, Fraction):
        return threshold
    return Fraction(str(threshold))


def failure_rate(failed: Column, success: Column) -> Column:
    """failed / (failed + success) as a double, NULL when both are 0."""
    return F.try_divide(failed.cast("double"), (failed + success).cast("double"))


def above_threshold(failed: Column, success: Column, threshold=DEFAULT_THRESHOLD) -> Column:
    """Whether the failure rate is strictly above ``threshold``.

    Compared in integers (failed * q > p * decided for threshold p/q), so a
    rate exactly at the threshold never alerts and no rounding can flip it.
    A window with no decided payment never alerts.
    """
    frac = as_fraction(threshold)
    decided = failed + success
    return (decided > 0) & (failed * F.lit(frac.denominator) > decided * F.lit(frac.numerator))
