"""Rounding and ratio helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    Floating-point summation can leave a mean such as 100.015 just below the midpoint. Rounding to eight
    decimal places first removes that error, so the result does not depend on the order of summation.
    """
    return F.round(F.round(value, 8), 2)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator`, unrounded, or null if the denominator is zero."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Apply the `upper` bound, then the `lower` bound. Null bounds are ignored, and a null value stays null."""
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(upper)), F.lit(lower))
    )


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean with `prior_weight` pseudo-observations at `prior`, shrinking small samples toward it."""
    return (total + F.lit(prior) * prior_weight) / (count + prior_weight)
