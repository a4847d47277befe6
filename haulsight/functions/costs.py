"""Freight cost relative to order value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulsight.functions.numbers import percentage

# Shipping modes that business rules refer to by name.
STANDARD = "Standard"
EXPRESS = "Express"
SAME_DAY = "Same Day"

MAX_COST_RATIO = 0.10


def cost_ratio_pct() -> Column:
    """Return freight cost as a percentage of order value, or null if the value is zero."""
    return percentage("freight_cost", "order_value")


def healthy_cost(max_ratio: float = MAX_COST_RATIO) -> Column:
    """Return the cost threshold: the maximum acceptable freight cost for the order value."""
    return F.col("order_value") * max_ratio


def exceeds_cost_threshold(max_ratio: float = MAX_COST_RATIO) -> Column:
    """Return whether freight cost is strictly above the threshold, or null if the cost or order value is null.

    0.1 has no exact binary representation, so a relative tolerance absorbs floating-point error.
    """
    return (
        F.col("freight_cost") - healthy_cost(max_ratio)
        > F.abs(healthy_cost(max_ratio)) * 1e-15
    )


def is_same_day() -> Column:
    """Return whether the shipping mode is exactly `Same Day`."""
    return F.col("shipping_mode") == SAME_DAY


def needs_sign_off(max_ratio: float = MAX_COST_RATIO) -> Column:
    """Return whether an order is Same Day and above the cost threshold, which requires director approval."""
    return is_same_day() & exceeds_cost_threshold(max_ratio)
