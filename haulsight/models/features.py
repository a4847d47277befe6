"""Features available at booking time and the time-based train/test split."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Models are trained on the first three quarters of the review year and evaluated on the fourth.
TRAINING_CUTOFF = date(2026, 4, 1)


def placed_before(cutoff: date) -> Column:
    """Return whether an order was placed before `cutoff` and so falls in the training period."""
    return F.col("order_date") < cutoff


def promised_days() -> Column:
    """Return the number of days from the order date to the promised delivery date."""
    return F.datediff("promised_delivery_date", "order_date")


def without_outcomes(orders: DataFrame) -> DataFrame:
    """Drop the actual delivery date and freight cost to prevent target leakage during scoring."""
    return orders.drop("actual_delivery_date", "freight_cost")
