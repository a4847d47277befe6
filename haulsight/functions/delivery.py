"""Delivery status definitions and grading of on-time rates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulsight.functions.numbers import percentage


def is_in_transit() -> Column:
    """Return whether the delivery date is null. This null is meaningful and is never imputed."""
    return F.isnull("actual_delivery_date")


def is_delivered() -> Column:
    """Return whether a delivery is recorded on or after the order date."""
    return F.col("actual_delivery_date") >= F.col("order_date")


def has_valid_dates() -> Column:
    """Return false if the delivery date precedes the order date, and true otherwise (never null)."""
    return is_in_transit() | F.coalesce(is_delivered(), F.lit(True))


def is_on_time() -> Column:
    """Return whether the order was delivered on or before the promised date, or null if in transit."""
    return F.col("actual_delivery_date") <= F.col("promised_delivery_date")


def is_late() -> Column:
    """Return whether the order was delivered after the promised date, or null if in transit."""
    return ~is_on_time()


def delay_days() -> Column:
    """Return the days from promised to actual delivery (negative if early), or null if in transit."""
    return F.datediff("actual_delivery_date", "promised_delivery_date")


def transit_days() -> Column:
    """Return the days from order to delivery, or null if in transit."""
    return F.datediff("actual_delivery_date", "order_date")


def delivery_status() -> Column:
    """Return `On-Time` or `Late`, or null if in transit."""
    return F.when(is_on_time(), "On-Time").when(is_late(), "Late")


def on_time_counts() -> list[Column]:
    """Return the `total_orders` and `on_time_orders` aggregates for groups of delivered orders."""
    return [
        F.count("*").alias("total_orders"),
        F.count_if(is_on_time()).alias("on_time_orders"),
    ]


def on_time_percentage() -> Column:
    """Compute the unrounded on-time percentage from the `on_time_counts` columns."""
    return percentage("on_time_orders", "total_orders")


@dataclass(frozen=True)
class ServiceTargets:
    """Contractual on-time thresholds in whole percent. Comparisons use integer counts, so they are exact."""

    target: int = 85
    warning: int = 80

    def is_met(self) -> Column:
        return F.col("on_time_orders") * 100 > F.col("total_orders") * self.target

    def is_warning(self) -> Column:
        return F.col("on_time_orders") * 100 < F.col("total_orders") * self.warning

    def grade(self) -> Column:
        """Return `on_target`, `warning`, or `below_target` for rates between the two thresholds, inclusive."""
        return (
            F.when(self.is_met(), "on_target")
            .when(self.is_warning(), "warning")
            .otherwise("below_target")
        )


CONTRACT_TARGETS = ServiceTargets()
