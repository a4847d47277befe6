"""Data quality rules for raw orders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.delivery import has_valid_dates, is_delivered


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive upper bounds for valid values. Larger values are treated as data entry errors."""

    max_weight_kg: float = 50_000.0
    max_cost: float = 1_000_000.0

    def violations(self) -> dict[str, Column]:
        """Map each of the six rules, in execution order, to a predicate matching the raw rows that violate it.

        Rows dropped by the first rule are excluded from the other rules, and the cost outlier check uses the
        absolute value.
        """
        dates_valid = has_valid_dates()
        cost = F.col("freight_cost")
        return {
            "delivered_before_order": ~dates_valid,
            "missing_segment": dates_valid & F.isnull("customer_segment"),
            "extreme_weight": dates_valid & (F.col("weight_kg") > self.max_weight_kg),
            "negative_cost": dates_valid & (cost < 0),
            "extreme_cost": dates_valid & (F.abs(cost) > self.max_cost),
            "missing_cost": dates_valid & cost.isNull(),
        }

    def has_usable_bill(self) -> Column:
        """Check that the cost is usable for fitting: non-null, nonzero and at most `max_cost` in absolute value."""
        return (F.abs("freight_cost") > 0) & (F.abs("freight_cost") <= self.max_cost)

    def has_usable_weight(self) -> Column:
        """Check that the weight is usable for fitting: positive and at most `max_weight_kg`."""
        return (F.col("weight_kg") > 0) & (F.col("weight_kg") <= self.max_weight_kg)


DEFAULT_RULES = CleaningRules()


def drop_chrono_violations(orders: DataFrame) -> DataFrame:
    """Drop orders delivered before their order date. In-transit orders are kept."""
    return orders.filter(has_valid_dates())


def delivered_only(orders: DataFrame) -> DataFrame:
    """Filter to completed deliveries. The same orders are selected before and after cleaning."""
    return orders.filter(is_delivered())
