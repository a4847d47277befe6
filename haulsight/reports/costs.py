"""Reports on freight cost relative to order value, weight and distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.costs import (
    MAX_COST_RATIO,
    SAME_DAY,
    STANDARD,
    cost_ratio_pct,
    needs_sign_off,
)
from haulsight.functions.dates import month_label
from haulsight.operators.joins import lookup
from haulsight.pricing.distances import with_distance
from haulsight.pricing.tariff import line_haul_cost
from haulsight.schemas import MODE_CARRIER


def cost_by_mode(orders: DataFrame) -> DataFrame:
    """Compute the mean cost ratio, freight cost and order value at the `mode` and `mode_segment` levels.

    Mode totals are rolled up from segment totals, so each order is aggregated only once.
    """
    group_keys = ["shipping_mode", "customer_segment"]
    measures = {
        "avg_freight_cost_pct": cost_ratio_pct(),
        "avg_freight_cost_inr": F.col("freight_cost"),
        "avg_order_value_inr": F.col("order_value"),
    }
    segment_totals = orders.groupBy(*group_keys).agg(
        F.count("*").alias("orders"),
        *(F.sum(expr).alias(f"{name}_sum") for name, expr in measures.items()),
        *(F.count(expr).alias(f"{name}_count") for name, expr in measures.items()),
    )
    rollup = segment_totals.groupingSets([group_keys[:1], group_keys], *group_keys).agg(
        F.when(F.grouping("customer_segment") == 1, "mode")
        .otherwise("mode_segment")
        .alias("level"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ),
        F.sum("orders").alias("total_orders"),
    )
    return rollup.select("level", *group_keys, *measures, "total_orders")


def same_day_guardrail(
    orders: DataFrame, max_cost_ratio: float = MAX_COST_RATIO
) -> DataFrame:
    """Return Same Day orders whose cost-to-value ratio exceeds `max_cost_ratio`."""
    return orders.filter(needs_sign_off(max_cost_ratio)).select(
        "order_id",
        "carrier",
        "customer_segment",
        "order_value",
        "freight_cost",
        cost_ratio_pct().alias("cost_ratio_pct"),
    )


def same_day_downgrade_savings(
    orders: DataFrame, lane_distances: DataFrame, rate_cards: DataFrame
) -> DataFrame:
    """Estimate savings per segment and month from repricing Same Day orders that need sign-off at Standard rates."""
    over_limit_orders = orders.filter(needs_sign_off() & F.isnotnull("weight_kg"))
    downgraded_orders = with_distance(over_limit_orders, lane_distances).replace(
        SAME_DAY, STANDARD, "shipping_mode"
    )
    return (
        lookup(downgraded_orders, rate_cards, ["shipping_mode"])
        .groupBy("customer_segment", month_label().alias("order_month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("freight_cost").alias("same_day_cost"),
            F.sum(line_haul_cost()).alias("standard_cost"),
        )
        .withColumn("savings", F.col("same_day_cost") - F.col("standard_cost"))
    )


def cost_per_tonne_km(orders: DataFrame, lane_distances: DataFrame) -> DataFrame:
    """Compute cost per tonne-kilometre by mode and carrier, and its ratio to the mode-wide rate (`price_index`)."""
    billed_orders = orders.filter(
        F.isnotnull("freight_cost") & (F.col("weight_kg") > 0)
    )
    mode_window = Window.partitionBy("shipping_mode")
    unit_cost = F.try_divide("total_cost", "tonne_km")
    mode_unit_cost = F.try_divide(
        F.sum("total_cost").over(mode_window), F.sum("tonne_km").over(mode_window)
    )
    return (
        with_distance(billed_orders, lane_distances)
        .groupBy(*MODE_CARRIER)
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("freight_cost").alias("total_cost"),
            F.sum(F.col("distance_km") * F.col("weight_kg") / 1000).alias("tonne_km"),
        )
        .withColumns(
            {
                "cost_per_tonne_km": unit_cost,
                "price_index": F.try_divide(unit_cost, mode_unit_cost),
            }
        )
    )
