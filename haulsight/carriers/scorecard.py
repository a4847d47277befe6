"""Scorecards and reports based on the contract KPI: the monthly on-time rate per carrier and lane."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.dates import month_index, month_label, month_start
from haulsight.functions.delivery import (
    CONTRACT_TARGETS,
    ServiceTargets,
    is_in_transit,
    is_on_time,
    on_time_counts,
    on_time_percentage,
    transit_days,
)
from haulsight.functions.numbers import percentage, round2
from haulsight.operators.joins import lookup
from haulsight.operators.ordering import with_rank
from haulsight.quality.rules import delivered_only
from haulsight.schemas import CARRIER_LANE, LANE

SCORECARD_KEYS = ("order_month", *CARRIER_LANE)


def _monthly_counts(orders: DataFrame) -> DataFrame:
    return (
        delivered_only(orders)
        .groupBy(month_start().alias("month"), *CARRIER_LANE)
        .agg(*on_time_counts())
    )


def build_scorecard(
    counts: DataFrame, targets: ServiceTargets = CONTRACT_TARGETS
) -> DataFrame:
    """Build scorecard rows from `total_orders` and `on_time_orders` per month, carrier and lane."""
    return counts.select(
        *SCORECARD_KEYS,
        "total_orders",
        "on_time_orders",
        round2(on_time_percentage()).alias("on_time_percentage"),
        targets.grade().alias("status"),
    )


def otd_scorecard(
    orders: DataFrame, targets: ServiceTargets = CONTRACT_TARGETS
) -> DataFrame:
    """Compute and grade the on-time rate for each order month, carrier and lane with deliveries."""
    return build_scorecard(
        _monthly_counts(orders).withColumn("order_month", month_label("month")), targets
    )


def warning_streaks(
    orders: DataFrame, min_months: int = 2, targets: ServiceTargets = CONTRACT_TARGETS
) -> DataFrame:
    """Find monthly streaks below the warning threshold per carrier and lane. A month without deliveries ends one."""
    # Gaps and islands: month index minus row number is constant across consecutive months, so it identifies a streak.
    streak_id = month_index("month") - F.row_number().over(
        Window.partitionBy(*CARRIER_LANE).orderBy("month")
    )
    return (
        _monthly_counts(orders)
        .filter(targets.is_warning())
        .withColumn("run", streak_id)
        .groupBy(*CARRIER_LANE, "run")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.count("*").alias("months"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("on_time_orders").alias("on_time_orders"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def renewal_scorecard(
    cleaned_orders: DataFrame, targets: ServiceTargets = CONTRACT_TARGETS
) -> DataFrame:
    """Return one row per carrier with volume, spend, on-time rate and rank, and lane counts by target status."""
    lanes = cleaned_orders.groupBy(*CARRIER_LANE).agg(
        F.count("actual_delivery_date").alias("total_orders"),
        F.count_if(is_on_time()).alias("on_time_orders"),
        F.count_if(is_in_transit()).alias("in_transit"),
        F.sum("freight_cost").alias("spend"),
    )
    lane_conditions = {
        "lanes_served": F.col("total_orders") > 0,
        "lanes_on_target": targets.is_met(),
        "lanes_in_warning": targets.is_warning(),
    }
    carriers = lanes.groupBy("carrier").agg(
        (F.sum("total_orders") + F.sum("in_transit")).alias("total_orders"),
        F.sum("in_transit").alias("in_transit"),
        F.sum("spend").alias("total_spend"),
        percentage(F.sum("on_time_orders"), F.sum("total_orders")).alias(
            "on_time_percentage"
        ),
        *(
            F.count_if(condition).alias(name)
            for name, condition in lane_conditions.items()
        ),
    )
    return with_rank(carriers, "on_time_percentage", "otd_rank").select(
        "carrier",
        "total_orders",
        "in_transit",
        "total_spend",
        "on_time_percentage",
        "otd_rank",
        *lane_conditions,
    )


def achievable_sla_days(
    orders: DataFrame,
    service_levels: DataFrame,
    targets: ServiceTargets = CONTRACT_TARGETS,
) -> DataFrame:
    """Return the shortest SLA that would have met the target per mode and lane, alongside the current SLA."""
    keys = ["shipping_mode", *LANE]
    histogram = (
        delivered_only(orders).groupBy(*keys, transit_days().alias("days")).count()
    )
    running_window = Window.partitionBy(*keys).orderBy("days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_slas = histogram.withColumns(
        {
            "on_time_orders": F.sum("count").over(running_window),
            "total_orders": F.sum("count").over(full_window),
        }
    )
    shortest = (
        candidate_slas.filter(targets.is_met())
        .groupBy(*keys, "total_orders")
        .agg(F.min("days").alias("days"))
    )
    return lookup(shortest, service_levels, ["shipping_mode"]).select(
        *keys,
        "total_orders",
        F.col("days").alias("achievable_days"),
        "sla_days",
        (F.col("days") - F.col("sla_days")).alias("shortfall_days"),
    )
