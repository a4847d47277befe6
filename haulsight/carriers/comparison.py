"""Carrier comparisons, overall and per lane. Raw orders are accepted and are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.delivery import (
    CONTRACT_TARGETS,
    ServiceTargets,
    delay_days,
    is_late,
    on_time_counts,
    on_time_percentage,
)
from haulsight.functions.logic import all_not_null
from haulsight.functions.numbers import percentage, round2
from haulsight.operators.ordering import scan_in_order
from haulsight.operators.selection import descending_metric_order
from haulsight.quality.rules import delivered_only
from haulsight.reports.standing import OTD_BY_CARRIER
from haulsight.runtime import checkpoint_and_measure
from haulsight.schemas import CARRIER_LANE, LANE


def gap_to_leader(orders: DataFrame) -> DataFrame:
    """Return the gap between each carrier's on-time rate and the best rate, in percentage points."""
    rates, metrics = checkpoint_and_measure(
        OTD_BY_CARRIER.rows(orders), best=F.max("on_time_percentage")
    )
    gap = round2(F.lit(metrics["best"]) - F.col("on_time_percentage"))
    return rates.select(
        "carrier", "total_orders", "on_time_percentage", gap.alias("gap_to_leader")
    )


def carrier_lane_otd(orders: DataFrame) -> DataFrame:
    """Compare each carrier's on-time rate with the lane's overall rate. A wide gap indicates a carrier problem."""
    lane_window = Window.partitionBy(*LANE)
    lane_rate = percentage(
        F.sum("on_time_orders").over(lane_window),
        F.sum("total_orders").over(lane_window),
    )
    return (
        delivered_only(orders)
        .groupBy(*CARRIER_LANE)
        .agg(*on_time_counts(), F.avg(delay_days()).alias("delay"))
        .select(
            *CARRIER_LANE,
            "total_orders",
            round2(on_time_percentage()).alias("on_time_percentage"),
            round2("delay").alias("avg_delay_days"),
            round2(lane_rate).alias("lane_on_time_percentage"),
            round2(on_time_percentage() - lane_rate).alias("gap_to_lane"),
        )
    )


def count_on_time_by_carrier_lane(orders: DataFrame) -> DataFrame:
    """Aggregate `on_time_counts` by carrier and lane, excluding deliveries with a null in any grouping key."""
    return (
        delivered_only(orders)
        .filter(all_not_null(*CARRIER_LANE))
        .groupBy(*CARRIER_LANE)
        .agg(*on_time_counts())
    )


def carrier_lane_anomalies(
    orders: DataFrame, min_score: float = 4.0, min_orders: int = 20
) -> DataFrame:
    """Find carriers that are late significantly more often than the rest of a lane, highest z-score first.

    `z_score` is the gap between the two rates in standard errors; both groups need `min_orders` deliveries. The
    default threshold is high to allow for multiple comparisons across thousands of pairs.
    """
    lane_window = Window.partitionBy(*LANE)
    carrier_orders = F.col("total_orders")
    lane_orders = F.sum("total_orders").over(lane_window)
    lane_on_time = F.sum("on_time_orders").over(lane_window)
    other_orders = F.col("other_orders")
    lane_rate = F.col("lane_rate")
    gap = F.col("others_percentage") - on_time_percentage()
    standard_error = F.sqrt(
        lane_rate
        * (100 - lane_rate)
        * (1 / carrier_orders + F.try_divide(F.lit(1), other_orders))
    )
    return (
        count_on_time_by_carrier_lane(orders)
        .withColumns(
            {
                "other_orders": lane_orders - carrier_orders,
                "others_percentage": percentage(
                    lane_on_time - F.col("on_time_orders"), lane_orders - carrier_orders
                ),
                "lane_rate": percentage(lane_on_time, lane_orders),
            }
        )
        .filter(F.least(carrier_orders, other_orders) >= min_orders)
        .select(
            *CARRIER_LANE,
            "total_orders",
            on_time_percentage().alias("on_time_percentage"),
            "others_percentage",
            (gap * carrier_orders / 100).alias("excess_late_orders"),
            F.try_divide(gap, standard_error).alias("z_score"),
        )
        .filter(F.col("z_score") >= min_score)
        .orderBy(*descending_metric_order("z_score", CARRIER_LANE))
    )


def lane_volume_diversion(
    orders: DataFrame,
    share: float = 0.5,
    min_orders: int = 5,
    targets: ServiceTargets = CONTRACT_TARGETS,
) -> DataFrame:
    """Estimate the on-time gain of moving a `share` of orders from a lane's worst carrier, if in warning, to its best."""

    def first_carrier_by(sort_key: Column) -> Column:
        carrier = F.struct(
            "carrier", "rate", "total_orders", targets.is_warning().alias("in_warning")
        )
        return F.min_by(carrier, F.struct(sort_key, -F.col("total_orders"), "carrier"))

    orders_moved = F.floor(F.col("worst.total_orders") * share)
    rate_gap = F.col("best.rate") - F.col("worst.rate")
    return (
        count_on_time_by_carrier_lane(orders)
        .filter(F.col("total_orders") >= min_orders)
        .withColumn("rate", on_time_percentage())
        .groupBy(*LANE)
        .agg(
            first_carrier_by(F.col("rate")).alias("worst"),
            first_carrier_by(-F.col("rate")).alias("best"),
        )
        .filter(F.col("worst.in_warning") & (rate_gap > 0))
        .select(
            *LANE,
            F.col("worst.carrier").alias("from_carrier"),
            F.col("best.carrier").alias("to_carrier"),
            F.col("worst.rate").alias("from_percentage"),
            F.col("best.rate").alias("to_percentage"),
            orders_moved.alias("orders_moved"),
            (orders_moved * rate_gap / 100).alias("on_time_gain"),
        )
    )


def late_order_pareto(orders: DataFrame) -> DataFrame:
    """Rank carrier-lane pairs by late deliveries, descending, with the cumulative percentage of the total."""
    pairs, metrics = checkpoint_and_measure(
        delivered_only(orders)
        .filter(is_late())
        .groupBy(*CARRIER_LANE)
        .agg(F.count("*").alias("late_orders"), F.sum(delay_days()).alias("late_days")),
        late=F.sum("late_orders"),
    )
    totals = {"position": F.lit(1), "late_so_far": F.col("late_orders")}
    ranked = scan_in_order(
        pairs, descending_metric_order("late_orders", CARRIER_LANE), totals=totals
    )
    return ranked.withColumn(
        "cumulative_pct", percentage("late_so_far", F.lit(metrics["late"]))
    ).drop("late_so_far")
