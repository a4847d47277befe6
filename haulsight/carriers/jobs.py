"""Carrier management jobs. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.carriers import allocation, comparison, lane_adjustment, scorecard
from haulsight.quality.cleaning import clean_orders
from haulsight.runtime import checkpoint
from haulsight.sources import tables


def otd_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade monthly on-time rates per carrier and lane against the 85% target and the 80% warning threshold."""
    return scorecard.otd_scorecard(tables.raw_shipments(spark, data_dir))


def contract_warning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier-lane pairs below the warning threshold for two or more consecutive months."""
    return scorecard.warning_streaks(tables.raw_shipments(spark, data_dir))


def carrier_renewal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize annual performance in one row per carrier, for contract renewal decisions."""
    return scorecard.renewal_scorecard(
        clean_orders(tables.raw_shipments(spark, data_dir), ["freight_cost"])
    )


def achievable_sla_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest SLA that meets the on-time target per lane and mode, for renegotiating service levels."""
    return scorecard.achievable_sla_days(
        tables.raw_shipments(spark, data_dir), tables.service_levels(spark, data_dir)
    )


def otd_gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each carrier's on-time rate and the best rate."""
    return comparison.gap_to_leader(tables.raw_shipments(spark, data_dir))


def carrier_lane_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier with the lane's overall on-time rate to distinguish poor carriers from difficult lanes."""
    return comparison.carrier_lane_otd(tables.raw_shipments(spark, data_dir))


def carrier_lane_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers that underperform the others on a lane by a statistically significant margin."""
    return comparison.carrier_lane_anomalies(tables.raw_shipments(spark, data_dir))


def late_order_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carrier-lane pairs by late deliveries to show which few account for most of them."""
    return comparison.late_order_pareto(tables.raw_shipments(spark, data_dir))


def lane_volume_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lane's on-time gain from moving half of its failing carrier's orders to its best carrier."""
    return comparison.lane_volume_diversion(tables.raw_shipments(spark, data_dir))


def lane_adjusted_carrier_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's on-time rate, adjusted for lane difficulty."""
    return lane_adjustment.lane_adjusted_otd(tables.raw_shipments(spark, data_dir))


def carrier_allocation_plan(
    spark: SparkSession,
    data_dir: str,
    headroom: float = 0.2,
    committed: bool = False,
    kept_share: float = 0.0,
) -> DataFrame:
    """Reallocate each lane's volume to balance on-time performance against cost, within carrier capacity.

    Capacity is current volume increased by the fraction `headroom`, or the committed blocks if `committed` is set.
    Every carrier retains at least `kept_share` of its orders on each of its lanes.
    """
    distances = tables.lane_distances(spark, data_dir)
    rate_cards = tables.rate_cards(spark, data_dir)
    options = checkpoint(
        allocation.carrier_options(
            tables.raw_shipments(spark, data_dir), distances, rate_cards
        )
    )
    if committed:
        capacities = allocation.committed_capacity(
            options, tables.carrier_capacity(spark, data_dir)
        )
    else:
        capacities = allocation.capacity_with_headroom(options, headroom)
    return allocation.allocate(
        options, capacities, allocation.AllocationTerms(kept_share=kept_share)
    )
