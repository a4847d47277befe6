"""Modelling jobs. Each reads its input tables from `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.logic import null_as_false
from haulsight.models import impact
from haulsight.models.features import TRAINING_CUTOFF, placed_before
from haulsight.models.freight_cost import FreightCostModel
from haulsight.models.lane_clusters import cluster_lanes, lane_profiles
from haulsight.models.late_risk import LateRiskModel
from haulsight.models.transit_time import TransitTimeModel
from haulsight.models.volume_forecast import forecast_daily_volume
from haulsight.quality import spellings
from haulsight.quality.cleaning import clean_orders
from haulsight.quality.rules import DEFAULT_RULES
from haulsight.runtime import resolve_output_dir
from haulsight.sources import tables


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the late-risk model, then predict the late probability of orders placed on or after `cutoff`."""
    orders = tables.raw_shipments(spark, data_dir)
    distances = tables.lane_distances(spark, data_dir)
    path = f"{resolve_output_dir(spark, output, 'late_delivery_risk')}/late_risk_model"
    model = LateRiskModel.train(orders.filter(placed_before(cutoff)), distances, path)
    return model.predict(orders.filter(~placed_before(cutoff)), distances)


def transit_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict transit days for orders placed on or after `cutoff`, training on earlier delivered orders."""
    orders = tables.raw_shipments(spark, data_dir)
    distances = tables.lane_distances(spark, data_dir)
    model = TransitTimeModel.fit(orders.filter(placed_before(cutoff)), distances)
    return model.predict(orders.filter(~placed_before(cutoff)), distances)


def freight_cost_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate freight cost for orders without a usable bill and for the holdout set placed on or after `cutoff`."""
    orders = tables.raw_shipments(spark, data_dir)
    distances = tables.lane_distances(spark, data_dir)
    model = FreightCostModel.fit(orders.filter(placed_before(cutoff)), distances)
    has_usable_bill = null_as_false(DEFAULT_RULES.has_usable_bill())
    orders_to_score = orders.filter(~(has_usable_bill & placed_before(cutoff)))
    reason = F.when(has_usable_bill, "held_out").otherwise("needs_estimate")
    return model.predict(
        orders_to_score.withColumn("reason", reason), distances, "reason"
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 1), days: int = 30
) -> DataFrame:
    """Forecast each carrier's daily order volume for the month ahead, for capacity planning."""
    return forecast_daily_volume(tables.raw_shipments(spark, data_dir), start, days)


def lane_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lanes into four clusters by delivery performance, so audits and SLAs can be set per cluster."""
    return cluster_lanes(lane_profiles(tables.raw_shipments(spark, data_dir)))


def sla_penalty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate late-delivery penalties per lane and quarter under each shipping mode's terms."""
    return impact.penalty_exposure(
        tables.raw_shipments(spark, data_dir), tables.penalty_terms(spark, data_dir)
    )


def margin_erosion_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of gross margin each segment spends on Same Day and Express, and how much is avoidable."""
    orders = clean_orders(tables.raw_shipments(spark, data_dir))
    return impact.margin_erosion(orders, tables.segment_margins(spark, data_dir))


def customer_churn_risk(
    spark: SparkSession, data_dir: str, inactive_months: int = 3
) -> DataFrame:
    """Estimate each segment's added risk of churn (no orders on a lane for `inactive_months`) after a late delivery."""
    orders = clean_orders(tables.raw_shipments(spark, data_dir), ["customer_segment"])
    # Standardise names first, or each misspelling would look like an account that orders once and churns.
    variants = spellings.name_variants(orders, impact.ACCOUNT_KEYS)
    return impact.churn_risk(
        spellings.standardize_names(orders, variants, impact.ACCOUNT_KEYS),
        inactive_months,
    )
