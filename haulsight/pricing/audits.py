"""Audit promised delivery dates and freight bills against service levels and rate cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import is_same_day
from haulsight.functions.delivery import is_on_time
from haulsight.functions.numbers import percentage
from haulsight.operators.joins import lookup
from haulsight.pricing.bookings import with_promise_date
from haulsight.pricing.distances import with_distance
from haulsight.pricing.tariff import with_price
from haulsight.quality.rules import DEFAULT_RULES, CleaningRules, drop_chrono_violations
from haulsight.schemas import LANE, MODE_CARRIER


def promise_date_audit(orders: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Return orders whose promised date differs from their mode's SLA date, with an on-time flag for each date."""
    with_sla_date = with_promise_date(
        drop_chrono_violations(orders), service_levels, "standard_date"
    )
    return (
        with_sla_date.filter(
            ~F.col("promised_delivery_date").eqNullSafe(F.col("standard_date"))
        )
        .select(
            "order_id",
            "shipping_mode",
            "standard_date",
            F.datediff("promised_delivery_date", "standard_date").alias("extra_days"),
            is_on_time().alias("on_time_as_promised"),
            (F.col("actual_delivery_date") <= F.col("standard_date")).alias(
                "on_time_by_standard"
            ),
        )
        .distinct()
    )


def freight_bill_audit(
    raw: DataFrame,
    lane_distances: DataFrame,
    rate_cards: DataFrame,
    tolerance_pct: float = 10.0,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return orders whose billed cost deviates from the rate card by more than `tolerance_pct`.

    Takes raw orders because a dispute needs the actual cost and weight, not imputed values. Deduplication
    runs last so that only the flagged orders are shuffled.
    """
    billed_cost = F.abs("freight_cost")
    expected_cost = F.col("price")
    valid_orders = drop_chrono_violations(raw).filter(
        (billed_cost <= rules.max_cost) & (F.col("weight_kg") <= rules.max_weight_kg)
    )
    return (
        with_price(valid_orders, lane_distances, rate_cards)
        .filter(expected_cost > 0)
        .select(
            "order_id",
            "carrier",
            "shipping_mode",
            billed_cost.alias("billed_cost"),
            expected_cost.alias("expected_cost"),
            percentage(billed_cost - expected_cost, expected_cost).alias(
                "deviation_pct"
            ),
        )
        .filter(F.abs("deviation_pct") > tolerance_pct)
        .distinct()
    )


def fit_carrier_rates(
    raw: DataFrame,
    lane_distances: DataFrame,
    rate_cards: DataFrame,
    min_orders: int = 30,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit base and weight rates to the bills of each mode and carrier, and return them with the rate card's rates.

    Line-haul cost is `base * km + weight_rate * kg * km`, so each group's least-squares fit needs only five
    sums, which are aggregated on the map side. Same Day uses a different tariff and is excluded.
    """
    cost = F.abs("freight_cost")
    weight = F.col("weight_kg")
    bills = (
        drop_chrono_violations(raw)
        .filter(
            F.isnotnull("carrier")
            & ~is_same_day()
            & rules.has_usable_bill()
            & rules.has_usable_weight()
        )
        .select("order_id", *MODE_CARRIER, *LANE, "weight_kg", "freight_cost")
    )
    km = F.col("distance_km").cast("double")
    kgkm = km * weight
    sum_km_sq = F.sum(km * km)
    sum_km_kgkm = F.sum(km * kgkm)
    sum_kgkm_sq = F.sum(kgkm * kgkm)
    sum_km_cost = F.sum(km * cost)
    sum_kgkm_cost = F.sum(kgkm * cost)
    determinant = sum_km_sq * sum_kgkm_sq - sum_km_kgkm * sum_km_kgkm
    fitted_rates = (
        with_distance(bills, lane_distances)
        .drop(*LANE, "source")
        .distinct()
        .groupBy(*MODE_CARRIER)
        .agg(
            F.count("*").alias("total_orders"),
            F.try_divide(
                sum_km_cost * sum_kgkm_sq - sum_kgkm_cost * sum_km_kgkm, determinant
            ).alias("fitted_base_rate"),
            F.try_divide(
                sum_kgkm_cost * sum_km_sq - sum_km_cost * sum_km_kgkm, determinant
            ).alias("fitted_weight_rate"),
            (F.min(weight) < F.max(weight)).alias("weights_differ"),
        )
        .filter((F.col("total_orders") >= min_orders) & F.col("weights_differ"))
        .drop("weights_differ")
    )
    card_rates = rate_cards.select(
        "shipping_mode",
        F.col("base_rate").alias("card_base_rate"),
        F.col("weight_rate").alias("card_weight_rate"),
    )
    return lookup(fitted_rates, card_rates, ["shipping_mode"])
