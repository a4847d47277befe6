"""Calculate shipment prices from rate cards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import SAME_DAY, is_same_day
from haulsight.functions.numbers import clamp
from haulsight.operators.columns import project_columns
from haulsight.operators.joins import lookup
from haulsight.pricing.distances import with_distance

# Lower and upper bounds on a Same Day price, as fractions of the order value.
MIN_VALUE_SHARE = 0.18
MAX_VALUE_SHARE = 0.82


def line_haul_cost() -> Column:
    """Compute the default tariff: distance times a per-kilometre rate that increases with weight."""
    return F.col("distance_km") * (
        F.col("base_rate") + F.col("weight_kg") * F.col("weight_rate")
    )


def same_day_cost() -> Column:
    """Compute the Same Day tariff: a surcharge plus separate distance and weight charges."""
    return (
        F.coalesce("surcharge", F.lit(0.0))
        + F.col("distance_km") * F.col("base_rate")
        + F.col("weight_kg") * F.col("weight_rate")
    )


def clamp_cost_to_value(
    cost: Column,
    modes: Sequence[str] = (SAME_DAY,),
    min_share: float = MIN_VALUE_SHARE,
    max_share: float = MAX_VALUE_SHARE,
) -> Column:
    """Clamp `cost` for the given modes between `min_share` and `max_share` of the order value, unless that is null."""
    value = F.col("order_value")
    return F.when(
        F.col("shipping_mode").isin(*modes),
        clamp(cost, value * min_share, value * max_share),
    ).otherwise(cost)


def with_price(
    df: DataFrame, lane_distances: DataFrame, rate_cards: DataFrame
) -> DataFrame:
    """Add `distance_km`, the rate card's `rated_cost`, and the `price` after Same Day limits are applied.

    Both amounts are unrounded, and are null if the weight is missing or the mode has no rate card.
    """
    with_rates = lookup(
        with_distance(df, lane_distances), rate_cards, ["shipping_mode"]
    )
    with_rated_cost = project_columns(
        with_rates,
        add={
            "rated_cost": F.when(is_same_day(), same_day_cost()).otherwise(
                line_haul_cost()
            )
        },
        drop=["source", "base_rate", "weight_rate", "surcharge"],
    )
    return with_rated_cost.withColumn("price", clamp_cost_to_value(F.col("rated_cost")))
