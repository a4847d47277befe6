"""Predict transit time as the promised days plus the median delay of the most similar historical orders.

The median minimises absolute error. Delays are whole days, so exact medians can all be computed from one
small frequency table.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.delivery import delay_days
from haulsight.functions.names import plain_name
from haulsight.models.features import promised_days, without_outcomes
from haulsight.operators.joins import Lookup
from haulsight.pricing.distances import with_distance
from haulsight.quality.rules import delivered_only
from haulsight.runtime import checkpoint, run_concurrently
from haulsight.schemas import LANE

DISTANCE_BAND_KM = 400
# Grouping keys, from most to least specific. The first level with enough orders is used.
GROUPING_LEVELS = (
    ("mode", *LANE),
    ("mode", "distance_band"),
    ("mode",),
    ("promised_days",),
)
MIN_ORDERS = 40


def _with_features(orders: DataFrame, lane_distances: DataFrame) -> DataFrame:
    return with_distance(orders, lane_distances).withColumns(
        {
            "mode": plain_name("shipping_mode"),
            "distance_band": F.when(
                F.col("source") != "default",
                F.floor(F.col("distance_km") / DISTANCE_BAND_KM),
            ),
            "promised_days": promised_days(),
        }
    )


@dataclass(frozen=True)
class TransitTimeModel:
    """Median delay lookups, one per level in `GROUPING_LEVELS`."""

    medians: list[Lookup]

    @classmethod
    def fit(
        cls, orders: DataFrame, lane_distances: DataFrame, min_orders: int = MIN_ORDERS
    ) -> "TransitTimeModel":
        """Fit on deduplicated delivered `orders`."""
        keys = dict.fromkeys(
            key for level_keys in GROUPING_LEVELS for key in level_keys
        )
        delay_counts = checkpoint(
            _with_features(delivered_only(orders), lane_distances)
            .groupBy(*keys, delay_days().alias("delay"))
            .agg(F.count_distinct("order_id").alias("orders"))
        )

        def fit_level(level: int) -> Lookup:
            median = F.when(
                F.sum("orders") >= min_orders,
                F.percentile("delay", 0.5, F.col("orders")),
            )
            group_medians = delay_counts.groupBy(*GROUPING_LEVELS[level]).agg(
                median.alias(f"delay_{level}")
            )
            return Lookup(
                group_medians.dropna(subset=f"delay_{level}"), GROUPING_LEVELS[level]
            )

        return cls(
            run_concurrently(
                orders.sparkSession,
                (partial(fit_level, n) for n in range(len(GROUPING_LEVELS))),
            )
        )

    def predict(self, orders: DataFrame, lane_distances: DataFrame) -> DataFrame:
        """Return each distinct order with `order_date` and `predicted_days`. Unmatched orders use their promised days."""
        features = _with_features(without_outcomes(orders), lane_distances)
        for median_lookup in self.medians:
            features = median_lookup.join(features)
        delay = F.coalesce(
            *(f"delay_{level}" for level in range(len(self.medians))), F.lit(0.0)
        )
        predicted_days = F.greatest(F.col("promised_days") + delay, F.lit(0.0))
        return features.select(
            "order_id", "order_date", predicted_days.alias("predicted_days")
        ).distinct()
