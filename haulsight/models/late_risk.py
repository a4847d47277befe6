"""Predict the probability of late delivery with logistic regression on features available at booking time.

Feature hashing keeps the model size fixed regardless of the number of carriers and lanes, and unseen
categories have no effect. Orders with identical features are pre-aggregated, so training iterates over
count-weighted rows instead of individual orders.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.delivery import is_late
from haulsight.functions.names import plain_name
from haulsight.models.features import without_outcomes
from haulsight.pricing.distances import with_distance
from haulsight.quality.rules import DEFAULT_RULES, delivered_only
from haulsight.runtime import checkpoint_and_measure
from haulsight.schemas import CARRIER_LANE

HASHED_FEATURES = 2**16
# Ridge penalty on each coefficient. A category needs about 50 orders to reach half of its observed effect.
L2_PENALTY = 8.0
# Training typically converges in 100 to 200 iterations. Reaching this limit raises an error.
MAX_PASSES = 10_000
TYPICAL_WEIGHT_KG = 2_000

_FEATURE_KEYS = ("shipping_mode", *CARRIER_LANE, "weekday", "weight_doublings")


def _with_feature_keys(orders: DataFrame) -> DataFrame:
    """Add the derived columns of `_FEATURE_KEYS`, the keys that determine an order's feature vector."""
    weight_bucket = F.rint(F.log2(F.col("weight_kg") / TYPICAL_WEIGHT_KG))
    return orders.withColumns(
        {
            "weekday": F.weekday("order_date"),
            "weight_doublings": F.when(
                DEFAULT_RULES.has_usable_weight(), weight_bucket
            ),
        }
    )


def _with_features(samples: DataFrame, lane_distances: DataFrame) -> DataFrame:
    carrier, origin, destination = map(plain_name, CARRIER_LANE)
    features = {
        "by_carrier": carrier,
        "by_mode": plain_name("shipping_mode"),
        "by_origin": origin,
        "by_destination": destination,
        "by_lane": F.concat_ws("|", origin, destination),
        "by_carrier_lane": F.concat_ws("|", carrier, origin, destination),
        "by_weekday": F.col("weekday").cast("string"),
        "per_doubling": F.col("weight_doublings"),
        "per_thousand_km": F.col("distance_km") / 1000,
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(
        with_distance(samples, lane_distances).withColumns(features)
    )


@dataclass(frozen=True)
class LateRiskModel:
    """A fitted, persisted model for scoring current orders and future bookings."""

    regression: LogisticRegressionModel

    @classmethod
    def train(
        cls, orders: DataFrame, lane_distances: DataFrame, path: str
    ) -> "LateRiskModel":
        """Train on deduplicated delivered `orders` and overwrite the model saved at `path`.

        Returns the reloaded model, which omits the training summary that cannot be serialized to tasks.
        """
        samples, metrics = checkpoint_and_measure(
            _with_feature_keys(delivered_only(orders))
            .groupBy(*_FEATURE_KEYS, is_late().cast("double").alias("label"))
            .agg(F.count_distinct("order_id").alias("orders")),
            orders=F.sum("orders"),
        )
        # Laplace smoothing: one blank sample per class keeps the fit defined when the training data lacks a class.
        prior = orders.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS orders"
        )
        estimator = LogisticRegression(
            weightCol="orders",
            regParam=L2_PENALTY / (metrics["orders"] or 1),
            standardization=False,
            maxIter=MAX_PASSES,
        )
        model = estimator.fit(
            _with_features(
                samples.unionByName(prior, allowMissingColumns=True), lane_distances
            )
        )
        if model.summary.totalIterations >= MAX_PASSES:
            raise ArithmeticError(
                f"the model of lateness did not converge in {MAX_PASSES} passes"
            )
        model.write().overwrite().save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "LateRiskModel":
        """Load the model that `train` saved at `path`."""
        return cls(LogisticRegressionModel.load(path))

    def predict(self, orders: DataFrame, lane_distances: DataFrame) -> DataFrame:
        """Return each distinct order with its `carrier` and `late_probability`."""
        samples = (
            _with_feature_keys(without_outcomes(orders))
            .select("order_id", *_FEATURE_KEYS)
            .distinct()
        )
        scored = self.regression.transform(_with_features(samples, lane_distances))
        return scored.select(
            "order_id",
            "carrier",
            vector_to_array("probability")[1].alias("late_probability"),
        )
