"""Cluster lanes by delivery performance using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.delivery import delay_days, is_on_time, transit_days
from haulsight.functions.logic import all_not_null
from haulsight.quality.rules import delivered_only
from haulsight.runtime import checkpoint_and_measure, run_concurrently
from haulsight.schemas import LANE

FEATURES = ("on_time_share", "avg_delay_days", "delay_stddev", "avg_transit_days")
# K-means typically converges in about 20 iterations. Reaching this limit raises an error.
MAX_PASSES = 10_000


def lane_profiles(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Compute `FEATURES` for each lane with non-null regions and at least `min_orders` deliveries."""
    aggregations = (
        F.avg(is_on_time().cast("int")),
        F.avg(delay_days()),
        F.stddev_pop(delay_days()),
        F.avg(transit_days()),
    )
    return (
        delivered_only(orders)
        .filter(all_not_null(*LANE))
        .groupBy(*LANE)
        .agg(
            F.count("*").alias("orders"),
            *(expr.alias(name) for name, expr in zip(FEATURES, aggregations)),
        )
        .filter(F.col("orders") >= min_orders)
        .drop("orders")
    )


def cluster_lanes(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Add a `cluster_id` from the lowest-cost of several k-means runs on the standardised features.

    Clusters are numbered by descending on-time share, so the ids keep their meaning across runs.
    """
    stat_exprs = {
        name: F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread"))
        for name in FEATURES
    }
    profiles, stats = checkpoint_and_measure(profiles, **stat_exprs)
    # A standard deviation this small is only floating-point noise in a constant feature.
    scales = {
        name: 1 / stddev if (stddev or 0) > 1e-9 else 0.0
        for name, (_, stddev) in stats.items()
    }
    if not any(scales.values()):
        return profiles.withColumn("cluster_id", F.lit(0))

    z_scores = ((F.col(name) - stats[name]["mean"]) * scales[name] for name in FEATURES)
    points = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=MAX_PASSES, tol=0.01)
        for seed in range(num_restarts)
    )
    models = run_concurrently(
        profiles.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_PASSES:
        raise ArithmeticError(
            f"the lane clusters did not settle in {MAX_PASSES} passes"
        )

    on_time_scores = [
        centroid[FEATURES.index("on_time_share")]
        for centroid in best_model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(on_time_scores)), key=lambda cluster: -on_time_scores[cluster]
    )
    cluster_id = (
        F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    ).cast("int")
    return best_model.transform(points).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )
