"""Lane distance lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.records import make_struct
from haulsight.operators.joins import lookup
from haulsight.schemas import LANE

SAME_REGION_KM = 50
DEFAULT_KM = 1000


def bidirectional_distances(lane_distances: DataFrame) -> DataFrame:
    """Expand each lane to both directions, with a `source` of `listed` (takes precedence) or `reversed`."""
    origin, destination = map(F.col, LANE)
    directions = F.array(
        make_struct(
            origin_region=origin, destination_region=destination, is_listed=True
        ),
        make_struct(
            origin_region=destination, destination_region=origin, is_listed=False
        ),
    )
    return (
        lane_distances.select(F.inline(directions), "distance_km")
        .groupBy(*LANE)
        .agg(
            F.max_by("distance_km", "is_listed").alias("distance_km"),
            F.when(F.bool_or("is_listed"), "listed")
            .otherwise("reversed")
            .alias("source"),
        )
    )


def with_distance(
    df: DataFrame,
    lane_distances: DataFrame,
    same_region_km: int = SAME_REGION_KM,
    default_km: int = DEFAULT_KM,
) -> DataFrame:
    """Set `distance_km` and its `source` from the first match of `same_region`, `listed`, `reversed` or `default`."""
    is_same_region = F.col("origin_region") == F.col("destination_region")
    return lookup(
        df.drop("distance_km", "source"), bidirectional_distances(lane_distances), LANE
    ).withColumns(
        {
            "distance_km": F.coalesce(
                F.when(is_same_region, same_region_km), "distance_km", F.lit(default_km)
            ),
            "source": F.coalesce(
                F.when(is_same_region, "same_region"), "source", F.lit("default")
            ),
        }
    )


def count_orders_by_lane(orders: DataFrame) -> DataFrame:
    """Count the orders for each origin-destination pair as `total_orders`."""
    return orders.groupBy(*LANE).agg(F.count("*").alias("total_orders"))
