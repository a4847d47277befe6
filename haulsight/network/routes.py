"""Shortest multi-leg routes for each lane. Accepts raw orders; duplicates are counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import EXPRESS
from haulsight.functions.delivery import transit_days
from haulsight.operators.paths import shortest_paths
from haulsight.pricing.distances import count_orders_by_lane, bidirectional_distances
from haulsight.quality.rules import delivered_only
from haulsight.runtime import checkpoint
from haulsight.schemas import LANE


def _is_inter_region() -> Column:
    return F.col("origin_region") != F.col("destination_region")


def _with_shortest_path(
    lanes: DataFrame, legs: DataFrame, weight: Column, with_route: bool = False
) -> DataFrame:
    """Left join the `shortest_paths` over `legs` to `lanes`. The path columns are null where no path exists."""
    sources = lanes.select(F.col("origin_region").alias("source")).distinct()
    paths = shortest_paths(
        sources,
        legs.select(*LANE, weight).toDF("node", "next_node", "step"),
        with_route,
    )
    return lanes.join(
        paths.withColumnsRenamed(dict(zip(("source", "node"), LANE))),
        list(LANE),
        "left",
    )


def shortest_road_distances(orders: DataFrame, lane_distances: DataFrame) -> DataFrame:
    """Return `direct_km` and the `shortest_km` through the road network for each inter-region lane with orders."""
    roads = bidirectional_distances(lane_distances.filter(F.col("distance_km") > 0))
    roads = roads.select(*LANE, F.col("distance_km").alias("direct_km"))
    lanes = checkpoint(
        count_orders_by_lane(orders.filter(_is_inter_region())).join(
            roads, list(LANE), "left"
        )
    )
    return _with_shortest_path(
        lanes, roads, F.col("direct_km").cast("long")
    ).withColumnRenamed("length", "shortest_km")


def fastest_relay_routes(
    orders: DataFrame, mode: str = EXPRESS, min_orders: int = 5
) -> DataFrame:
    """Return each inter-region lane's current mean transit time and its fastest `route` using shipping `mode`.

    A lane qualifies as a leg if it has at least `min_orders` deliveries in that mode, and is weighted by their
    mean transit time. Transfers are assumed to take no time.
    """
    days_in_mode = F.when(F.col("shipping_mode") == mode, transit_days())
    lanes = checkpoint(
        delivered_only(orders)
        .filter(_is_inter_region())
        .groupBy(*LANE)
        .agg(
            F.avg(transit_days()).alias("current_days"),
            F.when(F.count(days_in_mode) >= min_orders, F.avg(days_in_mode)).alias(
                "leg_days"
            ),
        )
    )
    routes = _with_shortest_path(
        lanes, lanes.filter(F.isnotnull("leg_days")), F.col("leg_days"), with_route=True
    )
    return routes.select(
        *LANE, "current_days", F.col("length").alias("best_days"), "route"
    )
