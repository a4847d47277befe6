"""Routing jobs. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.network import routes
from haulsight.sources import tables


def shortest_road_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest road distance for each lane in use, to fill missing distances and detect listed detours."""
    return routes.shortest_road_distances(
        tables.raw_shipments(spark, data_dir), tables.lane_distances(spark, data_dir)
    )


def fastest_relay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest sequence of Express legs for each lane's urgent freight, based on observed transit times."""
    return routes.fastest_relay_routes(tables.raw_shipments(spark, data_dir))
