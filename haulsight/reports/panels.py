"""Datasets for the dashboard's box plot, scatter plot, heat map and stacked bar chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.costs import exceeds_cost_threshold, healthy_cost
from haulsight.functions.delivery import delay_days
from haulsight.functions.logic import all_not_null
from haulsight.operators.sampling import sample_n
from haulsight.operators.selection import reorder_categories
from haulsight.quality.rules import delivered_only
from haulsight.schemas import LANE

# Customer segments shown on the dashboard, in display order.
MAIN_SEGMENTS = ("Manufacturing", "Retail", "Automotive", "Pharma")
GRID_STRIPS = 64


def delay_counts(orders: DataFrame, *keys: str) -> DataFrame:
    """Count deliveries by `keys` and `delay`. Delays are whole days, so map-side aggregation reduces large groups."""
    return delivered_only(orders).groupBy(*keys, delay_days().alias("delay")).count()


def delay_box_stats(
    counts: DataFrame, group_key: str = "shipping_mode", iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles and whiskers within `iqr_multiplier` * IQR per non-null group of `delay_counts`."""
    delay = F.col("delay")
    q1 = F.col("q1")
    q3 = F.col("q3")
    non_null_counts = counts.filter(F.isnotnull(group_key))
    quartiles = F.percentile(delay, [0.25, 0.5, 0.75], F.col("count")).over(
        Window.partitionBy(group_key)
    )
    inlier_delay = F.when(
        delay.between(q1 - (q3 - q1) * iqr_multiplier, q3 + (q3 - q1) * iqr_multiplier),
        delay,
    )
    return (
        non_null_counts.withColumn("quartiles", quartiles)
        .withColumns(
            {
                name: F.get("quartiles", index)
                for index, name in enumerate(["q1", "median", "q3"])
            }
        )
        .groupBy(group_key, "q1", "median", "q3")
        .agg(
            F.sum("count").alias("n"),
            F.least(q1, F.min(inlier_delay)).alias("whisker_low"),
            F.greatest(q3, F.max(inlier_delay)).alias("whisker_high"),
        )
        .select(group_key, "n", "q1", "median", "q3", "whisker_low", "whisker_high")
    )


def cost_value_sample(
    orders: DataFrame,
    sample_size: int = 2_000,
    seed: int = 42,
    expected_orders: int | None = None,
) -> DataFrame:
    """Return a deterministic sample of distinct orders, flagging those above the `healthy_cost` threshold."""
    amounts = orders.select("order_id", "carrier", "order_value", "freight_cost")
    sampled_orders = sample_n(amounts, sample_size, seed, expected_keys=expected_orders)
    return sampled_orders.withColumns(
        {"healthy_cost": healthy_cost(), "above_threshold": exceeds_cost_threshold()}
    )


def lane_delay_matrix(lane_delays: DataFrame) -> DataFrame:
    """Expand materialized `lane_delays` to all origin-destination pairs, with null for lanes without deliveries.

    The cross product uses an equi-join on hash buckets of destinations, so neither side needs to be broadcast.
    """
    lanes = lane_delays.filter(all_not_null(*LANE)).select(*LANE, "avg_delay_days")
    origins, destinations = (lanes.select(column).distinct() for column in LANE)
    all_pairs = origins.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), F.lit(GRID_STRIPS - 1)))
    ).join(
        destinations.withColumn(
            "strip", F.pmod(F.hash("destination_region"), GRID_STRIPS)
        ),
        "strip",
    )
    return all_pairs.drop("strip").join(lanes, list(LANE), "left")


def pivot_delay_matrix(
    matrix: DataFrame, destinations: Sequence[str] | None = None
) -> DataFrame:
    """Pivot a `lane_delay_matrix` to one row per origin and one column per entry in `destinations`.

    If `destinations` is None, return a single map column keyed by destination. Values from the data cannot be
    used as column names because some differ only in case.
    """
    by_origin = matrix.groupBy("origin_region")
    if destinations is not None:
        return by_origin.pivot("destination_region", list(destinations)).agg(
            F.max("avg_delay_days")
        )
    map_entries = F.sort_array(
        F.collect_list(F.struct("destination_region", "avg_delay_days"))
    )
    return by_origin.agg(F.map_from_entries(map_entries).alias("avg_delay_days"))


def segment_status_counts(
    counts: DataFrame, segments: Sequence[str] = MAIN_SEGMENTS
) -> DataFrame:
    """Sum `delay_counts` into late and on-time totals in `segments` order. Segments without deliveries get nulls."""
    late_count = F.sum(F.when(F.col("delay") > 0, F.col("count")).otherwise(0))
    totals = counts.groupBy("customer_segment").agg(
        late_count.alias("late_orders"),
        (F.sum("count") - late_count).alias("on_time_orders"),
    )
    return reorder_categories(totals, "customer_segment", segments)
