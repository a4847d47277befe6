"""Approximate reports with known error bounds, built from sketches whose size is independent of order volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import cost_ratio_pct
from haulsight.functions.dates import month_label, month_start
from haulsight.functions.delivery import is_late
from haulsight.functions.logic import all_not_null
from haulsight.operators.medians import SKETCHES_PER_MERGE, build_quantile_sketch
from haulsight.quality.rules import delivered_only, drop_chrono_violations
from haulsight.runtime import (
    SKETCH_SETTINGS,
    checkpoint,
    checkpoint_and_measure,
    default_settings,
)
from haulsight.schemas import CARRIER_LANE, LANE, MODE_CARRIER

# 2**14 registers give a standard error of 0.8%.
DISTINCT_COUNT_BITS = 14
# At this size, the count error per item is under 0.022% of all rows. Items up to twice that frequent may be omitted.
MAX_TRACKED_ITEMS = 10_000


def _checkpoint_sketches(sketches: DataFrame) -> DataFrame:
    with default_settings(sketches.sparkSession, SKETCH_SETTINGS):
        return checkpoint(sketches)


def cost_ratio_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of freight cost as a percentage of order value, per mode and carrier."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    billed_orders = orders.filter(
        F.isnotnull("freight_cost") & (F.col("order_value") > 0)
    )
    quantiles = F.percentile("value", list(probabilities.values()), F.col("rows"))
    return (
        build_quantile_sketch(
            billed_orders.select(*MODE_CARRIER, cost_ratio_pct().alias("value")),
            MODE_CARRIER,
        )
        .groupBy(*MODE_CARRIER)
        .agg(F.sum("rows").alias("n"), quantiles.alias("quantiles"))
        .select(
            *MODE_CARRIER,
            "n",
            *(
                F.get("quantiles", i).alias(name)
                for i, name in enumerate(probabilities)
            ),
        )
    )


def monthly_coverage_summaries(orders: DataFrame) -> DataFrame:
    """Compute `row_count` and HyperLogLog sketches of `orders` and `lanes` per carrier and `order_month`."""
    lane_hash = F.when(all_not_null(*LANE), F.xxhash64(*LANE))
    return _checkpoint_sketches(
        drop_chrono_violations(orders)
        .groupBy("carrier", month_start().alias("order_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("order_id"), DISTINCT_COUNT_BITS).alias(
                "orders"
            ),
            F.hll_sketch_agg(lane_hash, DISTINCT_COUNT_BITS).alias("lanes"),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def carrier_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct orders and lanes per carrier and month, with an `all` rollup of the months in `summaries`."""
    keys = ["carrier", "order_month"]
    return (
        summaries.groupingSets([keys[:1], keys], *keys)
        .agg(
            F.when(F.grouping("order_month") == 1, "all")
            .otherwise(F.col("order_month"))
            .alias("period"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("lanes")).alias("approx_lanes"),
        )
        .drop("order_month")
    )


def late_hotspots(orders: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the carrier-lane pairs estimated to account for at least `min_share` of all late deliveries.

    Estimates come from frequent-items sketches, with an error of at most 0.05% of all late deliveries. One
    sketch is built per `SKETCHES_PER_MERGE` input partitions, and counts are summed across sketches.
    """
    late_orders = delivered_only(orders).filter(is_late()).select(*CARRIER_LANE)
    items = late_orders.select(
        F.to_json(F.struct(*CARRIER_LANE)).alias("pair"),
        F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("part"),
    )
    top_k = F.expr(f"approx_top_k(pair, {MAX_TRACKED_ITEMS}, {MAX_TRACKED_ITEMS})")
    partial_counts, metrics = checkpoint_and_measure(
        items.groupBy("part").agg(F.count("*").alias("late"), top_k.alias("frequent")),
        notable=F.sum("late") * min_share,
    )
    return (
        partial_counts.select(F.inline("frequent"))
        .groupBy(F.from_json("item", late_orders.schema).alias("pair"))
        .agg(F.sum("count").alias("approx_late_orders"))
        .filter(F.col("approx_late_orders") >= F.lit(metrics["notable"]))
        .select("pair.*", "approx_late_orders")
    )
