"""Order-level facts and aggregates for ad hoc queries and drill-downs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import cost_ratio_pct
from haulsight.functions.dates import month_index, month_label, month_start
from haulsight.functions.delivery import delay_days, delivery_status, is_on_time
from haulsight.operators.selection import top_k_distinct
from haulsight.quality.rules import delivered_only
from haulsight.schemas import CARRIER_LANE


def delivery_facts(orders: DataFrame) -> DataFrame:
    """Return each order's month, delay, status and cost ratio. Delay and `on_time` are null for in-transit orders."""
    return orders.select(
        "order_id",
        month_label().alias("order_month"),
        month_index().alias("month_index"),
        delay_days().alias("delay_days"),
        is_on_time().alias("on_time"),
        delivery_status().alias("status"),
        cost_ratio_pct().alias("cost_ratio_pct"),
    )


def most_delayed_orders(orders: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` distinct delivered orders by delay, breaking ties by order ID."""
    delays = delivered_only(orders).select(
        "order_id", *CARRIER_LANE, delay_days().alias("delay_days")
    )
    return top_k_distinct(delays, "delay_days", "order_id", limit).select(
        "position", *delays.columns
    )


def kpi_cube(orders: DataFrame) -> DataFrame:
    """Compute delivery and spend KPIs for all 16 grouping sets of month, carrier, mode and segment.

    `rolled_up` is the grouping ID, a bitmask of the aggregated dimensions that distinguishes subtotals from nulls.
    Orders are pre-aggregated to the finest grain, so the cube's 16x expansion applies to groups, not orders.
    """
    dimensions = ["carrier", "shipping_mode", "customer_segment"]
    pre_aggregated = orders.groupBy(month_start().alias("month"), *dimensions).agg(
        F.count("*").alias("orders"),
        F.count("actual_delivery_date").alias("delivered"),
        F.count_if(is_on_time()).alias("on_time"),
        F.sum(delay_days()).alias("delay"),
        F.sum("freight_cost").alias("spend"),
    )
    measures = {
        "total_orders": F.sum("orders"),
        "delivered_orders": F.sum("delivered"),
        "on_time_orders": F.sum("on_time"),
        "avg_delay_days": F.try_divide(F.sum("delay"), F.sum("delivered")),
        "total_spend": F.sum("spend"),
    }
    return (
        pre_aggregated.withColumn("order_month", month_label("month"))
        .cube("order_month", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(expr.alias(name) for name, expr in measures.items())
        )
        .select("rolled_up", "order_month", *dimensions, *measures)
    )
