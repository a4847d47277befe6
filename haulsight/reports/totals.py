"""The `order_totals` input of the standing reports. Metrics are additive, so a row can represent any number of orders.

A single report aggregates one row per order. Reports that run together share the output of `aggregate_totals`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import cost_ratio_pct
from haulsight.functions.dates import month_start
from haulsight.functions.delivery import delay_days, is_delivered, is_on_time
from haulsight.functions.logic import null_as_false
from haulsight.runtime import checkpoint

Grouping = tuple[str, ...]


def _sum_and_count_columns(**metrics: Column) -> dict[str, Column]:
    """Build `_sum` and `_count` columns for each metric. Both ignore nulls when summed, matching `avg`."""
    sums = {f"{name}_sum": value for name, value in metrics.items()}
    return sums | {
        f"{name}_count": value.isNotNull().cast("int")
        for name, value in metrics.items()
    }


def _delivery_metrics() -> dict[str, Column]:
    return {
        "orders": F.lit(1),
        "on_time": null_as_false(is_on_time()).cast("int"),
    } | _sum_and_count_columns(delay=delay_days())


def _cost_metrics() -> dict[str, Column]:
    columns = _sum_and_count_columns(
        cost=F.col("freight_cost"),
        cost_pct=cost_ratio_pct(),
        value=F.col("order_value"),
    )
    return {"orders": F.lit(1)} | columns


def delivery_totals(orders: DataFrame) -> DataFrame:
    """Add `order_month` (the first day of the month), a `delivered` flag and delivery metrics to each order."""
    return orders.withColumns(
        {"order_month": month_start(), "delivered": is_delivered()}
        | _delivery_metrics()
    )


def cost_totals(orders: DataFrame) -> DataFrame:
    """Add cost metrics to each order."""
    return orders.withColumns(_cost_metrics())


def aggregate_totals(
    orders: DataFrame, groupings: Sequence[Grouping]
) -> dict[Grouping, DataFrame]:
    """Return checkpointed partial aggregates for each grouping, scanning the orders once.

    A grouping that is a subset of a finer one reuses its totals. All totals are also grouped by `delivered`.
    """
    finest_groupings = [
        labels
        for labels in dict.fromkeys(groupings)
        if not any(set(labels) < set(other) for other in groupings)
    ]
    keys = sorted({label for labels in finest_groupings for label in labels})
    totals = checkpoint(
        cost_totals(delivery_totals(orders))
        .groupingSets(
            [(*labels, "delivered") for labels in finest_groupings], *keys, "delivered"
        )
        .agg(
            F.concat_ws(
                " ", *(F.when(F.grouping(key) == 0, key) for key in keys)
            ).alias("labels"),
            *(
                F.sum(name).alias(name)
                for name in _delivery_metrics() | _cost_metrics()
            ),
        )
    )

    def get_grouping_totals(labels: Grouping) -> DataFrame:
        covering_grouping = next(
            other for other in finest_groupings if set(labels) <= set(other)
        )
        return totals.filter(F.col("labels") == " ".join(sorted(covering_grouping)))

    return {labels: get_grouping_totals(labels) for labels in groupings}
