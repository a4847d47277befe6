"""Monthly volume and delay trends. Cleaning does not affect these results, so the input can be raw orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.dates import month_index, month_label, month_start
from haulsight.functions.delivery import delay_days
from haulsight.functions.logic import all_of
from haulsight.quality.rules import delivered_only, drop_chrono_violations
from haulsight.runtime import checkpoint_and_measure
from haulsight.schemas import LANE


def _aggregate_monthly(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `total_orders` and `avg_delay_days` per group and `month`. The average covers delivered orders only."""
    return orders.groupBy(*keys, month_start().alias("month")).agg(
        F.count("*").alias("total_orders"), F.avg(delay_days()).alias("avg_delay_days")
    )


def lane_delay_trend(orders: DataFrame) -> DataFrame:
    """Fit a least-squares slope of each lane's monthly mean delay over calendar time, weighting months equally."""
    return (
        _aggregate_monthly(delivered_only(orders), LANE)
        .groupBy(*LANE)
        .agg(
            F.count("*").alias("months"),
            F.min_by("avg_delay_days", "month").alias("first_month_delay"),
            F.max_by("avg_delay_days", "month").alias("last_month_delay"),
            F.regr_slope("avg_delay_days", month_index("month")).alias(
                "slope_days_per_month"
            ),
        )
    )


def lane_month_over_month(orders: DataFrame) -> DataFrame:
    """Compute each lane's monthly volume and delay, with month-over-month changes (null after a month with no orders)."""
    previous_month_window = (
        Window.partitionBy(*LANE).orderBy("month_no").rangeBetween(-1, -1)
    )

    def compute_change(metric: str) -> Column:
        return F.col(metric) - F.first(metric).over(previous_month_window)

    monthly_df = _aggregate_monthly(drop_chrono_violations(orders), LANE).withColumn(
        "month_no", month_index("month")
    )
    return monthly_df.select(
        *LANE,
        month_label("month").alias("order_month"),
        "total_orders",
        "avg_delay_days",
        compute_change("total_orders").alias("orders_change"),
        compute_change("avg_delay_days").alias("delay_change"),
    )


def volume_delay_correlation(orders: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of monthly volume and mean delay (null if either is constant)."""
    metric_cols = ("total_orders", "avg_delay_days")
    volume_stddev, delay_stddev = map(F.stddev_pop, metric_cols)
    # Merging partial aggregates can give a constant series a slightly nonzero stddev, so compare min and max instead.
    both_vary = all_of(F.min(name) < F.max(name) for name in metric_cols)
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(*metric_cols), volume_stddev * delay_stddev)
    )
    monthly_df = _aggregate_monthly(drop_chrono_violations(orders)).filter(
        F.isnotnull("avg_delay_days")
    )
    return monthly_df.agg(
        F.count("*").alias("months"), correlation.alias("correlation")
    )


def delay_change_attribution(orders: DataFrame, split_date: date) -> DataFrame:
    """Break down by lane the change in network mean delay between orders before `split_date` and the rest.

    `contribution_days` sums to the overall change across lanes. `service_days` is the part due to a change in the
    lane's own delay, and `mix_days` is the part due to volume shifting to or from a lane that was slower than the
    network. All three are null if either period has no deliveries.
    """
    periods = {
        "before": F.col("order_date") < split_date,
        "after": F.col("order_date") >= split_date,
    }
    totals = (
        delivered_only(orders)
        .groupBy(*LANE)
        .agg(
            *(
                F.count_if(in_period).alias(f"orders_{period}")
                for period, in_period in periods.items()
            ),
            *(
                F.avg(F.when(in_period, delay_days())).alias(f"delay_{period}")
                for period, in_period in periods.items()
            ),
        )
    )
    lane_totals, network_metrics = checkpoint_and_measure(
        totals,
        before=F.sum("orders_before"),
        after=F.sum("orders_after"),
        delay=F.try_divide(
            F.sum(F.col("orders_before") * F.col("delay_before")),
            F.sum("orders_before"),
        ),
    )

    def weight_by_volume(period: str, days: Column) -> Column:
        if not (network_metrics["before"] and network_metrics["after"]):
            return F.lit(None).cast("double")
        return F.coalesce(
            F.col(f"orders_{period}") / network_metrics[period] * days, F.lit(0.0)
        )

    before = F.col("delay_before")
    after = F.col("delay_after")
    baseline = F.lit(network_metrics["delay"])
    contribution = weight_by_volume("after", after - baseline) - weight_by_volume(
        "before", before - baseline
    )
    service_effect = weight_by_volume("after", after - before)
    return lane_totals.withColumns(
        {
            "contribution_days": contribution,
            "service_days": service_effect,
            "mix_days": contribution - service_effect,
        }
    )
