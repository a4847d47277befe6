"""Forecast daily order volume per carrier.

The forecast is the product of the network's recent level, a day-of-week seasonal factor and the carrier's share
of network volume. A single carrier's daily counts are too noisy to estimate its own level or seasonality. All
three factors are exponentially weighted means, each with its own weekly decay factor.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.records import make_struct
from haulsight.quality.rules import drop_chrono_violations
from haulsight.runtime import checkpoint_and_measure

# Exponential decay factors, applied once per week of age.
LEVEL_DECAY = 0.85
SHARE_DECAY = 0.94
SEASONALITY_DECAY = 0.98


def _decay_weighted_orders(decay: float) -> Column:
    return F.col("orders") * F.pow(decay, F.floor(F.col("age") / 7))


def _decay_weighted_days(decay: float, history_days: int) -> list[float]:
    """Sum the decay weights of all history days, including days without orders, by age modulo seven."""
    return [
        (1 - decay ** len(range(slot, history_days, 7))) / (1 - decay)
        for slot in range(7)
    ]


def _forecast_network_by_weekday(
    history_days: int, recent_orders: float, weekday_orders: list[float]
) -> list[float]:
    """Return the expected network-wide orders per day, indexed by the day's age modulo seven."""
    day_weights = _decay_weighted_days(SEASONALITY_DECAY, history_days)
    overall_mean = sum(weekday_orders) / sum(day_weights)
    weekday_means = [
        orders / weight if weight else overall_mean
        for orders, weight in zip(weekday_orders, day_weights)
    ]
    baseline_orders = sum(
        orders * weight
        for orders, weight in zip(
            weekday_means, _decay_weighted_days(LEVEL_DECAY, history_days)
        )
    )
    return [
        orders * recent_orders / baseline_orders if baseline_orders else 0.0
        for orders in weekday_means
    ]


def forecast_daily_volume(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast `predicted_orders` for each known carrier over `days` days from `start`, using only earlier orders."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    age = F.datediff(F.lit(start), "order_date") - 1
    history = drop_chrono_violations(orders).filter(
        F.isnotnull("carrier") & (F.col("order_date") < start)
    )
    by_weekday = (
        F.when(
            F.col("age") % 7 == slot, _decay_weighted_orders(SEASONALITY_DECAY)
        ).otherwise(0.0)
        for slot in range(7)
    )
    daily_counts, metrics = checkpoint_and_measure(
        history.groupBy("carrier", age.alias("age")).agg(F.count("*").alias("orders")),
        history_days=F.max("age") + 1,
        recent_orders=F.sum(_decay_weighted_orders(LEVEL_DECAY)),
        weekday_orders=F.struct(*map(F.sum, by_weekday)),
        shared_orders=F.sum(_decay_weighted_orders(SHARE_DECAY)),
    )
    carrier_share = F.try_divide(
        F.sum(_decay_weighted_orders(SHARE_DECAY)), F.lit(metrics.pop("shared_orders"))
    )
    weekday_forecast = (
        _forecast_network_by_weekday(**metrics)
        if metrics["history_days"]
        else [0.0] * 7
    )
    network_forecast = (
        make_struct(
            forecast_date=start + timedelta(offset),
            network=weekday_forecast[(-1 - offset) % 7],
        )
        for offset in range(days)
    )
    return (
        daily_counts.groupBy("carrier")
        .agg(F.coalesce(carrier_share, F.lit(0.0)).alias("share"))
        .select("carrier", "share", F.inline(F.array(*network_forecast)))
        .select(
            "carrier",
            "forecast_date",
            (F.col("share") * F.col("network")).alias("predicted_orders"),
        )
    )
