"""Allocate each lane's volume across its carriers, subject to capacity constraints.

The cost of assigning an order to a carrier is its price plus the probability of a delay times the late penalty.
Minimizing total cost under capacity limits is a transportation problem, which `solve_tolls` solves to within a
proven optimality gap. Each iteration is one aggregation of the carrier-lane totals and does not rescan the orders.
"""

import json
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.carriers.tolls import Demand, solve_tolls
from haulsight.functions.delivery import is_on_time
from haulsight.functions.logic import all_not_null
from haulsight.functions.names import plain_name
from haulsight.functions.numbers import clamp, smoothed_mean
from haulsight.operators.joins import Lookup, lookup
from haulsight.operators.ordering import with_position
from haulsight.pricing.tariff import with_price
from haulsight.quality.rules import DEFAULT_RULES, drop_chrono_violations
from haulsight.quality.spellings import name_variants, standardize_names
from haulsight.runtime import checkpoint_and_measure
from haulsight.schemas import CARRIER_LANE, LANE

MAX_CARRIERS = 1_000_000
OPTIONS_PER_TASK = 200_000


@dataclass(frozen=True)
class AllocationTerms:
    """Planning assumptions that cannot be derived from the order data.

    `late_order_cost` is the penalty per late order, in rupees. An order that no carrier has capacity for counts
    as late, is charged the lane's highest price, and also incurs `uncovered_order_cost`. To keep lanes
    diversified, `kept_share` guarantees each carrier a fraction of its current orders on a lane, after capping
    them to its capacity. Carrier-lane on-time rates are smoothed with `prior_orders` pseudo-observations at a
    prior rate estimated from the carrier's other lanes and the lane's other carriers. `tolerance` is the maximum
    optimality gap, as a fraction of the achievable gain.
    """

    late_order_cost: float = 25_000.0
    uncovered_order_cost: float = 25_000.0
    kept_share: float = 0.0
    prior_orders: int = 20
    tolerance: float = 0.01


DEFAULT_TERMS = AllocationTerms()


def _sum_over_lane(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy(*LANE))


def _carrier_lane_stats(
    raw: DataFrame, lane_distances: DataFrame, rate_cards: DataFrame
) -> DataFrame:
    """Aggregate distinct orders, delivery outcomes and bills auditable against the rate card, per carrier and lane."""
    valid_orders = drop_chrono_violations(raw).filter(all_not_null(*CARRIER_LANE))
    # Standardize names, or a misspelling becomes a separate carrier with its own capacity and a clean history.
    valid_orders = standardize_names(
        valid_orders, name_variants(valid_orders, ["carrier"]), ["carrier"]
    )
    is_auditable = (
        DEFAULT_RULES.has_usable_bill()
        & DEFAULT_RULES.has_usable_weight()
        & (F.col("price") > 0)
    )
    return (
        with_price(valid_orders, lane_distances, rate_cards)
        .select(
            "order_id",
            *CARRIER_LANE,
            is_on_time().alias("on_time"),
            F.when(is_auditable, F.col("price")).alias("rated"),
            F.when(is_auditable, F.abs("freight_cost")).alias("billed"),
        )
        .distinct()
        .groupBy(*CARRIER_LANE)
        .agg(
            F.count("*").alias("current_orders"),
            F.count("on_time").alias("delivered"),
            F.count_if("on_time").alias("on_time"),
            F.count("rated").alias("bills"),
            F.sum("rated").alias("rated"),
            F.sum("billed").alias("billed"),
        )
    )


def carrier_options(
    raw: DataFrame,
    lane_distances: DataFrame,
    rate_cards: DataFrame,
    terms: AllocationTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Return `current_orders`, `on_time_probability` and `cost_per_order` for each carrier and lane it serves.

    The cost is the lane's average rate card price times the carrier's ratio of billed to rated amounts.
    """
    stats, network_metrics = checkpoint_and_measure(
        _carrier_lane_stats(raw, lane_distances, rate_cards),
        rate=F.coalesce(F.try_divide(F.sum("on_time"), F.sum("delivered")), F.lit(1.0)),
        price=F.coalesce(F.try_divide(F.sum("rated"), F.sum("bills")), F.lit(0.0)),
    )
    network_rate = network_metrics["rate"]
    prior_weight = terms.prior_orders
    carriers = stats.groupBy("carrier").agg(
        smoothed_mean(
            F.sum("on_time"), F.sum("delivered"), network_rate, prior_weight
        ).alias("carrier_rate"),
        F.coalesce(F.try_divide(F.sum("billed"), F.sum("rated")), F.lit(1.0)).alias(
            "markup"
        ),
    )
    lane_rate = smoothed_mean(
        _sum_over_lane("on_time"),
        _sum_over_lane("delivered"),
        network_rate,
        prior_weight,
    )
    prior_rate = clamp(lane_rate + F.col("carrier_rate") - network_rate, 0.0, 1.0)
    lane_price = F.coalesce(
        F.try_divide(_sum_over_lane("rated"), _sum_over_lane("bills")),
        F.lit(network_metrics["price"]),
    )
    return (
        Lookup(carriers, ["carrier"])
        .join(stats)
        .select(
            *CARRIER_LANE,
            "current_orders",
            smoothed_mean(
                F.col("on_time"), F.col("delivered"), prior_rate, prior_weight
            ).alias("on_time_probability"),
            (lane_price * F.col("markup")).alias("cost_per_order"),
        )
    )


def capacity_with_headroom(options: DataFrame, headroom: float) -> DataFrame:
    """Return each carrier's `capacity` as its current volume increased by the positive fraction `headroom`."""
    return options.groupBy("carrier").agg(
        (F.sum("current_orders") * (1.0 + headroom)).alias("capacity")
    )


def committed_capacity(options: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return each carrier's `capacity` as the sum of its distinct committed blocks, joined on normalized name."""
    blocks = commitments.filter(F.col("max_orders") > 0).distinct()
    totals = blocks.groupBy(plain_name("carrier").alias("firm")).agg(
        F.sum("max_orders").alias("capacity")
    )
    return (
        options.select("carrier", plain_name("carrier").alias("firm"))
        .distinct()
        .join(totals, "firm")
        .drop("firm")
    )


def _with_uncovered_option(options: DataFrame, terms: AllocationTerms) -> DataFrame:
    """Add a null-carrier option per lane for uncovered orders, and each option's `gain` relative to it."""
    highest_price = F.max("cost_per_order")
    saving = highest_price.over(Window.partitionBy(*LANE)) - F.col("cost_per_order")
    gain = (
        saving
        + F.col("on_time_probability") * terms.late_order_cost
        + terms.uncovered_order_cost
    )
    uncovered = options.groupBy(*LANE).agg(highest_price.alias("cost_per_order"))
    return (
        options.withColumn("gain", gain)
        .unionByName(uncovered, allowMissingColumns=True)
        .fillna(0)
    )


def _build_carrier_index(
    choices: DataFrame, capacities: DataFrame, kept_share: float
) -> Lookup:
    """Index carriers by `position`, with the fraction of volume that `fits` and the unreserved capacity (`room`)."""
    volumes = lookup(
        choices.groupBy("carrier").agg(F.sum("current_orders").alias("volume")),
        capacities,
        ["carrier"],
    )
    listed_capacity = F.coalesce("capacity", F.lit(0.0))
    # Disallow uncovered orders when every carrier's capacity exceeds its current volume.
    is_constrained = not volumes.filter(
        F.isnotnull("carrier") & (listed_capacity <= F.col("volume"))
    ).isEmpty()
    capacity = F.when(F.isnull("carrier"), inf if is_constrained else 0.0).otherwise(
        listed_capacity
    )
    carriers = volumes.select(
        "carrier",
        F.least(F.try_divide(capacity, "volume"), F.lit(1.0)).alias("fits"),
        (capacity - kept_share * F.least(capacity, "volume")).alias("room"),
    )
    carrier_index = Lookup(
        with_position(carriers, [F.col("carrier")]), ["carrier"], carriers=F.count("*")
    )
    if carrier_index.measures["carriers"] > MAX_CARRIERS:
        raise ValueError(f"a plan can be made for at most {MAX_CARRIERS} carriers")
    return carrier_index


def _with_allocation_shares(
    choices: DataFrame, tolls: np.ndarray, smoothing: float
) -> DataFrame:
    """Add the lane's `best` net gain, and each choice's softmax `share` and `load` of its unreserved orders."""
    toll = F.from_json(F.lit(json.dumps(tolls.tolist())), "array<double>")[
        F.col("position") - 1
    ]
    net_gain = F.when(F.col("room") > 0, F.col("gain") - toll)
    scored = choices.withColumns(
        {"offer": net_gain, "best": F.max(net_gain).over(Window.partitionBy(*LANE))}
    )
    weight = F.greatest("current_orders", F.lit(1)) * F.exp(
        (F.col("offer") - F.col("best")) / smoothing
    )
    share = F.coalesce(weight / _sum_over_lane(weight), F.lit(0.0))
    return scored.withColumns({"share": share, "load": share * F.col("free_orders")})


def _compute_demand(choices: DataFrame, tolls: np.ndarray, smoothing: float) -> Demand:
    sums = (
        F.expr(f"sum(load * {factor})")
        for factor in ("1", "gain", "best", "(1 - share)")
    )
    by_carrier = (
        _with_allocation_shares(choices, tolls, smoothing)
        .groupBy("position")
        .agg(*sums)
        .collect()
    )
    return Demand(
        *np.array(sorted(by_carrier)).reshape(-1, 1 + len(Demand._fields)).T[1:]
    )


def allocate(
    options: DataFrame, capacities: DataFrame, terms: AllocationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Return the planned orders, lane share, and on-time and spend impact for each row of `carrier_options`.

    Lane volumes are preserved and no carrier exceeds its `capacity`, which is zero for unlisted carriers. Orders
    that a lane's carriers cannot cover go to a row with a null carrier. Planned orders are expected values.
    """
    choices = _with_uncovered_option(options, terms)
    current = F.col("current_orders")
    reserved = F.col("kept")
    carriers = _build_carrier_index(choices, capacities, terms.kept_share)
    choices, metrics = checkpoint_and_measure(
        carriers.join(choices)
        .withColumn("kept", current * F.col("fits") * terms.kept_share)
        .withColumns(
            {
                "lane_orders": _sum_over_lane(current),
                "free_orders": _sum_over_lane(current - reserved),
            }
        ),
        rows=F.count("*"),
        present_gain=F.coalesce(
            F.sum((current * F.col("fits") - reserved) * F.col("gain")), F.lit(0.0)
        ),
        stake=F.greatest(F.avg("gain"), F.lit(1.0)),
    )
    free_capacity = np.array(
        [
            row["room"]
            for row in sorted(carriers.table.select("position", "room").collect())
        ]
    )
    by_lane = (
        choices.repartition(metrics["rows"] // OPTIONS_PER_TASK + 1, *LANE)
        .sortWithinPartitions(*LANE)
        .persist()
    )
    try:
        solution = solve_tolls(
            partial(_compute_demand, by_lane),
            free_capacity,
            metrics["present_gain"],
            metrics["stake"],
            terms.tolerance,
        )
    finally:
        by_lane.unpersist()

    planned = reserved + F.col("load")
    plan = _with_allocation_shares(choices, *solution).filter(
        F.isnotnull("carrier") | (planned > 1e-6)
    )
    return plan.select(
        *LANE,
        "carrier",
        "current_orders",
        planned.alias("planned_orders"),
        (planned / F.col("lane_orders")).alias("planned_share"),
        "on_time_probability",
        "cost_per_order",
        ((planned - current) * F.col("on_time_probability")).alias("on_time_change"),
        ((planned - current) * F.col("cost_per_order")).alias("spend_change"),
    )
