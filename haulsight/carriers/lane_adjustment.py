"""Separate carrier on-time performance from lane difficulty with a two-way fixed effects model.

A delivery scores 100 if on time and 0 otherwise, and is fitted by least squares as a carrier effect plus a
lane effect. Given the carrier effects, the optimal lane effects are simple means, so only the carrier effects
are solved for, by conjugate gradients. The carrier-by-carrier matrix is never materialized: each iteration
computes a matrix-vector product in one pass over the carrier-lane totals, and the orders are scanned only once.

Initializing at zero and preconditioning by carrier volume keeps the volume-weighted mean effect at zero in
every connected component of the carrier-lane graph, so the components need not be computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.carriers.comparison import count_on_time_by_carrier_lane
from haulsight.functions.delivery import on_time_percentage
from haulsight.functions.numbers import percentage
from haulsight.operators.joins import Lookup
from haulsight.runtime import checkpoint_and_measure
from haulsight.schemas import LANE

TOLERANCE_POINTS = 0.005
# Floating-point error keeps the residual from falling much below this fraction of its initial value.
MIN_RESIDUAL = 1e-12
# Exact arithmetic needs at most one iteration per carrier. A well-connected network needs about a dozen in total.
ITERATIONS_PER_CARRIER = 10


def _sum_lane_deviations(value: Column) -> Column:
    """Return the deviation of `value` from its lane mean, summed over the carrier's deliveries on that lane."""
    orders = F.col("lane_orders")
    lane_window = Window.partitionBy(*LANE)
    return orders * (
        value
        - F.sum(orders * value).over(lane_window) / F.sum(orders).over(lane_window)
    )


def _with_matrix_product(
    counts: DataFrame, state: Lookup, updates: dict[str, Column]
) -> Lookup:
    """Apply `updates` to the solver `state` and add the `product` of the matrix and the preconditioned residual."""
    scaled = F.col("residual") / F.col("total_orders")
    partials = (
        state.join(counts)
        .withColumns(updates)
        .select("carrier", _sum_lane_deviations(scaled).alias("product"))
    )
    updated = state.table.withColumns(updates).withColumn("product", F.lit(0.0))
    summed = (
        updated.unionByName(partials, allowMissingColumns=True)
        .groupBy("carrier")
        .agg(
            *(F.sum(name).alias(name) for name in updated.columns if name != "carrier")
        )
    )
    return Lookup(
        summed,
        ["carrier"],
        unexplained=F.sum(F.abs("residual")),
        energy=F.sum(scaled * F.col("residual")),
        curvature=F.sum(scaled * F.col("product")),
    )


def _conjugate_gradient_step(step_size: float, momentum: float) -> dict[str, Column]:
    """Return updates that move the effects `step_size` along a new `direction`; `response` is its matrix product."""
    direction = (
        F.col("residual") / F.col("total_orders") + F.col("direction") * momentum
    )
    direction_product = F.col("product") + F.col("response") * momentum
    return {
        "direction": direction,
        "response": direction_product,
        "effect": F.col("effect") + direction * step_size,
        "residual": F.col("residual") - direction_product * step_size,
    }


def _solve_carrier_effects(counts: DataFrame, tolerance: float) -> DataFrame:
    """Return each carrier's counts and `effect`, by single-pass conjugate gradients (Chronopoulos and Gear, 1989)."""
    initial_state = (
        counts.withColumn(
            "residual", _sum_lane_deviations(percentage("lane_on_time", "lane_orders"))
        )
        .groupBy("carrier")
        .agg(
            F.sum("lane_orders").alias("total_orders"),
            F.sum("lane_on_time").alias("on_time_orders"),
            F.sum("residual").alias("residual"),
            *(F.lit(0.0).alias(name) for name in ("effect", "direction", "response")),
        )
    )
    state = Lookup(initial_state, ["carrier"], carriers=F.count("*"))
    num_carriers = state.measures["carriers"]
    if not num_carriers:
        return state.table

    state = _with_matrix_product(counts, state, {})
    # Even in a poorly connected network, each effect's error is bounded by the residual times the carrier count.
    target_residual = max(
        tolerance / num_carriers, MIN_RESIDUAL * state.measures["unexplained"]
    )
    step_size, momentum = 1.0, 0.0
    for _ in range(ITERATIONS_PER_CARRIER * num_carriers):
        if state.measures["unexplained"] <= target_residual:
            return state.table
        squared_norm = state.measures["energy"]
        step_size = squared_norm / (
            state.measures["curvature"] - momentum * squared_norm / step_size
        )
        state = _with_matrix_product(
            counts, state, _conjugate_gradient_step(step_size, momentum)
        )
        momentum = state.measures["energy"] / squared_norm
    raise ArithmeticError(
        f"the carrier effects did not settle to within {tolerance} points"
    )


def lane_adjusted_otd(
    orders: DataFrame, tolerance: float = TOLERANCE_POINTS
) -> DataFrame:
    """Return each carrier's on-time rate, both raw and adjusted to the network's lane mix within `tolerance` points."""
    counts, metrics = checkpoint_and_measure(
        count_on_time_by_carrier_lane(orders).toDF(
            "carrier", *LANE, "lane_orders", "lane_on_time"
        ),
        network_rate=percentage(F.sum("lane_on_time"), F.sum("lane_orders")),
    )
    return _solve_carrier_effects(counts, tolerance).select(
        "carrier",
        "total_orders",
        on_time_percentage().alias("on_time_percentage"),
        (F.col("effect") + F.lit(metrics["network_rate"])).alias("adjusted_percentage"),
    )
