"""Solve for the tolls (dual prices) that keep every carrier within capacity when lanes are allocated independently.

Each lane allocates orders in proportion to `exp((gain - toll) / smoothing)`, and a carrier's toll rises while it
is overloaded (Sinkhorn matrix scaling). The smoothing is annealed in stages. Any tolls give a dual upper bound on
the total gain: the lanes' best net gains plus the tolls on all capacity. The solver stops close to that bound.

Like model coefficients, the tolls are a vector, one value per carrier, sent to the executors on each iteration.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Convergence typically takes about 60 iterations. Reaching this limit raises instead of returning a result.
MAX_PASSES = 5_000
SMOOTHING_DECAY = 0.6
# Each stage starts with large steps and Anderson acceleration, then falls back to plain steps to ensure convergence.
AGGRESSIVE_ITERATIONS = 50
MAX_STEP_SIZE = 4.0
ANDERSON_HISTORY_SIZE = 5


class Demand(NamedTuple):
    """Per-carrier demand across all lanes at the given tolls.

    `load` is the allocated orders, `gain` their total gain, and `best` their maximum possible gain net of tolls.
    `wavering` is the part of the load that is sensitive to a change in the carrier's toll.
    """

    load: np.ndarray
    gain: np.ndarray
    best: np.ndarray
    wavering: np.ndarray


def _anderson_extrapolate(
    history: list[tuple[np.ndarray, np.ndarray]], reach: float
) -> np.ndarray:
    """Extrapolate from a `history` of (tolls, preceding step), moving each toll at most `reach` (Anderson, 1965)."""
    tolls, steps = map(np.array, zip(*history))
    correction = np.linalg.lstsq(np.diff(steps, axis=0).T, -steps[-1], rcond=1e-3)[
        0
    ] @ np.diff(tolls, axis=0)
    return np.maximum(
        tolls[-1] + correction / max(np.abs(correction).max() / reach, 1), 0
    )


def solve_tolls(
    compute_demand: Callable[[np.ndarray, float], Demand],
    capacity: np.ndarray,
    present_gain: float,
    stake: float,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Return tolls and smoothing for a feasible plan within `tolerance` of the best improvement on `present_gain`.

    `stake` is the typical effect of carrier choice on one order's gain. Capacities may be zero or infinite.
    """
    is_constrained = np.isfinite(capacity) & (capacity > 0)
    limit = np.where(is_constrained, capacity, 1.0)
    tolls = np.zeros(len(capacity))
    smoothing = stake / 10
    history = []
    for _ in range(MAX_PASSES):
        demand = compute_demand(tolls, smoothing)
        orders = demand.load.sum()
        bound = demand.best.sum() + tolls @ limit
        is_near_optimal = bound - demand.gain.sum() <= max(
            tolerance * (bound - present_gain), 1e-4 * stake * orders
        )
        if is_near_optimal and (demand.load <= capacity).all():
            return tolls, smoothing

        # Target slightly below capacity so the loads become feasible before they fully converge.
        slack = smoothing / stake / 2
        is_aggressive = len(history) < AGGRESSIVE_ITERATIONS
        log_overload = is_constrained * (
            np.log(np.maximum(demand.load / limit, 1e-9)) + slack
        )
        residual = np.abs(np.maximum(log_overload, -tolls / smoothing)) @ np.maximum(
            demand.load, limit
        )
        step_size = np.clip(
            demand.load / np.maximum(demand.wavering, 1e-9),
            1,
            MAX_STEP_SIZE if is_aggressive else 1,
        )
        step = np.maximum(smoothing * np.clip(step_size * log_overload, -2, 2), -tolls)
        history = [
            *history[-AGGRESSIVE_ITERATIONS:],
            (tolls + step, step * np.sqrt(limit)),
        ]
        tolls = (
            _anderson_extrapolate(history[-ANDERSON_HISTORY_SIZE:], reach=3 * smoothing)
            if is_aggressive
            else tolls + step
        )
        if not is_near_optimal and residual <= slack * orders:
            smoothing = smoothing * SMOOTHING_DECAY
            history = []
    raise ArithmeticError(f"the tolls did not settle in {MAX_PASSES} passes")
