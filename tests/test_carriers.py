"""Tests for scorecard thresholds, lane adjustment against a dense solver, and allocation constraints."""

import numpy as np
import pandas as pd
import pytest

from haulsight.carriers import comparison, jobs, scorecard, tolls
from haulsight.carriers.allocation import (
    DEFAULT_TERMS,
    AllocationTerms,
    allocate,
    committed_capacity,
    capacity_with_headroom,
)
from haulsight.schemas import CARRIER_CAPACITY
from tests.building import make_df, order, write_tables
from tests.comparing import assert_same_rows, connect_duckdb, collect_tuples

LANE = ["origin_region", "destination_region"]
OPTIONS_SCHEMA = (
    "carrier string, origin_region string, destination_region string, "
    "current_orders long, on_time_probability double, cost_per_order double"
)


def test_rates_exactly_at_thresholds_are_below_target(spark):
    orders = [
        order(
            f"{on_time_count}/{n}",
            delay=int(n >= on_time_count),
            carrier=str(on_time_count),
        )
        for on_time_count in (15, 16, 17, 18)
        for n in range(20)
    ]

    scorecard_df = scorecard.otd_scorecard(make_df(spark, orders)).select(
        "on_time_percentage", "status"
    )

    assert_same_rows(
        scorecard_df,
        [
            (75.0, "warning"),
            (80.0, "below_target"),
            (85.0, "below_target"),
            (90.0, "on_target"),
        ],
    )


def test_anomalies_flag_underperforming_carrier_but_not_difficult_lane_or_small_sample(
    spark,
):
    delivery_counts = [
        ("Fails", "Easy", 30, 40),
        ("A", "Easy", 4, 40),
        ("Thin", "Easy", 3, 3),
    ]
    delivery_counts += [("Fails", "Hard", 32, 40), ("A", "Hard", 30, 40)]
    orders = [
        order(
            f"{carrier}{lane}{n}",
            delay=int(n < late_count),
            carrier=carrier,
            origin_region=lane,
        )
        for carrier, lane, late_count, total_count in delivery_counts
        for n in range(total_count)
    ]

    anomalies_df = comparison.carrier_lane_anomalies(make_df(spark, orders))

    assert collect_tuples(anomalies_df, "carrier", "origin_region") == [
        ("Fails", "Easy")
    ]


def solve_carrier_effects_dense(data_dir: str) -> dict[str, float]:
    """Return each carrier's lane-adjusted on-time percentage using dense least squares.

    Carrier and lane effects are fitted jointly, then carrier effects are centred within each connected component.
    """
    stats = connect_duckdb(data_dir).sql("""
        SELECT carrier, origin_region || '>' || destination_region AS lane, count(*) AS n,
            avg(100 * (actual_delivery_date <= promised_delivery_date)::INT) AS score
        FROM raw_shipments
        WHERE actual_delivery_date >= order_date AND carrier IS NOT NULL AND lane IS NOT NULL
        GROUP BY ALL
    """).df()
    carrier_dummies = pd.get_dummies(stats.carrier)
    weights = np.sqrt(stats.n.to_numpy())
    design_matrix = (
        np.hstack([carrier_dummies, pd.get_dummies(stats.lane)]) * weights[:, None]
    )
    coefficients = np.linalg.lstsq(design_matrix, stats.score * weights, rcond=None)[0]
    stats["effect"] = stats.carrier.map(
        dict(zip(carrier_dummies.columns, coefficients))
    )

    stats["part"] = pd.factorize(stats.carrier)[0]
    for _ in carrier_dummies.columns:
        stats["part"] = (
            stats.groupby("lane")
            .part.transform("min")
            .groupby(stats.carrier)
            .transform("min")
        )
    component_mean = (stats.effect * stats.n).groupby(stats.part).transform(
        "sum"
    ) / stats.groupby("part").n.transform("sum")
    return dict(
        zip(
            stats.carrier,
            np.average(stats.score, weights=stats.n) + stats.effect - component_mean,
        )
    )


@pytest.mark.parametrize("data_dir", ["awkward", "small"], indirect=True)
def test_lane_adjustment_matches_dense_solver(spark, data_dir):
    result = collect_tuples(
        jobs.lane_adjusted_carrier_otd(spark, data_dir),
        "carrier",
        "adjusted_percentage",
    )

    assert dict(result) == pytest.approx(
        solve_carrier_effects_dense(data_dir), abs=0.005
    )


def test_lane_adjustment_handles_sparsely_connected_and_disconnected_carriers(
    spark, tmp_path
):
    # Each carrier has its own high-volume lane, and one delivery on the next carrier's lane links them in a chain.
    # The chain breaks after C5, and C9 is isolated.
    primary_deliveries = [
        (f"C{n}", f"L{n}", int(k % (n + 2) == 0))
        for n in range(10)
        for k in range(40 + 15 * n)
    ]
    linking_deliveries = [(f"C{n}", f"L{n + 1}", n % 2) for n in range(8) if n != 5]
    orders = [
        order(n, delay, carrier=carrier, origin_region=lane)
        for n, (carrier, lane, delay) in enumerate(
            primary_deliveries + linking_deliveries
        )
    ]
    data_dir = write_tables(tmp_path, raw_shipments=orders)

    result = collect_tuples(
        jobs.lane_adjusted_carrier_otd(spark, data_dir),
        "carrier",
        "adjusted_percentage",
    )

    assert dict(result) == pytest.approx(
        solve_carrier_effects_dense(data_dir), abs=0.005
    )


def gain_upper_bound(options: pd.DataFrame, headroom: float) -> float:
    """Return a Lagrangian dual upper bound on the gain from reallocation.

    The bound holds for any non-negative capacity prices; the subgradient search only tightens it.
    """
    expected_cost = (
        options.cost_per_order
        + (1 - options.on_time_probability) * DEFAULT_TERMS.late_order_cost
    ).to_numpy()
    lane_idx = options.groupby(LANE).ngroup()
    carrier_idx = options.groupby("carrier").ngroup()
    volume = np.bincount(lane_idx, options.current_orders)
    capacity = np.bincount(carrier_idx, options.current_orders) * (1 + headroom)
    cost_matrix = np.full((len(volume), len(capacity)), np.inf)
    cost_matrix[lane_idx, carrier_idx] = expected_cost
    prices = np.zeros(len(capacity))
    cost_lower_bound = 0.0
    for step_size in np.geomspace(300, 3, 3_000):
        adjusted_costs = cost_matrix + prices
        cost_lower_bound = max(
            cost_lower_bound, volume @ adjusted_costs.min(axis=1) - prices @ capacity
        )
        load = np.bincount(adjusted_costs.argmin(axis=1), volume, len(capacity))
        prices = np.maximum(prices + step_size * np.minimum(load / capacity - 1, 3), 0)
    return options.current_orders @ expected_cost - cost_lower_bound


@pytest.mark.parametrize("data_dir", ["awkward", "medium"], indirect=True)
def test_allocation_meets_volume_and_capacity_constraints_and_is_near_optimal(
    spark, data_dir
):
    plan = jobs.carrier_allocation_plan(spark, data_dir, headroom=0.2).toPandas()
    lane_totals = plan.groupby(LANE).sum(numeric_only=True)
    carrier_totals = plan.groupby("carrier").sum(numeric_only=True)

    assert (plan.planned_orders >= 0).all()
    assert np.allclose(
        lane_totals.planned_orders, lane_totals.current_orders
    ) and np.allclose(lane_totals.planned_share, 1)
    assert (
        carrier_totals.planned_orders <= carrier_totals.current_orders * 1.2 + 1e-6
    ).all()
    gain = (
        plan.on_time_change.sum() * DEFAULT_TERMS.late_order_cost
        - plan.spend_change.sum()
    )
    assert (
        plan.carrier.notna().all()
        and 0.98 <= gain / gain_upper_bound(plan, headroom=0.2) <= 1
    )


def test_allocation_assigns_limited_capacity_to_highest_gain_lane(spark):
    options = [
        ("Good", "Hard", "X", 50, 0.95, 100.0),
        ("Poor", "Hard", "X", 50, 0.60, 100.0),
        ("Good", "Easy", "X", 50, 0.95, 100.0),
        ("Poor", "Easy", "X", 50, 0.93, 100.0),
    ]
    options = make_df(spark, options, OPTIONS_SCHEMA)

    plan = allocate(options, capacity_with_headroom(options, 0.2)).toPandas()

    # The optimal plan assigns carrier Good the entire Hard lane and 20 orders on the Easy lane.
    assert plan.on_time_change.sum() >= 0.99 * (50 * 0.35 - 30 * 0.02)
    assert plan.query("carrier == 'Good'").planned_orders.sum() <= 120 + 1e-6


def test_allocation_respects_commitments_and_retained_shares_and_reports_unmet_demand(
    spark,
):
    option_rows = [
        ("Good", "Shared", "X", 40, 0.9, 100.0),
        ("Poor", "Shared", "X", 60, 0.5, 100.0),
    ]
    option_rows += [
        ("Short", "Own", "X", 50, 0.9, 100.0),
        ("Gone", "Own", "X", 10, 0.9, 100.0),
    ]
    capacity_blocks = [(1, "Good", 500), (2, "Poor", 60), (5, "Gone", -9)]
    capacity_blocks += [(3, "SHORT ", 20), (3, "SHORT ", 20), (4, "Short", 10)]
    options_df = make_df(spark, option_rows, OPTIONS_SCHEMA)
    commitments_df = make_df(
        spark,
        [
            (block_id, carrier, None, capacity)
            for block_id, carrier, capacity in capacity_blocks
        ],
        CARRIER_CAPACITY,
    )

    plan_df = allocate(
        options_df,
        committed_capacity(options_df, commitments_df),
        AllocationTerms(kept_share=0.5),
    )

    planned_by_carrier = dict(collect_tuples(plan_df, "carrier", "planned_orders"))
    assert planned_by_carrier == pytest.approx(
        {"Good": 70, "Poor": 30, "Short": 30, "Gone": 0, None: 30}, abs=0.4
    )


def test_solve_tolls_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(tolls, "MAX_PASSES", 80)
    excess_demand = tolls.Demand(*np.full((4, 1), 2.0))

    with pytest.raises(ArithmeticError, match="did not settle"):
        tolls.solve_tolls(
            lambda *_: excess_demand,
            np.ones(1),
            present_gain=0.0,
            stake=1.0,
            tolerance=0.01,
        )
