"""Test jobs on small sets of synthetic orders against hand-calculated results."""

from datetime import date

import pytest

from haulsight.catalog import all_jobs
from haulsight.reports.trends import volume_delay_correlation
from haulsight.runtime import default_settings
from tests.awkward import (
    LANE_DISTANCES,
    PENALTY_TERMS,
    RATE_CARDS,
    SEGMENT_MARGINS,
    SERVICE_LEVELS,
)
from tests.building import make_df, order, write_tables
from tests.comparing import assert_same_rows, collect_tuples

LANE = ("North", "South")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given orders and tables, with reference data from `tests.awkward`."""
    reference_tables = {
        "lane_distances": LANE_DISTANCES,
        "service_levels": SERVICE_LEVELS,
        "rate_cards": RATE_CARDS,
        "penalty_terms": PENALTY_TERMS,
        "segment_margins": SEGMENT_MARGINS,
    }

    def run_job(name: str, orders: list[dict], **tables: list):
        return all_jobs()[name](
            spark,
            write_tables(tmp_path, raw_shipments=orders, **reference_tables, **tables),
        )

    return run_job


def test_warning_streak_ends_at_month_without_orders_or_exactly_80_percent_otd(run):
    late_counts = {
        (2025, 11): 2,
        (2025, 12): 5,
        (2026, 1): 3,
        (2026, 3): 2,
        (2026, 4): 1,
        (2026, 5): 2,
        (2026, 6): 2,
    }
    orders = [
        order((month, n), int(n < late), date(*month, 1))
        for month, late in late_counts.items()
        for n in range(5)
    ]

    expected = [
        ("A", *LANE, "2025-11", "2026-01", 3, 15, 5),
        ("A", *LANE, "2026-05", "2026-06", 2, 10, 6),
    ]
    assert_same_rows(run("contract_warning_streaks", orders), expected)


def test_achievable_sla_requires_otd_above_85_percent(run):
    orders = [
        order(n, delay) for n, delay in enumerate([-1] * 17 + [2, 4, 4, None, -9])
    ]

    result_df = run(
        "achievable_sla_days", [*orders, order("barge", 3, shipping_mode="Barge")]
    )

    assert_same_rows(
        result_df,
        [("Standard", *LANE, 20, 7, 5, 2), ("Barge", *LANE, 1, 8, None, None)],
    )


def test_diversion_moves_half_of_volume_to_best_carrier_breaking_ties_by_deliveries(
    run,
):
    late_and_total = {"Poor": (6, 15), "Best": (0, 5), "Busier": (0, 6), "Thin": (4, 4)}
    orders = [
        order((carrier, n), int(n < late), carrier=carrier)
        for carrier, (late, total) in late_and_total.items()
        for n in range(total)
    ]

    assert_same_rows(
        run("lane_volume_diversion", orders),
        [(*LANE, "Poor", "Busier", 60.0, 100.0, 7, 2.8)],
    )


def test_backlog_counts_orders_from_order_date_until_delivery(run):
    orders = [
        order("late", 2),
        order("late", 2),
        order("at once", -5),
        order("lost", None, date(2025, 6, 28)),
    ]

    daily_counts = collect_tuples(
        run("daily_open_backlog", orders).orderBy("report_date"),
        "open_orders",
        "overdue_orders",
    )

    assert daily_counts == [(2, 0)] * 3 + [(2, 1)] * 3 + [(2, 2)] + [(1, 1)] * 358


def test_box_plot_whiskers_end_at_furthest_non_outlier_but_never_inside_iqr(run):
    delays = {"Standard": [-4, 0, 1, 2, 3, 6], "Express": [0, 0, 0, 8], None: [1]}
    orders = [
        order((mode, n), delay, shipping_mode=mode)
        for mode in delays
        for n, delay in enumerate(delays[mode])
    ]

    expected = [
        ("Standard", 6, 0.25, 1.5, 2.75, 0.0, 6.0),
        ("Express", 4, 0.0, 0.0, 2.0, 0.0, 2.0),
    ]
    assert_same_rows(run("delay_box_stats", orders), expected)


def test_bookings_are_priced_by_mode_and_lane_and_bounded_by_order_value(run):
    bookings = [
        order("", booking_no=7),
        order("", booking_no=7),
        order("", booking_no=8, shipping_mode="Express", destination_region="East"),
        order("", booking_no=9, shipping_mode="Same Day", destination_region="North"),
        order("", booking_no=10, shipping_mode="Same Day", order_value=10_000.0),
        order(
            "",
            booking_no=123_456_789,
            shipping_mode="Barge",
            destination_region="Nowhere",
        ),
    ]

    expected = [
        (7, "FGT-0000007", date(2025, 7, 6), 900, 1_530.0, 1_530.0),
        (8, "FGT-0000008", date(2025, 7, 3), 300, 1_020.0, 1_020.0),
        (9, "FGT-0000009", date(2025, 7, 1), 50, 7_600.0, 18_000.0),
        (10, "FGT-0000010", date(2025, 7, 1), 900, 41_600.0, 8_200.0),
        (123_456_789, "FGT-123456789", None, 1_000, None, None),
    ]
    assert_same_rows(run("enrich_bookings", [], bookings=bookings), expected)


def test_fit_carrier_rates_recovers_exact_rates_from_at_least_30_bills(run):
    orders = [
        order(
            (carrier, n),
            carrier=carrier,
            weight_kg=100.0 * n,
            freight_cost=(-1) ** n * 900 * (2 + 0.3 * n),
        )
        for carrier, num_bills in (("A", 30), ("Thin", 29))
        for n in range(1, num_bills + 1)
    ]

    assert_same_rows(
        run("fit_carrier_rates", orders * 2),
        [("Standard", "A", 30, 2.0, 0.003, 1.5, 0.002)],
    )


def test_sla_penalties_apply_shipping_mode_terms_and_caps(run):
    penalized_orders = [
        order(1, 2),
        order(1, 2),
        order(2, 30),
        order(3, 1, shipping_mode="same day "),
    ]
    unpenalized_orders = [
        order(4, 0),
        order(5, 3, order_value=None),
        order(6, 4, shipping_mode="Express"),
    ]

    result_df = run("sla_penalty_exposure", penalized_orders + unpenalized_orders)

    assert_same_rows(
        result_df,
        [(*LANE, "2025-Q3", 5, 40, 1, 1, 1, 400_000.0, 1_000.0 + 4_000.0 + 2_500.0)],
    )


def test_margin_erosion_compares_expedited_premium_to_segment_margin(run):
    express = {"shipping_mode": "Express", "weight_kg": 200.0, "freight_cost": 6_000.0}

    result_df = run(
        "margin_erosion_estimate",
        [order(1), order(2, **express), order(3, customer_segment="New", **express)],
    )

    expected_retail = (
        "Retail",
        2,
        1,
        200_000.0,
        6_000.0,
        4_000.0,
        20.0,
        40_000.0,
        15.0,
        10.0,
    )
    assert_same_rows(
        result_df,
        [
            expected_retail,
            ("New", 1, 1, 100_000.0, 6_000.0, 4_000.0, None, None, None, None),
        ],
    )


def test_delay_change_is_decomposed_into_service_and_mix_effects(run):
    # The mean delay rises from 2 to 4 days.
    before = [order(1, 0), order(2, 4, origin_region="Gone")]
    after = [order(n, 3, date(2026, 1, 1)) for n in (3, 4, 5)] + [
        order(6, 7, date(2026, 1, 1), origin_region="New")
    ]

    expected = [
        (*LANE, 1, 3, 0.0, 3.0, 1.75, 2.25, -0.5),
        ("Gone", "South", 1, 0, 4.0, None, -1.0, 0.0, -1.0),
        ("New", "South", 0, 1, None, 7.0, 1.25, 0.0, 1.25),
    ]
    assert_same_rows(run("delay_change_attribution", before + after), expected)


@pytest.mark.parametrize("partitions", [2, 3, 4])
def test_correlation_is_null_for_constant_delay_regardless_of_partitioning(
    spark, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    orders = [
        order(n, int(n % 10 > 0), date(2025, month, 1))
        for month in range(1, 13)
        for n in range(10 * month)
    ]

    with default_settings(
        session, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_tuples(volume_delay_correlation(make_df(session, orders))) == [
            (12, None)
        ]
