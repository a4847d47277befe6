"""Tests that evaluate the models on held-out orders."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from haulsight.models import impact, jobs, late_risk
from haulsight.models.lane_clusters import FEATURES
from haulsight.models.late_risk import LateRiskModel
from haulsight.models.volume_forecast import forecast_daily_volume
from haulsight.pricing.bookings import enrich_bookings
from haulsight.sources import tables
from tests.awkward import LANE_DISTANCES, generate_edge_case_tables
from tests.building import make_df, order, write_tables
from tests.comparing import assert_same_rows, connect_duckdb, collect_tuples

MEDIUM_AND_LARGE_DATASETS = pytest.mark.parametrize(
    "data_dir", ["medium", "large"], indirect=True
)
SCORING_JOBS = [
    jobs.late_delivery_risk,
    jobs.transit_days_estimate,
    jobs.freight_cost_estimate,
]


def load_order_history(data_dir: str) -> pd.DataFrame:
    """Load deduplicated orders with their outcomes and a `past` flag marking the training period."""
    return connect_duckdb(data_dir).sql("""
        SELECT DISTINCT
            order_id,
            carrier,
            shipping_mode,
            order_date < '2026-04-01' AS past,
            (actual_delivery_date - order_date)::DOUBLE AS transit,
            (actual_delivery_date > promised_delivery_date)::DOUBLE AS late,
            if(abs(freight_cost) > 0 AND abs(freight_cost) <= 1000000, abs(freight_cost), NULL) AS bill
        FROM raw_shipments
    """).df()


def predict_group_baseline(
    train: pd.DataFrame,
    holdout: pd.DataFrame,
    keys: list[str],
    target_col: str,
    agg_func: str,
) -> pd.Series:
    """Predict each group's training aggregate, falling back to the global aggregate for unseen groups."""
    group_stats = train.groupby(keys)[target_col].agg(agg_func).rename("simple")
    return holdout.join(group_stats, on=keys)["simple"].fillna(
        train[target_col].agg(agg_func)
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@MEDIUM_AND_LARGE_DATASETS
def test_late_risk_beats_carrier_baseline_auc_and_is_calibrated(spark, data_dir):
    delivered = load_order_history(data_dir).query("transit >= 0")
    holdout = delivered.merge(
        jobs.late_delivery_risk(spark, data_dir).drop("carrier").toPandas()
    )
    baseline = predict_group_baseline(
        delivered.query("past"), holdout, ["carrier"], "late", "mean"
    )

    assert (
        area_under_roc(holdout.late_probability, holdout.late)
        >= area_under_roc(baseline, holdout.late) + 0.02
    )
    assert holdout.late_probability.mean() == pytest.approx(
        holdout.late.mean(), abs=0.05
    )


@MEDIUM_AND_LARGE_DATASETS
def test_transit_estimate_beats_shipping_mode_median_baseline(spark, data_dir):
    delivered = load_order_history(data_dir).query("transit >= 0")
    holdout = delivered.merge(jobs.transit_days_estimate(spark, data_dir).toPandas())
    baseline = predict_group_baseline(
        delivered.query("past"), holdout, ["shipping_mode"], "transit", "median"
    )

    assert (holdout.predicted_days - holdout.transit).abs().mean() < (
        baseline - holdout.transit
    ).abs().mean()


@MEDIUM_AND_LARGE_DATASETS
def test_cost_estimate_at_least_halves_group_median_baseline_error(spark, data_dir):
    billed = load_order_history(data_dir).dropna(subset="bill")
    holdout = billed.merge(jobs.freight_cost_estimate(spark, data_dir).toPandas())
    baseline = predict_group_baseline(
        billed.query("past"), holdout, ["shipping_mode", "carrier"], "bill", "median"
    )

    assert set(holdout.reason) == {"held_out"}
    assert (holdout.predicted_cost / holdout.bill - 1).abs().median() <= (
        baseline / holdout.bill - 1
    ).abs().median() / 2


def test_cost_estimate_recovers_linear_tariff_despite_outliers(spark, tmp_path):
    billed = [
        order(kg, weight_kg=float(kg), freight_cost=1_500.0 + 2 * kg)
        for kg in range(100, 5_000, 100)
    ]
    outliers = [order("high", freight_cost=1_000_000.0), order("low", freight_cost=0.5)]
    unbilled = order("unbilled", weight_kg=2_250.0, freight_cost=None)

    estimates_df = jobs.freight_cost_estimate(
        spark, write_tables(tmp_path, raw_shipments=[*billed, *outliers, unbilled])
    )

    assert collect_tuples(estimates_df) == [
        ("unbilled", "needs_estimate", pytest.approx(6_000.0))
    ]


def test_cost_estimate_captures_extreme_carrier_price_levels(spark, tmp_path):
    price_multipliers = {"A": 1, "B": 1, "Dear": 10, "Cheap": 0.1}
    billed = [
        order(
            f"{carrier}{kg}",
            carrier=carrier,
            weight_kg=float(kg),
            freight_cost=multiplier * (1_500.0 + 2 * kg),
        )
        for carrier, multiplier in price_multipliers.items()
        for kg in range(3_000 if carrier == "Dear" else 50, 5_000, 50)
    ]
    billed += [
        order(n, carrier="Unweighed", weight_kg=None, freight_cost=20_000.0)
        for n in range(200)
    ]
    expected = {
        "A": 6_000,
        "Dear": 60_000,
        "Cheap": 600,
        "New": 6_000,
        "Unweighed": 20_000,
    }
    weights = dict.fromkeys(expected, 2_250.0) | {"Unweighed": None}
    unbilled = [
        order(carrier, carrier=carrier, weight_kg=kg, freight_cost=None)
        for carrier, kg in weights.items()
    ]

    estimates_df = jobs.freight_cost_estimate(
        spark, write_tables(tmp_path, raw_shipments=billed + unbilled)
    )

    assert dict(
        collect_tuples(estimates_df, "order_id", "predicted_cost")
    ) == pytest.approx(expected, rel=0.05)


def test_late_risk_model_is_not_saved_on_non_convergence(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(late_risk, "MAX_PASSES", 2)

    with pytest.raises(ArithmeticError, match="did not converge"):
        jobs.late_delivery_risk(spark, small_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", SCORING_JOBS)
def test_eligible_edge_case_orders_are_scored_exactly_once(spark, awkward_dir, job):
    orders = load_order_history(awkward_dir)
    scored_rows = collect_tuples(job(spark, awkward_dir))
    needs_score = ~orders.past | (
        orders.bill.isna() & (job is jobs.freight_cost_estimate)
    )

    assert sorted(row[0] for row in scored_rows) == sorted(orders.order_id[needs_score])
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in scored_rows)


@pytest.mark.parametrize("job", SCORING_JOBS)
def test_scores_have_no_target_leakage(spark, awkward_dir, tmp_path, job):
    null_outcomes = {"actual_delivery_date": None, "freight_cost": None}
    orders = generate_edge_case_tables(seed=1)["raw_shipments"]
    masked_orders = [
        row | null_outcomes if row["order_date"] >= date(2026, 4, 1) else row
        for row in orders
    ]
    masked_dir = write_tables(
        tmp_path, raw_shipments=masked_orders, lane_distances=LANE_DISTANCES
    )

    original_scores, masked_scores = (
        {row[0]: row[-1] for row in collect_tuples(job(spark, input_dir))}
        for input_dir in (awkward_dir, masked_dir)
    )

    assert masked_scores == pytest.approx(original_scores, rel=1e-6)


def test_saved_late_risk_model_scores_new_bookings(spark, small_dir, tmp_path):
    jobs.late_delivery_risk(spark, small_dir, str(tmp_path))
    loaders = (
        tables.bookings,
        tables.service_levels,
        tables.lane_distances,
        tables.rate_cards,
    )
    bookings_df = enrich_bookings(
        *(load_table(spark, small_dir) for load_table in loaders)
    )

    model = LateRiskModel.load(str(tmp_path / "late_risk_model"))
    probabilities = (
        model.predict(bookings_df, tables.lane_distances(spark, small_dir))
        .toPandas()
        .late_probability
    )

    assert len(probabilities) == bookings_df.count()
    assert probabilities.between(0, 1).all() and probabilities.nunique() > 1


@MEDIUM_AND_LARGE_DATASETS
def test_volume_forecast_beats_trailing_four_week_mean(spark, data_dir):
    daily_counts = connect_duckdb(data_dir).sql("""
        SELECT carrier, order_date, count(*) FROM raw_shipments
        WHERE actual_delivery_date IS NULL OR actual_delivery_date >= order_date
        GROUP BY ALL
    """).fetchall()
    actual = {(carrier, day): order_count for carrier, day, order_count in daily_counts}
    forecast = collect_tuples(jobs.daily_volume_forecast(spark, data_dir))
    carriers = {
        carrier
        for carrier, day in actual
        if carrier is not None and day < date(2026, 6, 1)
    }
    baseline = {
        carrier: np.mean(
            [actual.get((carrier, date(2026, 5, day)), 0) for day in range(4, 32)]
        )
        for carrier in carriers
    }

    assert len(forecast) == 30 * len(carriers)
    error = sum(
        abs(predicted - actual.get((carrier, day), 0))
        for carrier, day, predicted in forecast
    )
    assert error <= 0.97 * sum(
        abs(baseline[carrier] - actual.get((carrier, day), 0))
        for carrier, day, _ in forecast
    )


def test_volume_forecast_repeats_weekly_seasonality_and_ignores_future_orders(spark):
    start = date(2026, 6, 1)
    history_dates = [start - timedelta(days_back) for days_back in range(1, 29)]
    historical_orders = [
        order(f"{day}/{n}", order_date=day)
        for day in history_dates
        for n in range(day.weekday() + 1)
    ]
    future_orders = [
        order(n, order_date=start, carrier=carrier)
        for n in range(50)
        for carrier in ("A", "New")
    ]

    forecast_df = forecast_daily_volume(
        make_df(spark, historical_orders + future_orders), start, 7
    )

    assert_same_rows(
        forecast_df,
        [("A", start + timedelta(weekday), weekday + 1.0) for weekday in range(7)],
    )


@pytest.mark.parametrize("data_dir", ["small", "medium", "large"], indirect=True)
def test_lane_clusters_are_compact_and_ordered_by_on_time_share(spark, data_dir):
    lanes = jobs.lane_clusters(spark, data_dir).toPandas()
    expected_profiles = connect_duckdb(data_dir).sql("""
        SELECT origin_region, destination_region, avg((delay <= 0)::INT), avg(delay), stddev_pop(delay), avg(transit)
        FROM (
            SELECT *, actual_delivery_date - promised_delivery_date delay, actual_delivery_date - order_date transit
            FROM raw_shipments
        )
        WHERE transit >= 0 AND origin_region IS NOT NULL AND destination_region IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 10
    """).fetchall()
    assert_same_rows(
        lanes.drop(columns="cluster_id").itertuples(index=False, name=None),
        expected_profiles,
    )

    features = lanes[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(lanes.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.on_time_share.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) == lanes.cluster_id).mean() >= 0.95
    assert (
        squared_distances[lanes.index, lanes.cluster_id].sum()
        <= 0.55 * (scaled_features**2).sum().sum()
    )


def test_identical_lanes_share_one_cluster(spark, tmp_path):
    orders = [
        order(f"{region}{n}", destination_region=region)
        for region in "XYZ"
        for n in range(10)
    ]

    assert (
        collect_tuples(
            jobs.lane_clusters(spark, write_tables(tmp_path, raw_shipments=orders)),
            "cluster_id",
        )
        == [(0,)] * 3
    )


def test_churn_risk_stratifies_accounts_by_order_count(spark):
    july = date(2025, 7, 10)
    october = date(2025, 10, 10)
    # Among single-order accounts, three of four churn after a late delivery and one of four after an on-time one.
    initial_orders = [
        order(n, delay=int(n < 4), order_date=july, origin_region=f"R{n}")
        for n in range(8)
    ]
    # Two inactive months do not count as churn, and October is too recent to label.
    repeat_orders = [
        order(f"again{n}", order_date=october, origin_region=f"R{n}")
        for n in (0, 4, 5, 6)
    ]
    large_account_orders = [
        order(f"busy{day}{n}", delay=1, order_date=day)
        for day in (july, october)
        for n in range(5)
    ]

    risk_df = impact.churn_risk(
        make_df(
            spark,
            initial_orders + initial_orders + repeat_orders + large_account_orders,
        )
    )

    assert_same_rows(
        risk_df, [("Retail", 9, 5, 25.0, 75.0, 50.0, 100 * math.sqrt(0.125))]
    )


def test_churn_risk_recovers_simulated_effect_and_ignores_intermittent_ordering(spark):
    rng, orders = Random(4), []
    for segment, churn_probability in (("Touchy", 0.3), ("Loyal", 0.0)):
        for account in range(1_000):
            for month in (month for month in range(1, 13) if rng.random() < 0.7):
                is_late = rng.random() < 0.25
                account_fields = {
                    "customer_segment": segment,
                    "origin_region": str(account),
                }
                orders.append(
                    order(
                        len(orders),
                        int(is_late),
                        date(2025, month, 1),
                        **account_fields,
                    )
                )
                if is_late and rng.random() < churn_probability:
                    break

    risk_by_segment = {
        row.customer_segment: row
        for row in impact.churn_risk(make_df(spark, orders)).collect()
    }

    assert risk_by_segment["Touchy"].added_risk_points == pytest.approx(30, abs=4)
    assert (
        abs(risk_by_segment["Loyal"].added_risk_points)
        < 3 * risk_by_segment["Loyal"].standard_error
        < 2
    )
    assert risk_by_segment["Loyal"].lapse_pct_after_on_time < 4
