"""Reporting jobs. Each job reads its input tables from `data_dir` and cleans only the columns it uses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulsight.quality.cleaning import REPAIRABLE_COLUMNS, OrderCleaner, clean_orders
from haulsight.reports import (
    backlog,
    costs,
    dashboard,
    facts,
    panels,
    sketches,
    standing,
    trends,
)
from haulsight.runtime import resolve_output_dir
from haulsight.sources import tables

_COST_COLUMNS = ("freight_cost",)
_SEGMENT_AND_COST_COLUMNS = ("customer_segment", "freight_cost")


def _load_cleaned_orders(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REPAIRABLE_COLUMNS
) -> DataFrame:
    return clean_orders(tables.raw_shipments(spark, data_dir), columns)


def _run_standing_report(
    spark: SparkSession, data_dir: str, report: standing.Report
) -> DataFrame:
    return report.run(_load_cleaned_orders(spark, data_dir, report.repairs))


def otd_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate per carrier, highest first."""
    return _run_standing_report(spark, data_dir, standing.OTD_BY_CARRIER)


def otd_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate per shipping mode, highest first."""
    return _run_standing_report(spark, data_dir, standing.OTD_BY_MODE)


def lane_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay per directed lane, highest first."""
    return _run_standing_report(spark, data_dir, standing.LANE_DELAY)


def cost_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean freight cost per carrier, in INR and relative to order value, most expensive first."""
    return _run_standing_report(spark, data_dir, standing.COST_BY_CARRIER)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and mean delay per month."""
    return _run_standing_report(spark, data_dir, standing.MONTHLY_TREND)


def worst_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most delayed lanes with their ranks."""
    return _run_standing_report(spark, data_dir, standing.WORST_LANES)


def carrier_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's three-month rolling average delay, to detect service degradation."""
    return _run_standing_report(spark, data_dir, standing.CARRIER_ROLLING_DELAY)


def cost_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost relative to order value per customer segment, most expensive first."""
    return _run_standing_report(spark, data_dir, standing.COST_BY_SEGMENT)


def report_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the `freight_orders` table, publish the eight standard reports from it and list their rows in order."""
    output = resolve_output_dir(spark, output, "report_suite")
    orders = tables.replace_table(
        _load_cleaned_orders(spark, data_dir), f"{output}/{tables.ORDERS_TABLE}"
    )
    return standing.build_overview(
        standing.publish_reports(orders, f"{output}/reports")
    )


def report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence executive summary of each standard report."""
    return standing.headlines(
        standing.compute_headline_metrics(
            _load_cleaned_orders(spark, data_dir, _SEGMENT_AND_COST_COLUMNS)
        )
    )


def dashboard_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six dashboard datasets using a single fitted cleaner, and return their row counts and axis ranges."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    cleaner = OrderCleaner.fit(raw_orders, _SEGMENT_AND_COST_COLUMNS)
    path = f"{resolve_output_dir(spark, output, 'dashboard_datasets')}/panels"
    cleaned = cleaner.transform(raw_orders)
    filtered = cleaner.limited_to(()).transform(raw_orders)
    datasets = dashboard.publish_dashboard(
        cleaned, lambda report: report.rows(filtered), path, cleaner.fitted_rows()
    )
    return dashboard.compute_axis_ranges(datasets)


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay quartiles and box plot whiskers per shipping mode."""
    return panels.delay_box_stats(
        panels.delay_counts(tables.raw_shipments(spark, data_dir), "shipping_mode")
    )


def cost_value_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 2,000 orders for plotting cost against value."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    cleaner = OrderCleaner.fit(raw_orders, _COST_COLUMNS)
    return panels.cost_value_sample(
        cleaner.transform(raw_orders), expected_orders=cleaner.fitted_rows()
    )


def lane_delay_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the heat map's origin-destination delay matrix in both long and wide format."""
    path = f"{resolve_output_dir(spark, output, 'lane_delay_matrix')}/panels"
    lane_delays = standing.LANE_DELAY.rows(tables.raw_shipments(spark, data_dir))
    return dashboard.publish_heat_map(lane_delays, path)[dashboard.HEAT_MAP]


def segment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and on-time deliveries for the four main customer segments."""
    orders = _load_cleaned_orders(spark, data_dir, ["customer_segment"])
    return panels.segment_status_counts(panels.delay_counts(orders, "customer_segment"))


def delivery_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order's delivery and cost measures to a table partitioned by order month."""
    path = f"{resolve_output_dir(spark, output, 'delivery_facts')}/delivery_facts"
    return tables.write_partitioned(
        facts.delivery_facts(_load_cleaned_orders(spark, data_dir, _COST_COLUMNS)),
        path,
        "order_month",
    )


def most_delayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most delayed deliveries, for filing claims."""
    return facts.most_delayed_orders(tables.raw_shipments(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of delivery and spend KPIs over month, carrier, mode and segment."""
    return facts.kpi_cube(
        _load_cleaned_orders(spark, data_dir, _SEGMENT_AND_COST_COLUMNS)
    )


def cost_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost relative to order value per shipping mode, overall and by segment."""
    return costs.cost_by_mode(
        _load_cleaned_orders(spark, data_dir, _SEGMENT_AND_COST_COLUMNS)
    )


def same_day_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Same Day orders that need director sign-off because freight cost exceeds 10% of order value."""
    return costs.same_day_guardrail(
        _load_cleaned_orders(spark, data_dir, _SEGMENT_AND_COST_COLUMNS)
    )


def same_day_downgrade_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly savings per segment from downgrading over-limit Same Day orders to Standard."""
    return costs.same_day_downgrade_savings(
        _load_cleaned_orders(spark, data_dir),
        tables.lane_distances(spark, data_dir),
        tables.rate_cards(spark, data_dir),
    )


def cost_per_tonne_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's cost per tonne-kilometre, to compare rates independently of distance and weight."""
    orders = _load_cleaned_orders(spark, data_dir, ["weight_kg", "freight_cost"])
    return costs.cost_per_tonne_km(orders, tables.lane_distances(spark, data_dir))


def lane_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of each lane's delay trend in days per month."""
    return trends.lane_delay_trend(tables.raw_shipments(spark, data_dir))


def lane_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and delay per lane, with month-over-month changes."""
    return trends.lane_month_over_month(tables.raw_shipments(spark, data_dir))


def volume_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between monthly order volume and mean delay."""
    return trends.volume_delay_correlation(tables.raw_shipments(spark, data_dir))


def delay_change_attribution(
    spark: SparkSession, data_dir: str, split: date = date(2026, 1, 1)
) -> DataFrame:
    """Decompose the change in mean delay since `split` into service and volume mix effects per lane."""
    return trends.delay_change_attribution(tables.raw_shipments(spark, data_dir), split)


def in_transit_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of undelivered orders per carrier, bucketed by days overdue."""
    return backlog.in_transit_aging(tables.raw_shipments(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per carrier for each day of the review year."""
    return backlog.daily_open_backlog(tables.raw_shipments(spark, data_dir))


def approx_cost_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the cost-to-value ratio per mode and carrier."""
    return sketches.cost_ratio_quantiles(
        _load_cleaned_orders(spark, data_dir, _COST_COLUMNS)
    )


def approx_carrier_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches per carrier, then estimate distinct order and lane counts from the sketches alone."""
    summaries = sketches.monthly_coverage_summaries(
        tables.raw_shipments(spark, data_dir)
    )
    path = f"{resolve_output_dir(spark, output, 'approx_carrier_coverage')}/coverage_summaries"
    return sketches.carrier_coverage(tables.write_parquet(summaries, path))


def approx_late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter carrier-lane pairs among late deliveries, with estimated counts."""
    return sketches.late_hotspots(tables.raw_shipments(spark, data_dir))
