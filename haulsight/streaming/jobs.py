"""Streaming job entry points. Each processes all available input and returns the current result table.

Given a `landing` directory, a job reads the files that have arrived there since its last run with the same
`output`. Otherwise it replays its input table from `data_dir` in batches, resuming from the checkpoint for each.
"""

from pyspark.sql import DataFrame, SparkSession

from haulsight.runtime import resolve_output_dir
from haulsight.sources import tables
from haulsight.sources.arrivals import (
    split_bookings_into_batches,
    split_feed_into_batches,
    split_files_into_batches,
)
from haulsight.sources.depot_files import CSV_LINE_END, lay_out_files
from haulsight.streaming import intake, matching, monitors
from haulsight.streaming.base import StreamJob


def _follow_feed(job: StreamJob, data_dir: str, landing: str | None) -> DataFrame:
    if landing:
        job.catch_up(landing)
    else:
        job.replay(
            split_feed_into_batches(tables.shipment_updates(job.spark, data_dir))
        )
    return job.read()


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest each depot file once as it lands, and return the loaded and quarantined line counts per file."""
    output = resolve_output_dir(spark, output, "stream_ingest_exports")
    job = intake.DepotFileIngestion(
        spark, output, line_end=None if landing else CSV_LINE_END
    )
    if landing:
        job.catch_up(landing)
    else:
        job.replay(
            split_files_into_batches(tables.export_lines(spark, data_dir)),
            land=lay_out_files,
        )
    return job.read()


def stream_price_bookings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Price bookings as they arrive, and return the committed spend per order date and carrier."""
    output = resolve_output_dir(spark, output, "stream_price_bookings")
    job = intake.BookingSpend(
        spark,
        output,
        tables.lane_distances(spark, data_dir),
        tables.rate_cards(spark, data_dir),
    )
    if landing:
        job.catch_up(landing)
    else:
        job.replay(split_bookings_into_batches(tables.bookings(spark, data_dir)))
    return job.read()


def stream_clean_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Clean incoming messages with statistics fitted once on the raw orders, and return the cleaned values."""
    output = resolve_output_dir(spark, output, "stream_clean_updates")
    return _follow_feed(
        intake.MessageCleaning(spark, output, tables.raw_shipments(spark, data_dir)),
        data_dir,
        landing,
    )


def stream_otd_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly scorecard by carrier and lane, using each order's latest message."""
    output = resolve_output_dir(spark, output, "stream_otd_scorecard")
    return _follow_feed(monitors.LiveScorecard(spark, output), data_dir, landing)


def stream_same_day_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Alert when a Same Day order's freight cost exceeds 10% of its value, once per (order, value, cost)."""
    output = resolve_output_dir(spark, output, "stream_same_day_alerts")
    return _follow_feed(monitors.SameDayAlerts(spark, output), data_dir, landing)


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Track orders that are past their promised delivery date and neither delivered nor cancelled."""
    output = resolve_output_dir(spark, output, "stream_overdue_orders")
    return _follow_feed(monitors.OverdueOrders(spark, output), data_dir, landing)


def stream_lane_delay_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Aggregate delays per lane over seven-day sliding windows, using confirmations received within 72 hours."""
    output = resolve_output_dir(spark, output, "stream_lane_delay_windows")
    return _follow_feed(monitors.LaneDelayWindows(spark, output), data_dir, landing)


def stream_match_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Join each delivery to its order's bookings from the preceding 30 days, regardless of arrival order."""
    output = resolve_output_dir(spark, output, "stream_match_deliveries")
    return _follow_feed(matching.DeliveryMatches(spark, output), data_dir, landing)
