"""Pricing jobs. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.pricing import audits, bookings, distances
from haulsight.runtime import resolve_output_dir
from haulsight.schemas import SHIPMENT_COLUMNS
from haulsight.sources import tables


def _load_tariff_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.lane_distances(spark, data_dir), tables.rate_cards(spark, data_dir)


def enrich_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich new bookings with an order ID, promised date, distance and price, and write them as orders."""
    bookings_df = tables.bookings(spark, data_dir)
    service_levels = tables.service_levels(spark, data_dir)
    output = resolve_output_dir(spark, output, "enrich_bookings")
    orders = bookings.enrich_bookings(
        bookings_df, service_levels, *_load_tariff_tables(spark, data_dir)
    )
    tables.write_parquet(orders.select(*SHIPMENT_COLUMNS), f"{output}/new_orders")
    return orders.select(
        "booking_no",
        "order_id",
        "promised_delivery_date",
        "distance_km",
        "rated_cost",
        "freight_cost",
    )


def shift_promise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each booking's promised date by the number of days the customer requested."""
    return bookings.shift_promise_dates(
        tables.bookings(spark, data_dir), tables.service_levels(spark, data_dir)
    )


def lane_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and its source for each lane in use, showing how many orders rely on the default."""
    lanes = distances.count_orders_by_lane(tables.raw_shipments(spark, data_dir))
    return distances.with_distance(lanes, tables.lane_distances(spark, data_dir))


def promise_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose promised date differs from the SLA date, with an on-time flag for each date."""
    return audits.promise_date_audit(
        tables.raw_shipments(spark, data_dir), tables.service_levels(spark, data_dir)
    )


def freight_bill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight bills that deviate from the rate card by more than 10%."""
    return audits.freight_bill_audit(
        tables.raw_shipments(spark, data_dir), *_load_tariff_tables(spark, data_dir)
    )


def fit_carrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rates to the bills of each mode and carrier, and return them alongside the contracted rates."""
    return audits.fit_carrier_rates(
        tables.raw_shipments(spark, data_dir), *_load_tariff_tables(spark, data_dir)
    )
