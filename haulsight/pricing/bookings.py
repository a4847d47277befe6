"""Convert bookings into orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.dates import shift_date
from haulsight.functions.numbers import round2
from haulsight.operators.columns import project_columns
from haulsight.operators.joins import lookup
from haulsight.pricing.tariff import with_price


def format_order_id(
    number: Column | str, prefix: str = "FGT-", width: int = 7
) -> Column:
    """Format a serial number as an order ID, zero-padded to `width` digits and never truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))


def with_promise_date(
    df: DataFrame, service_levels: DataFrame, output_col: str = "promised_delivery_date"
) -> DataFrame:
    """Add `output_col` as the order date plus the mode's SLA in calendar days; null if the mode has no SLA."""
    with_sla_days = lookup(df, service_levels, ["shipping_mode"])
    return project_columns(
        with_sla_days,
        add={output_col: F.date_add("order_date", "sla_days")},
        drop=["sla_days"],
    )


def enrich_bookings(
    bookings: DataFrame,
    service_levels: DataFrame,
    lane_distances: DataFrame,
    rate_cards: DataFrame,
) -> DataFrame:
    """Convert distinct bookings to undelivered orders with all twelve order columns, `distance_km` and `rated_cost`."""
    priced = with_price(
        with_promise_date(bookings.distinct(), service_levels),
        lane_distances,
        rate_cards,
    )
    return project_columns(
        priced,
        add={
            "order_id": format_order_id("booking_no"),
            "actual_delivery_date": F.lit(None).cast("date"),
            "rated_cost": round2("rated_cost"),
            "freight_cost": round2("price"),
        },
        drop=["price"],
    )


def shift_promise_dates(bookings: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Shift each promised date by the requested days. Dates before the order date are flagged, not corrected."""
    requests = bookings.select(
        "booking_no", "order_date", "shipping_mode", "shift_days"
    ).distinct()
    rescheduled_date = shift_date("promised_delivery_date", "shift_days")
    return with_promise_date(requests, service_levels).select(
        "booking_no",
        "promised_delivery_date",
        rescheduled_date.alias("rescheduled_date"),
        (rescheduled_date < F.col("order_date")).alias("before_order"),
    )
